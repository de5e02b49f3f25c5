"""Track which files a stream should read from a periodically compacted table."""

from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridops.sources.days import DatePartitionedTable, Layout
from gridops.sources.filesystem import FileSystem
from gridops.sources.sinks import SnapshotTable


class SourceLayoutTracker:
    """Persists the source table layouts of a streaming query in its checkpoint directory.

    Spark treats every new file as new rows, so a stream must never see the output of a later compaction. A new
    stream reads the compacted partitions that exist when it starts, and only appended batches after that. Once a
    run has consumed all files, the stream stops listing the batches that were already compacted when that run began.
    """

    def __init__(self, spark: SparkSession, checkpoint_folder: str) -> None:
        self._files = FileSystem(spark, checkpoint_folder)
        self._folder = checkpoint_folder
        self._saved = SnapshotTable(spark, f"{checkpoint_folder}/bookmarks")
        self._next_time: dict[str, Layout] = {}

    def open(self, table: DatePartitionedTable, reads_all_files: bool) -> Layout:
        """Return the layout to read `table` from. Set `reads_all_files` if every batch consumes all new files."""
        if (current_layout := table.layout()) == Layout():
            return current_layout
        table_path = self._files.qualified(table.path)
        if reads_all_files:
            self._next_time[table_path] = Layout(current_layout.through)
        if table_path not in (self._saved.note() or {}):
            has_run = self._files.exists(f"{self._folder}/metadata")
            self._save({table_path: Layout() if has_run else current_layout})
        return Layout(**self._saved.note()[table_path])

    def move_on(self, query: StreamingQuery) -> None:
        """Advance the saved layouts if the stopped `query` logged a new batch, and so has recorded every file.

        A replayed batch does not count.
        """
        if self._next_time and any(
            "walCommit" in progress.durationMs for progress in query.recentProgress
        ):
            self._save(self._next_time)

    def _save(self, layouts: dict[str, Layout]) -> None:
        saved = self._saved.note() or {}
        if (
            updated := saved
            | {table_path: asdict(layout) for table_path, layout in layouts.items()}
        ) != saved:
            self._saved.replace_note(updated)
