"""Output tables with atomic commits, so readers never see partial writes.

Spark writes to a hidden staging directory, which is then renamed into place. Most tables consist of numbered
commit directories, and an existing commit is never rewritten. A failed write therefore has no effect, and
replaying a batch is idempotent. As with streaming checkpoints, the file system must support atomic renames,
and each table must have a single writer at a time.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridops.sources.filesystem import FileSystem
from gridops.timeframe import HOUR

_METADATA_FILE = "_note.json"


class _NumberedFolders:
    label = "batch"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        retention: timedelta = HOUR,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.retention = retention
        self._files = FileSystem(spark, path)
        self._replaceable: deque[tuple[float, list[str]]] = deque()

    def folder(self, commit_id: int | str) -> str:
        return f"{self.path}/{self.label}={commit_id}"

    def has(self, commit_id: int) -> bool:
        return self._files.exists(self.folder(commit_id))

    def latest(self) -> int | None:
        """Return the highest commit ID, or None if the table does not exist yet."""
        return max(
            (int(path.rpartition("=")[2]) for path in self._glob(f"{self.label}=*")),
            default=None,
        )

    def note(self, commit_id: int | None = None) -> dict | None:
        """Return the metadata of `commit_id`. Defaults to the latest commit, returning None if there is none."""
        commit_id = self.latest() if commit_id is None else commit_id
        return (
            None
            if commit_id is None
            else json.loads(
                self._files.read_text(f"{self.folder(commit_id)}/{_METADATA_FILE}")
            )
        )

    def _required_latest(self) -> int:
        commit_id = self.latest()
        if commit_id is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return commit_id

    def _glob(self, pattern: str) -> list[str]:
        return self._files.glob(f"{self.path}/{pattern}")

    def _publish(
        self, commit_id: int, write_fn: Callable[[str], None], note: dict | None = None
    ) -> bool:
        """Atomically write `commit_id` unless it already exists. Return True if it was written."""
        if self.has(commit_id):
            return False
        staging_dir = f"{self.path}/.staging-{uuid.uuid4().hex}"
        try:
            write_fn(staging_dir)
            if note is not None:
                self._files.write_text(
                    f"{staging_dir}/{_METADATA_FILE}", json.dumps(note)
                )
            self._files.rename(staging_dir, self.folder(commit_id))
        except Exception:
            self._files.delete(staging_dir)
            raise
        return True

    def _supersede_with(self, commit_dir: str) -> None:
        """Track `commit_dir` as current and delete this instance's commits superseded more than `retention` ago."""
        self._replaceable.append((time.monotonic(), [commit_dir]))
        retention_cutoff = time.monotonic() - self.retention.total_seconds()
        while (
            len(self._replaceable) > 2 and self._replaceable[1][0] <= retention_cutoff
        ):
            for expired_dir in self._replaceable.popleft()[1]:
                self._files.delete(expired_dir)

    def _read(self, *paths: str) -> DataFrame:
        if self.schema is None:
            self._required_latest()
            return self.spark.read.parquet(*paths)
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)


class AppendTable(_NumberedFolders):
    """An append-only Parquet table, partitioned by batch, with exactly-once writes."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        self.append_with(batch_id, df.write.parquet)

    def append_with(
        self, batch_id: int, write_fn: Callable[[str], None], note: dict | None = None
    ) -> None:
        """Call `write_fn` with a staging directory and commit its output as one batch."""
        self._publish(batch_id, write_fn, note)

    def read(self) -> DataFrame:
        return self._read(*([self.path] if self._files.exists(self.path) else [])).drop(
            self.label
        )

    def read_batches(self, *batch_ids: int) -> DataFrame:
        return self._read(*map(self.folder, batch_ids))


class SnapshotTable(_NumberedFolders):
    """A table of full snapshots. The highest version is current, but readers can keep using the one they opened."""

    label = "version"

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Commit `df` as the next version, or as `version` unless it already exists. Return the version number."""
        version = self.replace_with(df.write.parquet, version)
        self.schema = df.schema
        return version

    def replace_with(
        self,
        write_fn: Callable[[str], None],
        version: int | None = None,
        note: dict | None = None,
    ) -> int:
        """Call `write_fn` with a staging directory and commit its output as one version."""
        if version is None:
            version = (self.latest() or 0) + 1
        if self._publish(version, write_fn, note):
            self._supersede_with(self.folder(version))
        return version

    def replace_note(self, note: dict, version: int | None = None) -> None:
        """Commit a metadata-only version."""
        self.replace_with(lambda staging_dir: None, version, note)

    def current_folder(self) -> str:
        """Return the fully qualified directory of the current version."""
        return self._files.qualified(self.folder(self._required_latest()))

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none and the schema is known."""
        version = self.latest()
        return self._read(*([] if version is None else [self.folder(version)]))


class IncrementalAggregateTable(_NumberedFolders):
    """An incrementally maintained aggregate over all batches, such as the latest row per key.

    Each batch is aggregated and stored as a delta, so a write normally processes only that batch. Every
    `BATCHES_PER_BASE`-th batch compacts all earlier ones into a new base, which bounds the number of parts a
    reader has to merge. Batch IDs must be consecutive and start at 0.
    """

    BATCHES_PER_BASE = 30

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        note: dict | None = None,
    ) -> None:
        is_base = batch_id % self.BATCHES_PER_BASE == 0
        if self._publish(
            batch_id,
            reduce_fn(
                df.union(self.parts()) if is_base and batch_id else df
            ).write.parquet,
            note,
        ):
            if is_base or not self._replaceable:
                self._supersede_with(self.folder(batch_id))
            else:
                self._replaceable[-1][1].append(self.folder(batch_id))

    def parts(self) -> DataFrame:
        """Read the latest base and its deltas. The caller must aggregate them to get the table's contents."""
        latest_id = self.latest()
        batch_ids = (
            []
            if latest_id is None
            else range(latest_id - latest_id % self.BATCHES_PER_BASE, latest_id + 1)
        )
        return self._read(*map(self.folder, batch_ids))


class OverwriteTable:
    """A table that is fully overwritten at a fixed path, so any tool reading that path sees only the current rows.

    The previous version is moved to a ``_replaced/`` directory next to the table. As with any overwritten table,
    a read that overlaps an overwrite fails and must be retried. An instance deletes only the previous versions
    that it wrote itself, after `retention` has elapsed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        retention: timedelta = HOUR,
    ) -> None:
        self._files = FileSystem(spark, path)
        self.spark, self.path, self.schema, self.retention = (
            spark,
            self._files.qualified(path),
            schema,
            retention,
        )
        parent, _, name = self.path.rpartition("/")
        self._attic = f"{parent}/_replaced/{name}"
        self._is_mine = False
        self._expiring: deque[tuple[float, str]] = deque()

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        """Read the table as Parquet. Return an empty DataFrame if it was never written and the schema is known."""
        current_dir = self._current()
        if current_dir is None and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if current_dir is None:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(current_dir)

    def replace(self, df: DataFrame, file_format: str = "parquet") -> None:
        self.replace_with(df.write.format(file_format).save)
        self.schema = df.schema

    def replace_with(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a staging directory and overwrite the table with its output."""
        staging_dir = f"{self._attic}/.staging-{uuid.uuid4().hex}"
        try:
            write_fn(staging_dir)
            self.adopt(staging_dir)
        except Exception:
            self._files.delete(staging_dir)
            raise

    def adopt(self, source_dir: str) -> None:
        """Move the fully written `source_dir` to the table path, backing up the previous version."""
        backup_dir = f"{self._attic}/at={time.time_ns()}"
        if existed := self._files.exists(self.path):
            self._files.rename(self.path, backup_dir)
        try:
            self._files.rename(source_dir, self.path)
        except Exception:
            if existed:
                self._files.rename(backup_dir, self.path)
            raise
        if existed and self._is_mine:
            self._expiring.append((time.monotonic(), backup_dir))
        self._is_mine = True
        while (
            self._expiring
            and self._expiring[0][0]
            <= time.monotonic() - self.retention.total_seconds()
        ):
            self._files.delete(self._expiring.popleft()[1])

    def _current(self) -> str | None:
        """Return the table directory, or the latest backup if a writer crashed between its two renames."""
        if self._files.exists(self.path):
            return self.path
        return max(self._files.glob(f"{self._attic}/at=*"), default=None)


def register_external_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Register a Parquet directory as the external table `name`, replacing any existing external table.

    Raises ValueError if `name` is a managed table, because dropping it would delete its files.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
