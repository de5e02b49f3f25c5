"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import text_literal
from gridops.functions.timestamps import parse_iso_time
from gridops.sources.days import (
    PLACEHOLDER_PARTITION,
    DATE_PARTITION,
    COMPACTED_DAYS_DIR,
    DateRange,
    DatePartitionedTable,
    Layout,
    in_date_ranges,
)
from gridops.sources.filesystem import FileSystem
from gridops.sources.schemas import SCHEMAS
from gridops.timeframe import TimeRange, as_utc, in_any_range

# Maps each event table to the timestamp that determines a row's date partition.
EVENT_TIME_COLUMNS = {
    "meter_readings": "event_time",
    "meter_alerts": "event_time",
    "vehicle_telemetry": "event_time",
    "weather_frames": parse_iso_time("props.frame_time"),
}
SPLIT_BYTES = 128 * 2**20
MAX_EXPLICIT_FILES = 10_000

_MIN_TASK_BYTES = 32 * 2**10
_FILE_FINGERPRINT_SQL = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class Tables:
    """A data directory that stores each table as ``<name>.parquet``, either a single file or a directory.

    ``tables["meters"]`` reads a table. Schemas are explicit, so opening a table does not trigger a Spark job.
    An event table may be partitioned by `event_date`, the UTC date of `event_time`, in which case time range
    reads use partition pruning. Tables in the optional `additions` directory are unioned with those in `data_dir`.
    For a compacted store, the compacted date partitions are read instead of their source batches.
    """

    spark: SparkSession
    data_dir: str
    additions: str | None = None

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return FileSystem(self.spark, self.data_dir).exists(self.path(name))

    def size(self, name: str) -> int:
        """Return the total size of the table's files in bytes."""
        return FileSystem(self.spark, self.data_dir).size(self.path(name))

    def extent(self, name: str) -> int:
        """Return a value that increases as an event table grows: a store's latest batch ID, or else the table size."""
        table = self.day_table(name)
        return table.latest() if table.is_created() else self.size(name)

    def fits_one_task(self, name: str) -> bool:
        return self.size(name) < SPLIT_BYTES

    def day_table(self, name: str) -> DatePartitionedTable:
        """Return an event table as the date-partitioned table that a store appends to and compacts."""
        return DatePartitionedTable(
            self.spark, self.path(name), SCHEMAS[name], EVENT_TIME_COLUMNS[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.on_days(name, None, None)

    def on_days(
        self, name: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read the table, pruning date partitions outside `start` to `end` where possible, without filtering rows."""
        return self._on_any_days(name, [to_date_range(start, end)])

    def since(self, name: str, start: datetime) -> DataFrame:
        """Return the rows whose `event_time` is at or after `start`."""
        return self.on_days(name, start, None).filter(
            F.col("event_time") >= as_utc(start)
        )

    def before(self, name: str, end: datetime) -> DataFrame:
        """Return the rows whose `event_time` is strictly before `end`."""
        return self.on_days(name, None, end).filter(F.col("event_time") < as_utc(end))

    def during(self, name: str, *ranges: TimeRange) -> DataFrame:
        """Return the rows whose `event_time` falls in any of `ranges`, using a single scan."""
        return self._on_any_days(
            name, [to_date_range(r.start, r.end) for r in ranges]
        ).filter(in_any_range(ranges))

    def recent(self, name: str, span: timedelta, now: datetime) -> DataFrame:
        """Return the rows in the lookback window of length `span` ending at `now`, inclusive of both bounds."""
        return self.during(name, TimeRange.last(span, now))

    def spread(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Repartition the table, or a `df` read from it, for expensive per-row work such as parsing.

        A table with less than one file split per core is repartitioned by its ID column. A larger table already
        has enough parallelism and is not shuffled.
        """
        df = self[name] if df is None else df
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = self.size(name)
        if size_bytes >= num_cores * SPLIT_BYTES:
            return df
        return df.repartition(
            min(num_cores, size_bytes // _MIN_TASK_BYTES + 1), SCHEMAS[name].names[0]
        )

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        get_layout: Callable[[DatePartitionedTable], Layout] | None = None,
    ) -> DataFrame:
        """Stream the table's files, oldest first. A store streams all its batches, or starts from a given layout."""

        def get_source_glob(tables: Tables) -> str:
            layout = (
                get_layout(tables.day_table(name))
                if get_layout and tables._is_compacted(name)
                else Layout()
            )
            if layout == Layout():
                # The file source rejects a path to a single file, but accepts a glob that matches it.
                return tables.path(f"{{{name}}}")
            return tables.day_table(name).pattern(
                [*layout.day_folders(), *layout.later_batches()]
            )

        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reduce(
            DataFrame.union,
            (reader.parquet(get_source_glob(tables)) for tables in self._parts(name)),
        )

    def sql(self, name: str, between: tuple[str, str | None] | None = None) -> str:
        """Build a subquery for the table, optionally filtered to events `between` two SQL timestamp expressions.

        Files are listed each time the query runs. For a store, the query is pinned to the currently compacted
        partitions and reads all later batches directly.
        """
        bounds = {op: bound for op, bound in zip((">=", "<="), between or ()) if bound}

        def get_sources(tables: Tables) -> dict[str, str]:
            conditions = [f"event_time {op} {bound}" for op, bound in bounds.items()]
            if bounds and DATE_PARTITION in tables._read(name).columns:
                date_template = (
                    "date_from_unix_date(int(floor(unix_seconds({}) / 86400)))"
                )
                conditions += [
                    f"{DATE_PARTITION} {op} {date_template.format(bound)}"
                    for op, bound in bounds.items()
                ]
            return {
                source: " AND ".join([predicate, *conditions])
                for source, predicate in tables._sql_sources(name).items()
            }

        return _union_all_sql(name, map(get_sources, self._parts(name)))

    def sql_from_now_on(self, name: str) -> str:
        """Build a subquery like `sql` that skips all of the table's existing files.

        A store excludes them by batch ID. Any other table excludes them by file fingerprint, and falls back to a
        full scan if it has more than `MAX_EXPLICIT_FILES` files.
        """

        def get_sources(tables: Tables) -> dict[str, str]:
            table = tables.day_table(name)
            if table.is_created():
                return _batches_sql(
                    table, Layout(max(table.latest(), table.layout().through))
                )
            fingerprints = (
                tables._read(name)
                .selectExpr(_FILE_FINGERPRINT_SQL)
                .distinct()
                .limit(MAX_EXPLICIT_FILES + 1)
                .collect()
            )
            is_new_file = f"{_FILE_FINGERPRINT_SQL} NOT IN ({', '.join(f'{fingerprint}L' for (fingerprint,) in fingerprints)})"
            return {
                parquet_sql(table.path): (
                    is_new_file
                    if 0 < len(fingerprints) <= MAX_EXPLICIT_FILES
                    else "true"
                )
            }

        return _union_all_sql(name, map(get_sources, self._parts(name)))

    def _sql_sources(self, name: str) -> dict[str, str]:
        """Map each of the table's SQL file sources to the predicate that filters its rows."""
        layout = self.day_table(name).layout() if self._is_compacted(name) else Layout()
        if not layout.days:
            return {parquet_sql(self.path(name)): "true"}
        table = self.day_table(name)
        compacted_sources = (
            parquet_sql(table.pattern(dirs), base)
            for base, dirs in table.by_base(layout.day_folders()).items()
        )
        return dict.fromkeys(compacted_sources, "true") | _batches_sql(table, layout)

    def _is_compacted(self, name: str) -> bool:
        return name in EVENT_TIME_COLUMNS and FileSystem(
            self.spark, self.data_dir
        ).exists(f"{self.path(name)}/{COMPACTED_DAYS_DIR}")

    def _parts(self, name: str) -> list["Tables"]:
        additions = self.additions and Tables(self.spark, self.additions)
        return (
            [self, additions]
            if additions
            and additions.exists(name)
            and additions._location() != self._location()
            else [self]
        )

    def _location(self) -> str:
        return FileSystem(self.spark, self.data_dir).qualified(self.data_dir)

    def _on_any_days(self, name: str, date_ranges: Sequence[DateRange]) -> DataFrame:
        dfs = (tables._read(name, date_ranges) for tables in self._parts(name))
        return reduce(
            DataFrame.union,
            (df.drop(*set(df.columns) - {*SCHEMAS[name].names}) for df in dfs),
        )

    def _read(
        self, name: str, date_ranges: Sequence[DateRange] = ((None, None),)
    ) -> DataFrame:
        if self._is_compacted(name):
            return self.day_table(name).read_days(date_ranges)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return (
            df.filter(in_date_ranges(date_ranges))
            if DATE_PARTITION in df.columns
            else df
        )


def to_date_range(start: datetime | None, end: datetime | None) -> DateRange:
    return start and as_utc(start).date(), end and as_utc(end).date()


def _batches_sql(table: DatePartitionedTable, layout: Layout) -> dict[str, str]:
    # Spark SQL rejects a glob with no matches, so include the store's empty placeholder partition.
    batch_glob = table.pattern([PLACEHOLDER_PARTITION, *layout.later_batches()])
    return {parquet_sql(batch_glob, table.path): f"batch > {layout.through}"}


def _union_all_sql(name: str, parts: Iterable[Mapping[str, str]]) -> str:
    columns = ", ".join(SCHEMAS[name].names)
    selects = (
        f"SELECT {columns} FROM {source} WHERE {predicate}"
        for part in parts
        for source, predicate in part.items()
    )
    return f"({' UNION ALL '.join(selects)})"


def parquet_sql(path: str, base_path: str | None = None) -> str:
    """Build a SQL table reference for the Parquet files at `path`, with partition discovery from `base_path`."""
    table_ref = f"parquet.`{path.replace('`', '``')}`"
    return (
        f"{table_ref} WITH (basePath = {text_literal(base_path)})"
        if base_path
        else table_ref
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file in `folder` as one row, using the schema of the route and line file tables."""
    # Spark percent-encodes file names. Escape plus signs first, or url_decode would turn them into spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(folder, wholetext=True).select(
        file_name.alias("file_name"), F.col("value").alias("file_text")
    )
