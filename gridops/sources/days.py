"""Date-partitioned tables that are appended to in small batches and compacted into a few files per day.

    <table>/batch=N/event_date=D             rows appended by batch N for day D
    <table>/_days/through=N/event_date=D     the last part of day D up to batch N, if that compaction rewrote it

A compaction commits with a single rename, adding one directory that records the current location of every partition.
No existing data is moved or deleted, so it can run concurrently with the table's writer and readers, and an
interrupted compaction has no effect.

Once a part reaches the target file size it is sealed, and later rows for that day start a new part. Compaction cost
therefore scales with new data rather than partition size: one late row never triggers a terabyte-sized rewrite.
"""

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from gridops.functions.timestamps import utc_wall_time
from gridops.sources.buckets import BucketSpec
from gridops.sources.filesystem import numeric_globs_from
from gridops.sources.sinks import AppendTable

DATE_PARTITION = "event_date"
COMPACTED_DAYS_DIR = "_days"
# Partition of the first batch that holds an empty file, so that SQL can always infer the schema.
PLACEHOLDER_PARTITION = f"batch=0/{DATE_PARTITION}=1970-01-01"
FILE_BYTES = 128 * 2**20
# How often a job compacts tables for which it is the only writer: hourly, at one batch every ten seconds.
BATCHES_PER_COMPACTION = 360

# An inclusive (first, last) date range. None leaves that end unbounded.
DateRange = tuple[date | None, date | None]

# The partition value Spark uses for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPACTION_REPORT_SCHEMA = """
    day string, files_before long, rows_before long, bytes_before long, files_after long, rows_after long,
    bytes_after long"""


@dataclass(frozen=True)
class Layout:
    """Manifest of where the rows of all batches up to and including `through` are stored.

    `days` maps each date to the parent directory of its last part. `sealed` lists the directories of the earlier
    parts of large partitions.
    """

    through: int = -1
    days: Mapping[str, str] = field(default_factory=dict)
    sealed: list[str] = field(default_factory=list)

    def day_folders(self, dates: Collection[str] | None = None) -> list[str]:
        return [
            folder for folder in self.sealed if dates is None or _value(folder) in dates
        ] + self.last_parts(dates)

    def last_parts(self, dates: Collection[str] | None = None) -> list[str]:
        return [
            f"{parent}/{DATE_PARTITION}={day}"
            for day, parent in self.days.items()
            if dates is None or day in dates
        ]

    def later_batches(self) -> list[str]:
        """Return glob patterns that match only the batches after `through`, so that earlier ones are never opened."""
        return [f"batch={id_glob}" for id_glob in numeric_globs_from(self.through + 1)]


@dataclass(frozen=True)
class _PartitionStats:
    """File, row and byte counts of a date partition. `batch` is set if a single batch holds all of its data."""

    files: int
    rows: int
    bytes: int
    batch: str | None


class _CompactionLog(AppendTable):
    label = "through"


class DatePartitionedTable(AppendTable):
    """An append-only table partitioned by the UTC date of `time`. Rows without one go to the null partition.

    Compacted files are sorted by the `sort_by` expressions and then by time, so that queries for a single key or
    the last hour can use Parquet statistics to skip the rest of the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str = "event_time",
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self._time = time
        self._sort_by = list(map(F.expr, sort_by))
        self._compactions = _CompactionLog(spark, f"{self.path}/{COMPACTED_DAYS_DIR}")

    def create(self, df: DataFrame | None = None, note: dict | None = None) -> None:
        """Commit batch 0, with `df` as the initial data if given."""

        def write(folder: str) -> None:
            if df is not None:
                self._write_batch(df, folder, rebalance=False)
            self._read().write.mode("append").parquet(
                f"{folder}/{PLACEHOLDER_PARTITION.partition('/')[2]}"
            )

        self.append_with(0, write, note)

    def is_created(self) -> bool:
        return self._files.exists(f"{self.path}/{PLACEHOLDER_PARTITION}")

    def append(self, batch_id: int, df: DataFrame, rebalance: bool = False) -> None:
        """Append a batch idempotently. Set `rebalance` to write a small batch with many tasks as one file per day."""
        self.append_with(
            batch_id, lambda folder: self._write_batch(df, folder, rebalance)
        )

    def with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            DATE_PARTITION, utc_wall_time(F.expr(self._time)).cast("date")
        )

    def layout(self) -> Layout:
        return Layout(**self._compactions.note() or {})

    def pattern(self, folders: Iterable[str]) -> str:
        return f"{self.path}/{{{','.join(folders)}}}"

    def by_base(self, folders: Iterable[str]) -> dict[str, list[str]]:
        """Group directories by their base path for partition discovery. Spark reads each group separately."""
        groups = {}
        for folder in folders:
            base_path = (
                self._compactions.path
                if folder.startswith(COMPACTED_DAYS_DIR)
                else self.path
            )
            groups.setdefault(base_path, []).append(folder)
        return groups

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read rows with their `event_date`, optionally from `first` to `last` inclusive. Other dates are pruned."""
        return self.read_days([(first, last)])

    def read_days(self, date_ranges: Sequence[DateRange]) -> DataFrame:
        """Like `read`, but for multiple `date_ranges` in one scan. Partitions between the ranges are also pruned."""

        def is_in_range(day: str) -> bool:
            return any(
                (not first or day >= str(first)) and (not last or day <= str(last))
                for first, last in date_ranges
            )

        layout = self.layout()
        folders = layout.day_folders(set(filter(is_in_range, layout.days)))
        return (
            self._open([*folders, *self._fresh_batches(layout)])
            .drop("file")
            .filter(in_date_ranges(date_ranges))
        )

    def files(self) -> DataFrame:
        """List the table's active data files, with `event_date`, `file_path`, `file_size` and `row_count`."""
        layout = self.layout()
        return _count_rows_by_file(
            self._open([*layout.day_folders(), *self._fresh_batches(layout)])
        )

    def superseded(self) -> list[str]:
        """List the directories needed only by readers that started before the last compaction.

        The first batch holds the table's metadata (`note`), and the last compacted batch tells the writer that it is
        already committed. For those, and for directories that still contain an active partition, only individual
        date partitions are listed.
        """
        layout = self.layout()
        active = {PLACEHOLDER_PARTITION, *layout.day_folders()}
        last_batch_id = layout.through
        retained = {
            f"batch={last_batch_id}",
            f"{COMPACTED_DAYS_DIR}/through={last_batch_id}",
            *(part.rpartition("/")[0] for part in active),
        }
        superseded = []
        for folder in self._folders(["batch=*", f"{COMPACTED_DAYS_DIR}/through=*"]):
            if _folder_number(folder) <= last_batch_id:
                superseded += (
                    self._folders([f"{folder}/{DATE_PARTITION}=*"])
                    if folder in retained
                    else [folder]
                )
        return [
            f"{self.path}/{folder}" for folder in superseded if folder not in active
        ]

    def compact(
        self,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        min_batches: int = 1,
    ) -> DataFrame:
        """Compact the batches since the last compaction into their date partitions, given at least `min_batches`.

        A partition written by a single batch in few files, such as a backfill, is left in place. Tables of partial
        results can pass `merge` to combine rows during the rewrite, and are never sealed. Otherwise, row counts must
        be preserved. Returns the file, row and byte counts of each affected partition before and after compaction,
        excluding sealed parts.
        """
        layout = self.layout()
        if len(batches := self._fresh_batches(layout)) < max(min_batches, 1):
            return self._report({}, {})
        affected_days = {
            day
            for (day,) in self._open(batches)
            .select(_date_partition_value())
            .distinct()
            .collect()
        }
        parts = layout.last_parts(affected_days)
        through = max(map(_folder_number, batches))
        newly_sealed = [
            part
            for part in parts
            if not merge and self._is_full(self._files.size(f"{self.path}/{part}"))
        ]
        df = self._open(
            [*(part for part in parts if part not in newly_sealed), *batches]
        )
        before = _collect_partition_stats(df)
        unchanged = {
            day: stats.batch
            for day, stats in before.items()
            if stats.batch and self._has_few_files(stats)
        }
        to_rewrite = {
            day: stats for day, stats in before.items() if day not in unchanged
        }
        after = dict(before)

        def write(folder: str) -> None:
            if to_rewrite:
                rewrite_df = df.filter(
                    _date_partition_value().isin(*to_rewrite)
                ).select(self.schema.names)
                after.update(
                    self._write_days(
                        merge(rewrite_df) if merge else rewrite_df, to_rewrite, folder
                    )
                )
            if not merge and any(
                after[day].rows != stats.rows for day, stats in before.items()
            ):
                raise RuntimeError(
                    f"the merged days of {self.path} do not have the rows of their batches"
                )

        days = {
            **layout.days,
            **unchanged,
            **dict.fromkeys(to_rewrite, f"{COMPACTED_DAYS_DIR}/through={through}"),
        }
        self._compactions.append_with(
            through, write, asdict(Layout(through, days, layout.sealed + newly_sealed))
        )
        return self._report(before, after)

    def _is_full(self, part_bytes: int) -> bool:
        return part_bytes >= FILE_BYTES

    def _has_few_files(self, day: _PartitionStats) -> bool:
        return day.files <= 1 + 4 * day.bytes / FILE_BYTES

    def _write_batch(self, df: DataFrame, folder: str, rebalance: bool) -> None:
        dated_df = self.with_day(df.select(self.schema.names))
        dated_df = dated_df.hint("rebalance", DATE_PARTITION) if rebalance else dated_df
        dated_df.sortWithinPartitions(DATE_PARTITION, *self._sort_by).write.parquet(
            folder, partitionBy=DATE_PARTITION
        )

    def _write_days(
        self, df: DataFrame, expected_stats: Mapping[str, _PartitionStats], folder: str
    ) -> dict[str, _PartitionStats]:
        """Write each date partition with one task per target file, hash-distributing its rows across those tasks.

        File counts are estimated from `expected_stats`. Small files are mostly overhead and inflate that estimate,
        so if the output has far too many files, it is rewritten using the measured sizes.
        """
        file_counts = [
            math.ceil(stats.bytes / FILE_BYTES) for stats in expected_stats.values()
        ]

        def lookup_by_day(values: Iterable[int]) -> Column:
            return F.map_from_arrays(F.lit(list(expected_stats)), F.lit(list(values)))[
                _date_partition_value()
            ]

        file_index = F.pmod(
            F.xxhash64(df.columns[0], F.expr(self._time), F.spark_partition_id()),
            lookup_by_day(file_counts),
        )
        task_id = (
            (lookup_by_day(accumulate(file_counts[:-1], initial=0)) + file_index)
            .cast("int")
            .alias("task")
        )
        repartitioned_df = (
            self.with_day(df)
            .select("*", task_id)
            .repartitionById(sum(file_counts), "task")
            .drop("task")
        )
        sorted_df = repartitioned_df.sortWithinPartitions(
            DATE_PARTITION, *self._sort_by, F.expr(self._time)
        )
        sorted_df.write.parquet(folder, partitionBy=DATE_PARTITION)
        written_stats = self._written(folder, expected_stats)
        if all(map(self._has_few_files, written_stats.values())):
            return written_stats
        self._files.delete(folder)
        return self._write_days(df, written_stats, folder)

    def _written(self, folder: str, days: Iterable[str]) -> dict[str, _PartitionStats]:
        return dict.fromkeys(
            days, _PartitionStats(0, 0, 0, None)
        ) | _collect_partition_stats(self._scan(folder, [folder]))

    def _report(
        self,
        before: Mapping[str, _PartitionStats],
        after: Mapping[str, _PartitionStats],
    ) -> DataFrame:
        def to_metrics(day: _PartitionStats) -> tuple[int, int, int]:
            return day.files, day.rows, day.bytes

        report_rows = [
            (day, *to_metrics(stats), *to_metrics(after[day]))
            for day, stats in before.items()
        ]
        report_df = self.spark.createDataFrame(report_rows, _COMPACTION_REPORT_SCHEMA)
        return report_df.select(
            F.col("day").try_cast("date").alias(DATE_PARTITION), "*"
        ).drop("day")

    def _folders(self, patterns: Iterable[str]) -> list[str]:
        """List the directories that match `patterns`, relative to the table root."""
        root = self._files.qualified(self.path)
        return [
            path.removeprefix(f"{root}/")
            for path in self._files.glob(self.pattern(patterns))
        ]

    def _fresh_batches(self, layout: Layout) -> list[str]:
        """List uncompacted batches, up to the latest in a prior listing, as listing during appends can skip a batch."""
        latest_id = self.latest()
        return (
            []
            if latest_id is None
            else [
                name
                for name in self._folders(layout.later_batches())
                if _folder_number(name) <= latest_id
            ]
        )

    def _open(self, folders: Iterable[str]) -> DataFrame:
        groups = self.by_base(folders) or {self.path: []}
        scans = (
            self._scan(base_path, [f"{self.path}/{folder}" for folder in group])
            for base_path, group in groups.items()
        )
        return reduce(DataFrame.union, scans)

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        """Read `paths`, including the date partition column and a `file` metadata struct."""
        read_schema = StructType(
            [*self.schema, StructField(DATE_PARTITION, DateType())]
        )
        if not paths:
            empty_df = self.spark.createDataFrame([], read_schema).limit(0)
            return empty_df.withColumn(
                "file", F.lit(None).cast("struct<file_path: string, file_size: long>")
            )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        return df.select(*read_schema.names, _file_metadata())


class BucketedDateTable(DatePartitionedTable):
    """A date-partitioned table whose batches and compacted partitions are all bucketed and read in one bucketed scan.

    Compaction merges each bucket's files in a separate task. Rows never change bucket, so no shuffle is needed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, buckets: BucketSpec
    ) -> None:
        super().__init__(spark, path, schema)
        self._buckets = buckets

    def _is_full(self, part_bytes: int) -> bool:
        return part_bytes >= FILE_BYTES * self._buckets.count

    def _has_few_files(self, day: _PartitionStats) -> bool:
        return day.files <= self._buckets.count

    def _write_batch(self, df: DataFrame, folder: str, rebalance: bool) -> None:
        self._buckets.write(
            self.with_day(df.select(self.schema.names)), folder, [DATE_PARTITION]
        )

    def _write_days(
        self, df: DataFrame, expected_stats: Mapping[str, _PartitionStats], folder: str
    ) -> dict[str, _PartitionStats]:
        self._buckets.rewrite(self.with_day(df), folder, [DATE_PARTITION])
        return self._written(folder, expected_stats)

    def _open(self, folders: Iterable[str]) -> DataFrame:
        patterns = [
            folder if "/" in folder else f"{folder}/{DATE_PARTITION}=*"
            for folder in folders
        ]
        parts = (
            [part for part in self._folders(patterns) if part != PLACEHOLDER_PARTITION]
            if patterns
            else []
        )
        partition_values = {
            part: None if _value(part) == _NULL_PARTITION else _value(part)
            for part in parts
        }
        partition_field = StructField(DATE_PARTITION, DateType())
        df = self._buckets.read_parts(
            self.spark, self.path, self.schema, partition_field, partition_values
        )
        return df.select(*self.schema.names, DATE_PARTITION, _file_metadata())


class OutputTable(DatePartitionedTable):
    """A streaming job's output table, compacted by the job at an interval of `every` batches, or never if None.

    Batches are written unpartitioned to avoid extra write overhead. Rows are partitioned by date only during
    compaction, using `event_time` or else the first timestamp column. With neither, all go to the null partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        every: int | None = None,
    ) -> None:
        time_cols = [
            column.name for column in schema if column.dataType == TimestampType()
        ] or ["timestamp(NULL)"]
        super().__init__(
            spark,
            path,
            schema,
            "event_time" if "event_time" in time_cols else time_cols[0],
        )
        self._every = every

    def append(self, batch_id: int, df: DataFrame, rebalance: bool = False) -> None:
        super().append(batch_id, df, rebalance)
        self.compact_if_due(batch_id)

    def compact_if_due(self, batch_id: int) -> None:
        if compaction_is_due(batch_id, self._every):
            self.compact()

    def rows(self) -> DataFrame:
        """Return all rows, without the date partition column."""
        is_compacted = self._files.exists(self._compactions.path)
        return (
            self.read().drop(DATE_PARTITION) if is_compacted else AppendTable.read(self)
        )

    def _write_batch(self, df: DataFrame, folder: str, rebalance: bool) -> None:
        (df.hint("rebalance") if rebalance else df).write.parquet(folder)

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        if base_path != self.path or not paths:
            return super()._scan(base_path, paths)
        return self.with_day(self._read(*paths).select("*", _file_metadata())).select(
            *self.schema.names, DATE_PARTITION, "file"
        )


def in_date_ranges(date_ranges: Sequence[DateRange]) -> Column:
    """Return a predicate for rows whose partition date falls within any of `date_ranges`."""
    day = F.col(DATE_PARTITION)
    always_true = F.lit(True)
    predicates = (
        (day >= first if first else always_true)
        & (day <= last if last else always_true)
        for first, last in date_ranges
    )
    return reduce(or_, predicates)


def compaction_is_due(batch_id: int, every: int | None) -> bool:
    """Return whether to compact after this batch. Based on the batch ID alone, so a replay retries a failed compaction."""
    return every is not None and (batch_id + 1) % every == 0


def _value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _folder_number(folder: str) -> int:
    return int(_value(folder))


def _file_metadata() -> Column:
    return F.struct("_metadata.file_path", "_metadata.file_size").alias("file")


def _date_partition_value() -> Column:
    return F.coalesce(F.col(DATE_PARTITION).cast("string"), F.lit(_NULL_PARTITION))


def _count_rows_by_file(df: DataFrame) -> DataFrame:
    return df.groupBy(DATE_PARTITION, "file.file_path", "file.file_size").agg(
        F.count("*").alias("row_count")
    )


def _collect_partition_stats(df: DataFrame) -> dict[str, _PartitionStats]:
    batch = F.regexp_extract("file_path", r"/(batch=\d+)/[^/]+/[^/]+$", 1)
    single_batch = F.when(
        F.min(batch) == F.max(batch), F.nullif(F.min(batch), F.lit(""))
    )
    stats_df = (
        _count_rows_by_file(df)
        .groupBy(_date_partition_value())
        .agg(F.count("*"), F.sum("row_count"), F.sum("file_size"), single_batch)
    )
    return {day: _PartitionStats(*metrics) for day, *metrics in stats_df.collect()}
