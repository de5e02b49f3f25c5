"""Asset registry that applies meter, transformer, feeder and substation changes (CDC) to a live store."""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.timestamps import epoch_micros, micros
from gridops.operators.validity import VALIDITY_COLUMNS, valid_at
from gridops.plans.assets.changes import (
    METER_PATHS,
    entry_schema,
    history_of,
    history_schema,
    meter_paths,
    find_affected_meters,
    initial_entries,
    parse_changes,
    recompute_keys,
)
from gridops.plans.assets.context import context_table, meter_context
from gridops.plans.assets.loading import ASSET_TABLES
from gridops.session import cached, run_concurrently
from gridops.sources.schemas import ASSET_CHANGES, SCHEMAS
from gridops.sources.sinks import AppendTable, OverwriteTable, SnapshotTable
from gridops.sources.tables import Tables
from gridops.streaming.job import StreamOptions
from gridops.streaming.steps import SteppedJob


class AssetRegistry:
    """SCD Type 2 history of a store's assets, initialized with `load_initial_table` when first created.

    `asset_log` holds accepted changes, `asset_history` the validity periods derived from them, and `rejected_changes`
    the rejected ones with their reasons. The store's asset tables and `meter_context` show the state as of the registry
    clock, which is the latest arrival time seen. Steps are numbered from 0, and each is applied exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_initial_table: Callable[[str], DataFrame],
    ) -> None:
        self._spark = spark
        self._store = Tables(spark, folder)
        self._progress = SnapshotTable(spark, f"{folder}/asset_history/progress")
        self._paths = meter_paths_table(spark, folder)
        self._rejected = AppendTable(spark, f"{folder}/rejected_changes")
        self._context = context_table(spark, folder)
        self._logs = {}
        self._histories = {}
        self._current = {}
        for name in ASSET_TABLES:
            self._logs[name] = AppendTable(
                spark, f"{folder}/asset_log/{name}", entry_schema(name)
            )
            self._histories[name] = _history_table(spark, folder, name)
            self._current[name] = OverwriteTable(spark, self._store.path(name))
        if self._progress.latest() is None:
            self._open(load_initial_table)

    def history(self, name: str) -> DataFrame:
        return self._histories[name].read()

    def meter_paths(self) -> DataFrame:
        return self._paths.read()

    def changed_in(self, step: int) -> bool:
        return self._paths.has(step + 1)

    def apply(self, changes: DataFrame, step: int, max_arrival_micros: int) -> None:
        """Apply one step's `changes` and advance the clock to `max_arrival_micros`."""
        progress = self._progress.note()
        if step <= progress["step"]:
            return
        is_known_table = F.col("asset_table").isin(*ASSET_TABLES).eqNullSafe(True)
        with cached(changes.distinct()) as changes:
            table_names = [
                name
                for (name,) in changes.select(
                    F.when(is_known_table, F.col("asset_table"))
                )
                .distinct()
                .collect()
            ]
            parsed = {
                name: parse_changes(changes, name) for name in table_names if name
            }
            if table_names:
                rejected = [
                    changes.filter(~is_known_table).withColumn(
                        "reject_reason", F.lit("unknown_table")
                    )
                ]
                rejected += [
                    df.filter(F.isnotnull("reject_reason")).drop("entry")
                    for df in parsed.values()
                ]
                self._rejected.append(step, reduce(DataFrame.union, rejected))
            if parsed:
                accepted = {
                    name: df.filter(F.isnull("reject_reason"))
                    for name, df in parsed.items()
                }
                self._record(
                    {name: df.select("entry.*") for name, df in accepted.items()},
                    step + 1,
                )
        self._publish(
            parsed,
            progress
            | {"step": step, "clock": max(progress["clock"], max_arrival_micros)},
        )

    def advance_to(self, now: datetime) -> None:
        """Advance the clock to `now`, so that future-dated changes take effect even if no new ones have arrived."""
        progress = self._progress.note()
        self._publish(
            [], progress | {"clock": max(progress["clock"], epoch_micros(now))}
        )

    def _open(self, load_initial_table: Callable[[str], DataFrame]) -> None:
        def initialize_table(name: str) -> None:
            self._logs[name].append(0, initial_entries(load_initial_table(name), name))
            initial_history = (
                self._logs[name]
                .read_batches(0)
                .withColumn("valid_to", F.col("valid_from"))
            )
            self._histories[name].replace(
                initial_history.select(history_schema(name).names), 0
            )

        run_concurrently(self._spark, initialize_table, ASSET_TABLES)
        self._paths.replace(meter_paths(self.history("meters"), self.history), 0)
        self._publish(ASSET_TABLES, {"step": -1, "clock": 0, "due": {}})

    def _record(self, entries: Mapping[str, DataFrame], version: int) -> None:
        """Append `entries` to the change log, and recompute validity periods for the affected assets and meters only."""

        def update_history(name: str) -> DataFrame:
            change_log = self._logs[name]
            change_log.append(version, entries[name])
            ids = change_log.read_batches(version).select(SCHEMAS[name].names[0])
            build_history = partial(history_of, name=name)
            self._histories[name].replace(
                recompute_keys(
                    self.history(name), ids, change_log.read(), build_history
                ),
                version,
            )
            return ids

        paths = self.meter_paths()
        changed_ids = dict(
            zip(entries, run_concurrently(self._spark, update_history, entries))
        )
        build_paths = partial(meter_paths, history=self.history)
        self._paths.replace(
            recompute_keys(
                paths,
                find_affected_meters(paths, changed_ids),
                self.history("meters"),
                build_paths,
            ),
            version,
        )

    def _publish(self, changed_tables: Collection[str], progress: dict) -> None:
        """Overwrite the tables that changed or have a change due, and record when each one's next change is due."""
        now, due_times = F.timestamp_micros(F.lit(progress["clock"])), progress["due"]

        def publish_table(name: str) -> int | None:
            history = self.history(name)
            self._current[name].replace(
                history.filter(valid_at(now)).select(SCHEMAS[name].names)
            )
            return history.agg(
                F.min(
                    F.least(
                        *(F.when(F.col(c) > now, micros(c)) for c in VALIDITY_COLUMNS)
                    )
                )
            ).first()[0]

        if stale_tables := sorted(
            {
                *changed_tables,
                *(
                    name
                    for name, due in due_times.items()
                    if due and due <= progress["clock"]
                ),
            }
        ):
            due_times = due_times | dict(
                zip(
                    stale_tables,
                    run_concurrently(self._spark, publish_table, stale_tables),
                )
            )
            self._context.replace(meter_context(self._store))
        self._progress.replace_note(progress | {"due": due_times})


def _history_table(spark: SparkSession, output_dir: str, name: str) -> SnapshotTable:
    return SnapshotTable(
        spark, f"{output_dir}/asset_history/{name}", history_schema(name)
    )


def meter_paths_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output_dir}/asset_history/meter_paths", METER_PATHS)


def read_asset_history(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Return every version of the assets in table `name`, each valid from `valid_from` until `valid_to`.

    Safe to call while the stream is running.
    """
    return _history_table(spark, output_dir, name).read()


def with_arrival_time(changes: DataFrame) -> DataFrame:
    """Select the asset change columns, defaulting a null `enqueued_time` to the epoch so that it sorts first."""
    arrival_time = F.coalesce("enqueued_time", F.timestamp_seconds(F.lit(0)))
    return changes.select(ASSET_CHANGES.names).withColumn("enqueued_time", arrival_time)


def apply_asset_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Apply `asset_changes` to a store's asset tables, their history and its `meter_context`.

    The store is the stream's `output_dir`, for example that of a running `telemetry_store_ingest`. A future-dated
    change takes effect once another change's arrival time, or `now`, reaches its effective time. Each batch with
    changes rewrites the affected tables and the context, so use a trigger interval of minutes rather than seconds.
    Returns the validity periods of each meter's transformer, feeder and substation assignment.
    """
    job = SteppedJob(spark, data_dir, "asset-register", stream)
    registry = AssetRegistry(spark, job.folder, job.tables.__getitem__)
    job.each_step(with_arrival_time(job.source("asset_changes")), registry.apply)
    if now is not None:
        registry.advance_to(now)
    return registry.meter_paths()
