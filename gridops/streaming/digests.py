"""Digests: incrementally maintained summaries of event history, holding only the rows needed for current state.

Finding each meter's last-seen time, for example, would otherwise require a full scan of the readings. A digest
is updated from new files only, so the cost of a refresh does not grow with the history. Future-dated rows are
retained until `now` reaches their event time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.operators.ordering import latest_per_key
from gridops.plans.fleet.events import EVENT_ORDER, has_position
from gridops.plans.outages.signals import power_statements
from gridops.plans.weather.zones import timed_frames
from gridops.session import run_concurrently
from gridops.sources.sinks import IncrementalAggregateTable
from gridops.sources.tables import Tables
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.store import TelemetryStore
from gridops.timeframe import as_utc


@dataclass(frozen=True)
class Digest:
    """Defines what to `select` from the source `tables` and how to `reduce` the result as of a given time."""

    name: str
    tables: tuple[str, ...]
    select: Callable[..., DataFrame]
    reduce: Callable[[DataFrame, datetime], DataFrame]

    def rows(self, read: Callable[[str], DataFrame]) -> DataFrame:
        """Apply `select` to the source tables, batches or streams that `read` loads by name."""
        return self.select(*map(read, self.tables))


def future_time_key(now: datetime) -> Column:
    """Return a grouping key that is null for rows up to `now` and equals the event time for future-dated rows."""
    return F.when(F.col("event_time") > now, F.col("event_time")).alias("ahead")


def _get_latest_event_times(rows: DataFrame, now: datetime) -> DataFrame:
    key_columns = rows.drop("event_time").columns
    return (
        rows.groupBy(*key_columns, future_time_key(now))
        .agg(F.max("event_time").alias("event_time"))
        .select(rows.columns)
    )


def _get_latest_truck_events(events: DataFrame, now: datetime) -> DataFrame:
    """Return each truck's latest event with a valid position and its latest without one, plus future-dated events."""
    keyed_events = events.select(
        "*", has_position().alias("placed"), future_time_key(now)
    )
    return latest_per_key(
        keyed_events, ["vehicle_id", "placed", "ahead"], EVENT_ORDER
    ).select(events.columns)


def _get_latest_frames(frames: DataFrame, now: datetime) -> DataFrame:
    latest_time = (
        frames.filter(F.col("frame_time") <= now).agg(F.max("frame_time")).scalar()
    )
    return frames.filter(
        F.col("frame_time") >= F.coalesce(latest_time, F.lit(now))
    ).dropDuplicates(["frame_id"])


TRUCK_COLUMNS = (
    "vehicle_id",
    *EVENT_ORDER,
    "lat",
    "lon",
    "driver_id",
    "vehicle_speed",
    "fuel_level",
)

LAST_SEEN_DIGEST = Digest(
    "heard",
    ("meter_readings",),
    lambda readings: readings.select("meter_id", "event_time"),
    _get_latest_event_times,
)
POWER_DIGEST = Digest(
    "power",
    ("meter_readings", "meter_alerts"),
    power_statements,
    _get_latest_event_times,
)
TRUCKS_DIGEST = Digest(
    "trucks",
    ("vehicle_telemetry",),
    lambda events: events.select(*TRUCK_COLUMNS),
    _get_latest_truck_events,
)
FRAMES_DIGEST = Digest("frames", ("weather_frames",), timed_frames, _get_latest_frames)


class _PersistedDigests:
    """Digests stored as tables under `folder` and merged one batch at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = cache(
            lambda digest: IncrementalAggregateTable(spark, f"{folder}/{digest.name}")
        )

    def merge(
        self, digest: Digest, now: datetime, batch_df: DataFrame, batch_id: int
    ) -> None:
        table = self._table(digest)
        table.schema, now = batch_df.schema, max(now, self._time(digest) or now)
        table.merge(
            batch_id,
            batch_df,
            lambda rows: digest.reduce(rows, now),
            {"now": now.isoformat()},
        )

    def as_of(self, digest: Digest, now: datetime, tables: Tables) -> DataFrame:
        """Return the stored digest, or all rows from `tables` if it is missing or was reduced past `now`."""
        digest_time = self._time(digest)
        return (
            self._table(digest).parts()
            if digest_time and digest_time <= now
            else digest.rows(tables.__getitem__)
        )

    def _time(self, digest: Digest) -> datetime | None:
        metadata = self._table(digest).note()
        return metadata and datetime.fromisoformat(metadata["now"])


class DigestStore:
    """Maintains digests of `tables` in `folder`. Pass None as `folder` for a one-off refresh, which needs none."""

    def __init__(self, tables: Tables, folder: str | None) -> None:
        self._tables = tables
        self._folder = folder
        self._kept = _PersistedDigests(tables.spark, folder)
        self._extents = {}

    def as_of(self, now: datetime, *digests: Digest) -> list[DataFrame]:
        """Return one DataFrame per digest, equivalent to the full history for queries as of `now`."""
        return run_concurrently(
            self._tables.spark,
            lambda digest: self._caught_up(digest, as_utc(now)),
            digests,
        )

    def _caught_up(self, digest: Digest, now: datetime) -> DataFrame:
        if self._folder is None:
            return digest.rows(self._tables.__getitem__)
        if (
            extents := list(map(self._tables.extent, digest.tables))
        ) != self._extents.get(digest):
            job = StreamJob(
                self._tables.spark,
                self._tables.data_dir,
                digest.name,
                StreamOptions(self._folder),
            )
            job.each_batch(
                digest.rows(job.source), partial(self._kept.merge, digest, now)
            )
            self._extents[digest] = extents
        return self._kept.as_of(digest, now, self._tables)


class LiveDigests:
    """Maintains `digests` over both a job's data folder and the messages ingested by its `store`.

    Messages are merged into the digests in the same batch that parses them, so the store is never listed or
    re-read. If `lasting` is False, the job refreshes only once and no digests are maintained.
    """

    def __init__(
        self,
        job: StreamJob,
        store: TelemetryStore,
        digests: Sequence[Digest],
        lasting: bool,
    ) -> None:
        self._store = store
        self._digests = digests
        self._lasting = lasting
        self._messages = Tables(job.spark, job.folder)
        self._of_history = DigestStore(job.tables, job.path("digests/stored"))
        self._of_messages = _PersistedDigests(job.spark, job.path("digests/messages"))

    def refresh(self, now: datetime) -> list[DataFrame]:
        """Ingest new messages and return one DataFrame per digest, equivalent to all data for queries as of `now`."""
        if not self._lasting:
            self._store.take_in_messages()
            return [
                digest.rows(self._store.tables.__getitem__) for digest in self._digests
            ]

        def merge_batch(
            read_appended: Callable[[str], DataFrame], batch_id: int
        ) -> None:
            def merge_digest(digest: Digest) -> None:
                self._of_messages.merge(
                    digest, as_utc(now), digest.rows(read_appended), batch_id
                )

            run_concurrently(self._messages.spark, merge_digest, self._digests)

        self._store.take_in_messages(then=merge_batch)
        message_digests = (
            self._of_messages.as_of(digest, as_utc(now), self._messages)
            for digest in self._digests
        )
        return list(
            map(
                DataFrame.union,
                self._of_history.as_of(now, *self._digests),
                message_digests,
            )
        )
