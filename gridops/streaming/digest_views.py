"""Event table views for named queries: a digest of the history, unioned with the files added since.

Each digest keeps a latest or maximum value, so a row that appears in both the digest and the new files does not
affect results. It is therefore safe to record a table's file listing first and compute its digest afterwards.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.operators.ordering import latest_per_key
from gridops.plans.live_queries import TableSql
from gridops.session import checkpoint, run_concurrently
from gridops.sources.schemas import METER_READINGS, METRICS
from gridops.sources.tables import EVENT_TIME_COLUMNS, Tables
from gridops.streaming.digests import (
    FRAMES_DIGEST,
    LAST_SEEN_DIGEST,
    TRUCK_COLUMNS,
    TRUCKS_DIGEST,
    future_time_key,
)
from gridops.timeframe import as_utc


@dataclass(frozen=True)
class TableDigest:
    """The `columns` to read from `table`, and a `reduce` function that keeps the rows needed from a given time on."""

    table: str
    columns: Sequence[str]
    reduce: Callable[[DataFrame, datetime], DataFrame]


def _get_latest_frames(frames: DataFrame, now: datetime) -> DataFrame:
    return FRAMES_DIGEST.reduce(
        frames.withColumn("frame_time", F.expr(EVENT_TIME_COLUMNS["weather_frames"])),
        now,
    ).drop("frame_time")


def _get_latest_readings(readings: DataFrame, now: datetime) -> DataFrame:
    keyed_readings = readings.select("*", future_time_key(now))
    return latest_per_key(
        keyed_readings, ["meter_id", "ahead"], ["event_time", "reading_id"]
    ).drop("ahead")


def _get_max_metric_values(readings: DataFrame, now: datetime) -> DataFrame:
    return readings.groupBy("meter_id").agg(
        *(F.max(name).alias(name) for name in METRICS)
    )


MAP_DIGESTS = {
    digest.table: digest
    for digest in (
        TableDigest(
            "meter_readings",
            ("meter_id", "event_time", "power_outage"),
            LAST_SEEN_DIGEST.reduce,
        ),
        TableDigest(
            "meter_alerts",
            ("meter_id", "event_time", "message_type"),
            LAST_SEEN_DIGEST.reduce,
        ),
        TableDigest("vehicle_telemetry", TRUCK_COLUMNS, TRUCKS_DIGEST.reduce),
        TableDigest(
            "weather_frames", ("frame_id", "props", "features"), _get_latest_frames
        ),
    )
}
REPORT_DIGESTS = {
    "latest_readings": TableDigest(
        "meter_readings", METER_READINGS.names, _get_latest_readings
    ),
    "known_metrics": TableDigest(
        "meter_readings", ("meter_id", *METRICS), _get_max_metric_values
    ),
}


class DigestViews:
    """Temporary views of the named `digests` that give the same results as the full `tables` at or after `now`.

    `define_functions` is called with `sql` and `now` to register the SQL functions that query the views.
    """

    def __init__(
        self,
        tables: Tables,
        digests: Mapping[str, TableDigest],
        define_functions: Callable[[TableSql, datetime], None],
        now: datetime,
    ) -> None:
        self._tables = tables
        self._digests = digests
        self._define = define_functions
        self._now = as_utc(now)
        self._prefix = f"digest_{uuid.uuid4().hex}"
        self._sources = {
            name: tables.sql(digest.table) for name, digest in digests.items()
        }
        self.catch_up()

    def sql(self, name: str, between: tuple[str, str | None] | None = None) -> str:
        """Return the view for digest `name`. Other names and time-range queries are delegated to `Tables.sql`."""
        return (
            self._tables.sql(name, between)
            if between or name not in self._digests
            else self._sources[name]
        )

    def catch_up(self, now: datetime | None = None) -> None:
        """Update the digests incrementally from the new files, and redefine the SQL functions as of `now`."""
        if now and as_utc(now) < self._now:
            raise ValueError(
                "digests cannot go back in time; register the queries anew"
            )
        self._now = as_utc(now or self._now)
        run_concurrently(self._tables.spark, self._catch_up, self._digests)
        self._define(self.sql, self._now)

    def _catch_up(self, name: str) -> None:
        spark = self._tables.spark
        digest = self._digests[name]
        view_name = f"{self._prefix}_{name}"
        select_from = f"SELECT {', '.join(digest.columns)} FROM"
        new_rows_sql = f"{select_from} {self._tables.sql_from_now_on(digest.table)}"
        snapshot = checkpoint(
            digest.reduce(spark.sql(f"{select_from} {self._sources[name]}"), self._now)
        )
        snapshot.createOrReplaceTempView(f"{view_name}_so_far")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {select_from} {view_name}_so_far UNION ALL {new_rows_sql}"
        )
        self._sources[name] = view_name
