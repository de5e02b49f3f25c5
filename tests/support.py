"""Test helpers for building input tables and comparing results."""

import itertools
import json
import math
import os
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from gridops.sources.schemas import SCHEMAS
from gridops.spec_sql import spec_sql
from gridops.timeframe import DEFAULT_NOW

_PLACEHOLDERS = {"string": "x", "int": 1, "double": 0.0, "boolean": False}
_ids = itertools.count(1)


def time_at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `DEFAULT_NOW`."""
    return DEFAULT_NOW + timedelta(minutes=minutes, seconds=seconds)


def make_reading(meter_id: str, event_time: datetime, **fields) -> dict:
    enqueued_time = fields.pop("enqueued_time", event_time)
    timestamps = {
        "event_time": event_time,
        "enqueued_time": enqueued_time,
        "processed_time": enqueued_time,
    }
    return {
        "reading_id": next(_ids),
        "meter_id": meter_id,
        "interval_minutes": 1.0,
        **timestamps,
        **fields,
    }


def make_alert(
    meter_id: str,
    event_time: datetime,
    message_type: str | None = "outage_last_gasp",
    **fields,
) -> dict:
    timestamps = {"event_time": event_time, "enqueued_time": event_time}
    return {
        "alert_id": next(_ids),
        "meter_id": meter_id,
        "message_type": message_type,
        **timestamps,
        **fields,
    }


def make_truck_event(vehicle_id: str, event_time: datetime, **fields) -> dict:
    telemetry_id = next(_ids)
    timestamps = {"event_time": event_time, "enqueued_time": event_time}
    return {
        "telemetry_id": telemetry_id,
        "event_id": f"e{telemetry_id}",
        "vehicle_id": vehicle_id,
        **timestamps,
        **fields,
    }


def make_rain_zone(
    ring: list | None,
    rate: float | None = 1.0,
    level: str | None = "heavy",
    color: str | None = None,
) -> dict:
    geometry = None if ring is None else {"geo_type": "Polygon", "coordinates": [ring]}
    return {
        "geom": geometry,
        "props": {
            "intensity_level": level,
            "rainfall_rate_mm_per_hour": rate,
            "color": color,
        },
    }


def make_square_ring(lon: float, lat: float, half_width: float) -> list:
    return [
        [lon + dx * half_width, lat + dy * half_width]
        for dx, dy in ((-1, -1), (1, -1), (1, 1), (-1, 1))
    ]


def frame(
    time: datetime | str | None,
    zones: list | None,
    enqueued_time: datetime = DEFAULT_NOW,
) -> dict:
    frame_time = time.isoformat() if isinstance(time, datetime) else time
    bus_metadata = {
        "bus_partition": 0,
        "enqueued_time": enqueued_time,
        "processed_time": enqueued_time,
    }
    return {
        "frame_id": next(_ids),
        "props": {"frame_time": frame_time},
        "features": zones,
        **bus_metadata,
    }


def make_bus_message(
    topic: str, body: str | None, enqueued_time: datetime = DEFAULT_NOW
) -> dict:
    return {
        "bus_offset": next(_ids),
        "topic": topic,
        "bus_partition": 0,
        "enqueued_time": enqueued_time,
        "body": body,
    }


def make_meter_message(meter_id, event_time, message_type, **fields):
    telemetry = {
        "meter_id": meter_id,
        "timestamp": event_time.isoformat(),
        "message_type": message_type,
        **fields,
    }
    return make_bus_message("meter", json.dumps({"telemetry": telemetry}))


@dataclass(frozen=True)
class DataFolder:
    """A directory of Parquet input tables."""

    path: Path

    def __str__(self) -> str:
        return str(self.path)

    @classmethod
    def empty(cls, path: Path) -> "DataFolder":
        return cls(path).add(**{name: [] for name in SCHEMAS})

    def add(self, **tables: list[dict]) -> "DataFolder":
        """Append one Parquet file to each named table, filling omitted non-nullable columns with placeholders."""
        for name, rows in tables.items():
            schema = pa.schema(
                [(field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[name]]
            )
            defaults = {
                f.name: _PLACEHOLDERS[f.dataType.simpleString()]
                for f in SCHEMAS[name]
                if not f.nullable
            }
            table_dir = self.path / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist([defaults | row for row in rows], schema)
            # Write to a hidden file and rename it so a running stream never sees a partial file.
            pq.write_table(table, table_dir / ".writing")
            (table_dir / ".writing").rename(table_dir / f"part-{next(_ids):08}.parquet")
        return self

    def query(self, sql: str) -> list[dict]:
        """Run a DuckDB query with every table in the directory registered as a view."""
        with duckdb.connect() as connection:
            for table_path in self.path.glob("*.parquet"):
                connection.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(table_path.stem)
            return connection.sql(sql).to_arrow_table().to_pylist()

    def specified(self, job: str) -> list[dict]:
        """Return the expected rows for `job` by running its SQL specification on these tables."""
        return self.query(spec_sql(job))


def get_selected_cases(request, test: Callable) -> list[dict]:
    """Return the parameter sets of `test` selected in the current pytest session."""
    return [
        item.callspec.params for item in request.session.items if item.function is test
    ]


def run_concurrently(
    spark: SparkSession, run_case: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Call ``run_case(session, case)`` for each case in a thread pool, since jobs on tiny tables are mostly idle."""

    def run_in_new_session(case: Hashable):
        return run_case(spark.newSession(), case)

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(run_in_new_session, case) for case in cases}


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output and cached blocks every few seconds."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()

    def drop_blocks_periodically():
        spark_env = java_context.sc().env()
        while not stop_event.wait(3):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_blocks_periodically)
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def delete_last_commit(output_dir: Path | str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        if last_commit := max(
            commits_dir.glob("[0-9]*"), key=lambda path: int(path.name), default=None
        ):
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def corrupt_files(files: Iterable[Path]) -> None:
    """Zero out the files so reads fail, preserving size and timestamps so file listings are unchanged."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))),
        key=_sort_key,
    )


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 6) if isinstance(value, float) else value)


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(result: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual = result if isinstance(result, list) else collect_rows(result)
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    approx_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def exact_columns_first(row: dict):
        return _sort_key(
            [row[name] for name in sorted(row, key=approx_columns.__contains__)]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=exact_columns_first),
        sorted(expected, key=exact_columns_first),
    ):
        assert _approx_equal(
            list(actual_row.values()), list(expected_row.values())
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
