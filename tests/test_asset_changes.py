"""Tests for adding, reassigning and removing assets while readings are streaming."""

import itertools
import json
import random

import pytest

from gridops import jobs
from gridops.sources.tables import Tables
from gridops.streaming import credits
from gridops.streaming.credits import read_attributed_readings
from gridops.streaming.job import StreamOptions
from gridops.streaming.register import read_asset_history
from tests.support import (
    assert_same_rows,
    time_at,
    delete_last_commit,
    make_meter_message,
    make_reading,
    collect_tuples,
)

PARENT_KEYS = {
    "meters": "transformer_id",
    "transformers": "feeder_id",
    "feeders": "substation_id",
}
INITIAL_ASSETS = {
    "meters": {"M0": "T0", "M1": "T0", "M2": "T1", "M3": "T2"},
    "transformers": {"T0": "F0", "T1": "F1"},
    "feeders": {"F0": "S0", "F1": "S1"},
}
_change_ids = itertools.count()


def make_change(table, asset_id, action, minute, arrives=None, **fields):
    timestamps = {
        "effective_time": time_at(minute),
        "enqueued_time": time_at(minute if arrives is None else arrives),
    }
    metadata = {
        "change_id": next(_change_ids),
        "asset_table": table,
        "asset_id": asset_id,
        "action": action,
    }
    return metadata | timestamps | {"fields": json.dumps(fields)}


@pytest.fixture
def grid(data):
    tables = {
        table: [
            {f"{table[:-1]}_id": asset_id, PARENT_KEYS[table]: parent_id}
            for asset_id, parent_id in assets.items()
        ]
        for table, assets in INITIAL_ASSETS.items()
    }
    return data.add(**tables)


def resolve_path_at(changes, meter_id, as_of):
    """Replay changes up to `as_of` and return the meter's upstream asset IDs, or None if it is not registered."""
    parents, active_ids = (
        {table: container_type(assets) for table, assets in INITIAL_ASSETS.items()}
        for container_type in (dict, set)
    )
    for row in sorted(
        changes,
        key=lambda row: (row["effective_time"], row["enqueued_time"], row["change_id"]),
    ):
        table, asset_id = row["asset_table"], row["asset_id"]
        if as_of and row["effective_time"] <= as_of:
            parents[table][asset_id] = json.loads(row["fields"]).get(
                PARENT_KEYS[table], parents[table].get(asset_id)
            )
            if row["action"] != "change":
                (
                    active_ids[table].add
                    if row["action"] == "add"
                    else active_ids[table].discard
                )(asset_id)
    path, asset_id = {}, meter_id
    for table, parent_key in PARENT_KEYS.items():
        path[parent_key] = asset_id = (
            parents[table][asset_id] if asset_id in active_ids[table] else None
        )
    return path if meter_id in active_ids["meters"] else None


def reference_attributions(changes, readings, meter_ids):
    boundaries = [None, *sorted({row["effective_time"] for row in changes}), None]
    for meter_id in meter_ids:
        for path, intervals in itertools.groupby(
            itertools.pairwise(boundaries),
            lambda interval: resolve_path_at(changes, meter_id, interval[0]),
        ):
            start, *_, end = itertools.chain(*intervals)
            meter_readings = [row for row in readings if row["meter_id"] == meter_id]
            interval_readings = [
                row
                for row in meter_readings
                if (start or time_at(-9999))
                <= row["event_time"]
                < (end or time_at(9999))
            ]
            energies = [
                row["energy_net_kwh"]
                for row in interval_readings
                if row["energy_net_kwh"] is not None
            ]
            totals = {
                "reading_count": len(interval_readings),
                "energy_net_kwh": sum(energies) if energies else None,
            }
            if path:
                yield {
                    "meter_id": meter_id,
                    "valid_from": start,
                    "valid_to": end,
                    **path,
                    **totals,
                }


def test_attributions_match_reference_regardless_of_arrival_order(
    spark, grid, output_dir
):
    rng = random.Random(5)
    meter_ids = [f"M{index}" for index in range(6)]

    def make_random_change():
        table, id_prefix, parent_prefix = rng.choice(
            [("meters", "M", "T")] * 2
            + [("transformers", "T", "F"), ("feeders", "F", "S")]
        )
        fields = (
            {PARENT_KEYS[table]: f"{parent_prefix}{rng.randrange(3)}"}
            if rng.random() < 0.8
            else {}
        )
        action = rng.choice(["add", "add", "change", "change", "remove"])
        minute = -20 * rng.randrange(9)
        return make_change(
            table,
            f"{id_prefix}{rng.randrange(6 if id_prefix == 'M' else 3)}",
            action,
            minute,
            rng.randrange(3),
            **fields,
        )

    changes = [make_random_change() for _ in range(60)]
    readings = [
        make_reading(
            rng.choice(meter_ids),
            time_at(-5 * rng.randrange(40)),
            energy_net_kwh=rng.choice([None, 0.5, 3.0]),
        )
        for _ in range(400)
    ]
    for batch_index in range(3):
        grid.add(
            asset_changes=changes[batch_index::3] + changes[:2],
            meter_readings=readings[batch_index::3],
        )
        result_df = jobs.asset_change_stream(
            spark, str(grid), stream=StreamOptions(output_dir, batches_per_merge=2)
        )
        delete_last_commit(output_dir)
    assert_same_rows(
        result_df, list(reference_attributions(changes, readings, meter_ids))
    )

    def attribute_reading(row):
        path = resolve_path_at(changes, row["meter_id"], row["event_time"])
        return {
            "reading_id": row["reading_id"],
            **(path or dict.fromkeys(PARENT_KEYS.values())),
        }

    attributed_df = read_attributed_readings(spark, output_dir).select(
        "reading_id", *PARENT_KEYS.values()
    )
    assert_same_rows(attributed_df, list(map(attribute_reading, readings)))


def test_late_reassignment_corrects_attributions_after_mid_batch_crash(
    spark, grid, output_dir, monkeypatch
):
    def ingest_and_collect_attributions(**tables):
        result_df = jobs.asset_change_stream(
            spark, str(grid.add(**tables)), stream=StreamOptions(output_dir)
        )
        return collect_tuples(
            result_df.filter("meter_id = 'M0'"),
            "valid_from",
            "valid_to",
            "feeder_id",
            "energy_net_kwh",
        )

    readings = [
        make_reading("M0", time_at(minute), energy_net_kwh=1.0)
        for minute in (-200, -31, -30, -29, 100)
    ]
    assert ingest_and_collect_attributions(meter_readings=readings) == [
        (None, None, "F0", 5.0)
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(credits.AttributionStore, "_summed", lambda *_, **__: 1 / 0)
        ingest_and_collect_attributions(
            asset_changes=[
                make_change(
                    "meters", "M0", "change", -30, arrives=120, transformer_id="T1"
                )
            ]
        )
    assert ingest_and_collect_attributions() == [
        (None, time_at(-30), "F0", 2.0),
        (time_at(-30), None, "F1", 3.0),
    ]


def test_changes_propagate_to_jobs_reading_live_telemetry_store(
    spark, grid, output_dir
):
    options = StreamOptions(output_dir)
    grid.add(
        bus_messages=[
            make_meter_message("new", time_at(), "interval_reading", energy_net_kwh=2.0)
        ]
    )
    jobs.telemetry_store_ingest(spark, str(grid), stream=options)
    assert collect_tuples(jobs.class_minute_energy(spark, output_dir)) == []

    # Synthetic invalid changes, keyed by expected reject reason.
    invalid_changes = {
        "bad_field": make_change("meters", "M1", "change", 0, voltage="high"),
        "bad_json": make_change("meters", "M1", "change", 0)
        | {"fields": '{"voltage": 1'},
        "no_asset": make_change("feeders", None, "remove", 0),
        "no_time": make_change("meters", "M1", "remove", 0)
        | {"effective_time": None, "enqueued_time": None},
        "unknown_action": make_change("meters", "M1", None, 0),
        "unknown_table": make_change("poles", "P", "add", 0),
    }
    new_meter_change = make_change(
        "meters",
        "new",
        "add",
        -5,
        arrives=3,
        transformer_id="T1",
        service_class="Commercial",
    )
    grid.add(
        asset_changes=[
            new_meter_change,
            make_change("meters", "M0", "remove", 30, arrives=3),
            *invalid_changes.values(),
        ]
    )
    jobs.apply_asset_changes(spark, str(grid), stream=options)
    assert collect_tuples(jobs.class_minute_energy(spark, output_dir)) == [
        ("Commercial", time_at(), 2.0)
    ]
    feeder_by_meter = dict(
        collect_tuples(
            spark.read.parquet(f"{output_dir}/meter_context"),
            "mtr_meter_id",
            "trnsf_feeder_id",
        )
    )
    assert (feeder_by_meter["new"], feeder_by_meter["M0"]) == ("F1", "F0")
    rejected_rows = collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected_changes"),
        "reject_reason",
        "change_id",
    )
    assert rejected_rows == [
        (reason, row["change_id"]) for reason, row in invalid_changes.items()
    ]

    jobs.apply_asset_changes(spark, str(grid), now=time_at(30), stream=options)
    assert ("M0",) not in collect_tuples(
        Tables(spark, output_dir)["meters"], "meter_id"
    )
    history = collect_tuples(
        read_asset_history(spark, output_dir, "meters"),
        "meter_id",
        "valid_from",
        "valid_to",
    )
    assert (history[0], history[1], history[-1]) == (
        ("M0", None, time_at(30)),
        ("M1", None, None),
        ("new", time_at(-5), None),
    )
    with pytest.raises(ValueError, match="another job's readings"):
        jobs.asset_change_stream(spark, str(grid), stream=options)
