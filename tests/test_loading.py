"""Tests for the jobs that load files and publish tables, map layers and named queries."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridops import jobs
from gridops.plans.assets.loading import SchemaViolation
from gridops.plans.catalog import (
    register_map_queries,
    register_named_queries,
    register_views,
)
from gridops.plans.maps import service_map
from tests.support import assert_same_rows, time_at, make_reading, collect_tuples


def read_json_lines(folder):
    return [
        json.loads(line)
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_asset_load_skips_existing_tables_unless_overwrite_is_set(
    spark, data, output_dir
):
    def load(**options):
        report = jobs.load_reference_tables(
            spark,
            str(data),
            output_dir=output_dir,
            database="grid",
            tables="substations",
            **options,
        )
        return collect_tuples(report, "outcome", "row_count")

    data.add(substations=[{"substation_id": "S1"}])
    assert load() == [("saved", 1)]
    data.add(substations=[{"substation_id": "S2"}])
    assert load() == [("skipped", 1)]
    assert load(overwrite=True) == [("saved", 2)]
    assert_same_rows(
        spark.sql("SELECT * FROM grid.substations"),
        data.query("SELECT * FROM substations"),
    )
    assert spark.catalog.getTable("grid.substations").tableType == "EXTERNAL"


def test_asset_load_rejects_nulls_before_writing(spark, data, output_dir):
    data.add(meters=[{"meter_id": "M", "city": None}])
    with pytest.raises(SchemaViolation, match="meters has nulls in .'city'"):
        jobs.load_reference_tables(spark, str(data), output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_asset_load_rejects_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"feeder_id": [1]}), tmp_path / "feeders.parquet")
    with pytest.raises(SchemaViolation, match="unexpected .*feeder_id"):
        jobs.load_reference_tables(spark, str(tmp_path), tables="feeders")


def test_failed_context_refresh_preserves_previous_table(spark, data, output_dir):
    jobs.meter_context_refresh(
        spark, str(data.add(meters=[{"meter_id": "M"}])), output_dir=output_dir
    )
    (data.path / "meters.parquet" / "broken.parquet").write_text(
        "made up for the test; not Parquet"
    )
    with pytest.raises(Exception, match="broken.parquet"):
        jobs.meter_context_refresh(spark, str(data), output_dir=output_dir)
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/meter_context"), "mtr_meter_id"
    ) == [("M",)]


def test_tag_metadata_table_includes_unregistered_meters(spark, data, output_dir):
    data.add(meter_readings=[make_reading("stranger", time_at(), power_factor=0.0)])
    assert jobs.tagged_assets(spark, str(data), output_dir=output_dir).count() == 0
    metadata_df = spark.read.parquet(f"{output_dir}/tag_metadata")
    assert collect_tuples(metadata_df) == [
        ("stranger-power_factor", "stranger", "power_factor")
    ]


@pytest.mark.parametrize(
    ("job", "table", "rejected_table", "rejected"),
    [
        (
            "route_files_load",
            "route_files",
            "rejected_route_files",
            [f"routes_{n}.json" for n in (2, 4, 5)],
        ),
        (
            "transmission_lines_load",
            "line_files",
            "rejected_line_files",
            [f"lines_{n}.geojson" for n in (1, 3, 4)],
        ),
    ],
)
def test_directory_load_matches_table_load(
    spark, awkward_data, tmp_path, output_dir, job, table, rejected_table, rejected
):
    files_dir = tmp_path / "files"
    files_dir.mkdir()
    for file in awkward_data.query(f"SELECT * FROM {table} WHERE file_text <> ''"):
        (files_dir / file["file_name"]).write_text(file["file_text"])
    (files_dir / "z + é.json").write_text("not JSON")

    loaded_df = getattr(jobs, job)(
        spark, str(awkward_data), files_dir=str(files_dir), output_dir=output_dir
    )
    assert_same_rows(loaded_df, awkward_data.specified(job))
    rejected_df = spark.read.parquet(f"{output_dir}/{rejected_table}")
    assert [name for (name,) in collect_tuples(rejected_df)] == [
        *rejected,
        "z + é.json",
    ]


def test_dense_routes_are_written_as_json_and_overwritten_on_rerun(
    spark, data, output_dir
):
    routes = [
        {
            "route_id": "7",
            "centroid_coordinates": [1.5, 2.5],
            "points": [[0, 0], [0, 0], [0, 1]],
        }
    ]
    data.add(route_files=[{"file_name": "a.json", "file_text": json.dumps(routes)}])
    jobs.route_densify(spark, str(data), max_degrees=0.1, output_dir=output_dir)
    assert (
        jobs.route_densify(
            spark, str(data), max_degrees=0.5, output_dir=output_dir
        ).count()
        == 4
    )
    assert read_json_lines(f"{output_dir}/dense_routes") == [
        routes[0] | {"points": [[0, 0], [0, 0], [0, 0.5], [0, 1]], "total_points": 4}
    ]


def test_map_layers_are_valid_geojson_and_refresh_independently(
    spark, awkward_data, output_dir, monkeypatch
):
    monkeypatch.setattr(
        service_map, "ticks", lambda interval, duration: [timedelta(0)] * 2
    )
    summary = jobs.service_map_refresh(
        spark, str(awkward_data), repeat_for=timedelta(1), output_dir=output_dir
    )
    assert_same_rows(summary, awkward_data.specified("service_map_refresh"))

    refresh_counts = {
        "healthy": 1,
        "outage": 1,
        "vehicles": 2,
        "tracks": 2,
        "weather": 2,
        "lines": 1,
    }
    for layer, feature_count in collect_tuples(summary, "layer", "feature_count"):
        assert (
            len(list(Path(output_dir).glob(f"_replaced/{layer}/at=*")))
            == refresh_counts[layer] - 1
        )
        features = read_json_lines(f"{output_dir}/{layer}")
        assert (
            len(features)
            == spark.read.text(f"{output_dir}/{layer}").count()
            == feature_count
            > 0
        )
        for feature in features:
            geometry = feature["geometry"]
            assert (feature["type"], geometry["type"]) == (
                "Feature",
                service_map.LAYER_GEOMETRY[layer],
            )
            assert feature["properties"]
            if geometry["type"] == "Polygon":
                (ring,) = geometry["coordinates"]
                assert ring[0] == ring[-1]


def test_named_queries_return_current_rows_and_can_be_redefined(spark, data):
    session = spark.newSession()
    data.add(
        meters=[{"meter_id": "A"}, {"meter_id": "B"}],
        meter_readings=[make_reading("A", time_at(-3))],
    )
    register_named_queries(session, str(data))
    assert collect_tuples(session.sql("SELECT meter_id FROM silent_meters(5)")) == [
        ("B",)
    ]
    assert collect_tuples(session.sql("SELECT meter_id FROM silent_meters(2)")) == [
        ("A",),
        ("B",),
    ]

    data.add(meter_readings=[make_reading("B", time_at(-1))])
    assert collect_tuples(session.sql("SELECT meter_id FROM silent_meters(5)")) == []

    register_named_queries(session, str(data), now=time_at(3))
    assert collect_tuples(session.sql("SELECT * FROM recent_meters(5)")) == [
        ("B", time_at(-1))
    ]


def test_shared_results_and_option_lists_are_registered_as_views(spark, awkward_data):
    session = spark.newSession()
    register_views(session, str(awkward_data))
    assert_same_rows(
        session.table("vehicle_positions"), awkward_data.specified("vehicle_positions")
    )
    steps = [row.label for row in session.table("option_steps").collect()]
    assert (
        steps[:5] == ["Auto", "1sec", "2sec", "5sec", "10sec"] and steps[-1] == "7days"
    )


def test_worst_hit_asset_queries_are_callable_from_sql(spark, awkward_data):
    session = spark.newSession()
    register_map_queries(session, str(awkward_data))
    for name in ("worst_hit_transformers", "worst_hit_feeders"):
        assert_same_rows(
            session.sql(f"SELECT * FROM {name}()"), awkward_data.specified(name)
        )
    assert session.sql("SELECT * FROM worst_hit_feeders(2)").count() == 2
