import numpy as np
import pytest

from gridops import jobs
from gridops.plans.learning.failure_risk import meter_features
from gridops.sources.sinks import SnapshotTable
from gridops.sources.tables import Tables
from tests.support import (
    make_alert,
    assert_same_rows,
    time_at,
    make_reading,
    collect_rows,
    collect_tuples,
)

CUTOFF = time_at(-120)


def test_out_of_fold_risk_meets_auc_threshold_and_saved_model_is_reusable(
    spark, large_sample_data, output_dir
):
    result_df = jobs.meter_failure_risk(
        spark, str(large_sample_data), output_dir=output_dir
    )
    assert_same_rows(
        result_df.select("meter_id", "failed"),
        large_sample_data.specified("failure_outcomes"),
    )
    _, failed, fold, risk = map(np.array, zip(*collect_tuples(result_df)))
    auc = (np.sign(risk[failed, None] - risk[~failed]).mean() + 1) / 2
    assert auc >= 0.75
    assert np.bincount(fold) == pytest.approx([len(fold) / 5] * 5, abs=1)
    metrics_df = SnapshotTable(spark, f"{output_dir}/failure_model_quality").read()
    assert collect_tuples(metrics_df) == [(pytest.approx(auc, abs=0.01),)]

    rescored = collect_tuples(
        jobs.score_failure_risk(
            spark, str(large_sample_data), model_dir=output_dir, now=CUTOFF
        )
    )
    assert np.corrcoef([score for _, score in rescored], risk)[0, 1] > 0.95


def test_missing_values_never_drop_a_meter(spark, awkward_data):
    result_df = jobs.meter_failure_risk(spark, str(awkward_data))
    assert_same_rows(
        result_df.select("meter_id", "failed"),
        awkward_data.specified("failure_outcomes"),
    )
    assert all(0 <= row["risk"] <= 1 for row in collect_rows(result_df))


def test_features_do_not_leak_data_at_or_after_cutoff(spark, data):
    data.add(
        meters=[{"meter_id": "A"}, {"meter_id": "B"}],
        meter_readings=[
            make_reading("A", time_at(-200)),
            make_reading("B", time_at(-200)),
            make_reading("B", CUTOFF, battery_voltage=1.0),
        ],
        meter_alerts=[
            make_alert("B", CUTOFF, "battery_warning"),
            make_alert("B", CUTOFF, "last_gasp"),
        ],
    )
    meter_a, meter_b = (
        meter_features(Tables(spark, str(data)), CUTOFF).orderBy("meter_id").collect()
    )
    assert (meter_a.features, meter_a.failed, meter_b.failed) == (
        meter_b.features,
        False,
        True,
    )


@pytest.mark.parametrize(
    ("meters", "all_fail", "risk"),
    [(0, False, 0), (1, True, 0), (9, False, 0), (9, True, 1)],
)
def test_risk_with_empty_or_single_class_training_data(
    spark, data, meters, all_fail, risk
):
    meter_ids = [f"M{n}" for n in range(meters)]
    data.add(
        meters=[{"meter_id": meter_id} for meter_id in meter_ids],
        meter_readings=[
            make_reading(meter_id, time_at(-200)) for meter_id in meter_ids
        ],
        meter_alerts=[
            make_alert(meter_id, time_at(), "last_gasp")
            for meter_id in meter_ids
            if all_fail
        ],
    )
    assert collect_tuples(
        jobs.meter_failure_risk(spark, str(data)), "meter_id", "risk"
    ) == [(meter_id, risk) for meter_id in meter_ids]


def test_load_shape_clusters_are_compact_and_deterministic(
    spark, large_sample_data, output_dir
):
    result_df = jobs.load_shape_clusters(
        spark, str(large_sample_data), output_dir=output_dir
    )
    assert_same_rows(
        result_df.select("meter_id", "load_shape"),
        large_sample_data.specified("load_shapes"),
    )
    _, shapes, cluster_ids, distances = map(np.array, zip(*collect_tuples(result_df)))
    assert set(cluster_ids) == set(range(5))

    centroids = np.array(
        [shapes[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(shapes)), cluster_ids]
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert (
        np.square(distances).sum() <= np.square(shapes - shapes.mean(axis=0)).sum() / 2
    )

    _, saved_centroids, cluster_sizes = zip(
        *collect_tuples(SnapshotTable(spark, f"{output_dir}/load_patterns").read())
    )
    assert np.array(saved_centroids) == pytest.approx(centroids)
    assert list(cluster_sizes) == list(np.bincount(cluster_ids))

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    rerun_df = jobs.load_shape_clusters(other_session, str(large_sample_data))
    assert collect_tuples(rerun_df, "meter_id", "cluster_id") == collect_tuples(
        result_df, "meter_id", "cluster_id"
    )


def test_load_shape_requires_a_complete_non_zero_day(spark, data):
    def make_hourly_readings(meter_id, power_kw, hours=24):
        return [
            make_reading(meter_id, time_at(-180 - 60 * hour), active_power_kw=power_kw)
            for hour in range(hours)
        ]

    assert collect_rows(jobs.load_shape_clusters(spark, str(data))) == []
    data.add(
        meter_readings=make_hourly_readings("exports", -2.0)
        + make_hourly_readings("idle", 0.0)
        + make_hourly_readings("blank", None)
        + make_hourly_readings("short", 1.0, hours=23)
    )
    assert collect_tuples(jobs.load_shape_clusters(spark, str(data))) == [
        ("exports", [-1.0] * 24, 0, 0.0)
    ]
