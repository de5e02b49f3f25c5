"""Executor loss drops shuffle output and cached blocks. Jobs must recompute them and produce the same result."""

import pytest

from gridops import jobs
from gridops.operators import skew
from tests.support import (
    assert_same_rows,
    losing_work,
    collect_rows,
    run_concurrently,
    get_selected_cases,
)

JOBS_WITH_SALTS_RANKS_OR_CACHES = [
    "thd_sustained_alert_stream",
    "storm_outage_stream",
    "meter_stream_ingest",
    "minute_energy_stream",
    "outage_gasp_stream_join",
    "outage_areas",
    "crew_dispatch",
    "storm_affected_assets",
    "electrical_consistency",
    "vehicle_storm_exposure",
    "meter_model_refresh",
    "correlated_tag_search",
]


@pytest.fixture(scope="module")
def outcomes_under_losses(spark, request, awkward_data):
    def run_job(session, name):
        return collect_rows(getattr(jobs, name)(session, str(awkward_data)))

    job_names = [
        case["name"]
        for case in get_selected_cases(
            request, test_result_survives_lost_shuffles_and_caches
        )
    ]
    with pytest.MonkeyPatch.context() as patch, losing_work(spark):
        patch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(skew, "ROWS_PER_PIECE", 2)
        return run_concurrently(spark, run_job, job_names)


@pytest.mark.parametrize("name", JOBS_WITH_SALTS_RANKS_OR_CACHES)
def test_result_survives_lost_shuffles_and_caches(
    outcomes_under_losses, awkward_data, name
):
    assert_same_rows(outcomes_under_losses[name].result(), awkward_data.specified(name))
