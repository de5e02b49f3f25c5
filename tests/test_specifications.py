"""Every job with a SQL specification must match it on the sample, edge-case and empty datasets."""

import pytest

from gridops import jobs
from gridops.spec_sql import has_spec_sql
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_concurrently,
    get_selected_cases,
)

SPECIFIED_JOBS = [name for name in jobs.__all__ if has_spec_sql(name)]


@pytest.fixture(scope="module")
def outcomes(spark, request, sample_data, awkward_data, empty_data):
    datasets = {"sample": sample_data, "awkward": awkward_data, "empty": empty_data}

    def run_job(session, case):
        name, data = case[0], datasets[case[1]]
        return collect_rows(getattr(jobs, name)(session, str(data))), data.specified(
            name
        )

    cases = get_selected_cases(request, test_job_agrees_with_its_specification)
    return run_concurrently(
        spark, run_job, [(case["name"], case["dataset"]) for case in cases]
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_agrees_with_its_specification(outcomes, name, dataset):
    result, expected = outcomes[name, dataset].result()
    assert (
        expected or dataset != "awkward"
    ), "the odd tables should give every job something to do"
    assert_same_rows(result, expected)
