"""SQL report functions return the same rows as the equivalent jobs and reflect changes to the source data."""

import pytest

from gridops import jobs
from gridops.functions.timestamps import time_literal
from gridops.plans.catalog import register_report_queries
from gridops.plans.meters.exploration import MeterFilter
from gridops.timeframe import CUSTOM_PERIOD, HOUR, MINUTE, SECOND, SeriesWindow
from tests.support import (
    assert_same_rows,
    time_at,
    make_meter_message,
    make_reading,
    collect_rows,
    run_concurrently,
    get_selected_cases,
    collect_tuples,
)

EARLIER_TIME_LITERAL = time_literal(time_at(-9, 30))
LAST_SEEN_PROJECTION = "|> SELECT meter_id, event_time last_seen, minutes_since_last, cell_id, cell_longitude, cell_latitude"
# SQL function call -> (job name, job options) that must produce the same result.
SQL_FUNCTION_CALLS = {
    "meter_context()": ("meter_context_refresh", {}),
    "meter_latest_reading()": ("meter_latest_reading", {}),
    f"meter_summary({EARLIER_TIME_LITERAL}, 20)": (
        "meter_summary",
        {"now": time_at(-9, 30), "span": 20 * MINUTE},
    ),
    "tag_metadata()": ("tag_metadata", {}),
    "tag_telemetry(array('M-é-power_factor', 'M2-frequency_hz'))": (
        "tag_telemetry",
        {"tags": ["M-é-power_factor", "M2-frequency_hz"]},
    ),
    "meter_series_report(look_back => 'F - 2Hours', preferred_step => '1min')": (
        "meter_series_report",
        {},
    ),
    f"""meter_series_report(tags => array('M2-power_factor'), aggregation => 'count_distinct', max_bins => 100,
                            range_start => {time_literal(time_at(-100))}, range_end => {EARLIER_TIME_LITERAL})""": (
        "meter_series_report",
        {
            "tags": "M2-power_factor",
            "aggregation": "count_distinct",
            "window": SeriesWindow(
                CUSTOM_PERIOD, max_bins=100, start=time_at(-100), end=time_at(-9, 30)
            ),
        },
    ),
    "exploration_report()": ("exploration_report_refresh", {}),
    "exploration_report(cities => array('Oz'))": (
        "exploration_report_refresh",
        {"meters": MeterFilter("Oz")},
    ),
    f"exploration_report({EARLIER_TIME_LITERAL}, '1hr', array('Ås'), service_classes => NULL, hidden_feeder_names => NULL)": (
        "exploration_report_refresh",
        {"now": time_at(-9, 30), "look_back": HOUR, "meters": MeterFilter("Ås")},
    ),
    f"meter_status(level => 6) {LAST_SEEN_PROJECTION}": (
        "meter_last_heard",
        {"level": 6},
    ),
    f"meter_status({EARLIER_TIME_LITERAL}) {LAST_SEEN_PROJECTION}": (
        "meter_last_heard",
        {"now": time_at(-9, 30)},
    ),
    f"meter_status({time_literal(time_at(3))}) {LAST_SEEN_PROJECTION}": (
        "meter_last_heard",
        {"now": time_at(3)},
    ),
}


@pytest.fixture(scope="module")
def session(spark, awkward_data, tmp_path_factory):
    session = spark.newSession()
    register_report_queries(
        session, str(awkward_data), str(tmp_path_factory.mktemp("reports"))
    )
    return session


@pytest.fixture(scope="module")
def outcomes(spark, session, request, awkward_data):
    def run_query_and_job(job_session, call):
        name, options = SQL_FUNCTION_CALLS[call]
        return collect_rows(session.sql(f"FROM {call}")), collect_rows(
            getattr(jobs, name)(job_session, str(awkward_data), **options)
        )

    cases = get_selected_cases(request, test_call_gives_what_its_job_gives)
    return run_concurrently(spark, run_query_and_job, [case["call"] for case in cases])


@pytest.mark.parametrize(
    "call", SQL_FUNCTION_CALLS, ids=[name for name, _ in SQL_FUNCTION_CALLS.values()]
)
def test_call_gives_what_its_job_gives(outcomes, call):
    result, expected = outcomes[call].result()
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "request_",
    [("1hour", "Auto", 100), ("365days", "1min", 1000), ("1day", "1hour", 24)],
)
def test_bin_step_matches_series_window(session, request_):
    window = SeriesWindow(*request_)
    assert collect_tuples(
        session.sql(
            f"FROM bin_step({time_literal(time_at())}, ?, ?, ?)", list(request_)
        )
    ) == [
        (
            window.time_range.start,
            time_at(),
            window.step // SECOND,
            window.widened,
            window.time_range.label,
        )
    ]


@pytest.mark.parametrize(
    "call",
    ["bin_step(look_back => '3weeks')", "meter_series_report(aggregation => 'median')"],
)
def test_rejects_unknown_options(session, call):
    with pytest.raises(Exception, match="must be one of"):
        session.sql(f"FROM {call}").collect()


def test_arguments_are_pushed_down_to_scan(session, capsys):
    session.sql(
        "FROM meter_series_report(look_back => '5min', tags => array('M2-current_amps'))"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(event_time" in plan and "Join" not in plan
    assert (
        "ReadSchema: struct<meter_id:string,event_time:timestamp,current_amps:double>"
        in plan
    )


def test_sql_functions_reflect_new_readings_and_refreshed_context(
    spark, data, output_dir
):
    session = spark.newSession()
    register_report_queries(session, str(data), output_dir)

    def get_card_metrics():
        visuals_df = session.sql("FROM exploration_report()")
        return collect_tuples(
            visuals_df.filter("visual = 'card'"), "meter_count", "energy_net_kwh"
        )

    assert get_card_metrics() == [(0, None)]
    data.add(meters=[{"meter_id": "M", "service_class": "Commercial"}])
    jobs.meter_context_refresh(spark, str(data), output_dir=output_dir)
    assert get_card_metrics() == [(1, None)]
    data.add(meter_readings=[make_reading("M", time_at(), energy_net_kwh=2.0)])
    assert get_card_metrics() == [(1, 2.0)]


def test_exploration_report_drops_old_readings_as_window_advances(
    spark, data, output_dir
):
    data.add(
        meters=[{"meter_id": "M", "service_class": "Commercial"}],
        meter_readings=[make_reading("M", time_at(-50), energy_net_kwh=1.0)],
        bus_messages=[
            make_meter_message("M", time_at(5), "interval_reading", energy_net_kwh=2.0)
        ],
    )
    options = {"look_back": HOUR, "output_dir": output_dir, "refresh_interval": SECOND}
    for repeat_for, expected_kwh in ((0 * SECOND, 3.0), (SECOND, 2.0)):
        visuals_df = jobs.live_exploration_report(
            spark, str(data), repeat_for=repeat_for, **options
        )
        totals = collect_tuples(visuals_df.groupBy("visual").sum("energy_net_kwh"))
        assert totals == [(name, expected_kwh) for name in ("card", "map", "trend")]
