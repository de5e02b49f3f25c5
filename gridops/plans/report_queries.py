"""SQL table functions for the dashboard, series and exploration reports, always evaluated against current data.

Slicer selections are passed as arguments. Each is used only in expressions that Spark can constant-fold once it is
bound, so time filters are pushed down to the scan, and only the selected metrics and aggregation are computed.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from gridops.functions.common import AGGREGATIONS, as_list, text_literal
from gridops.functions.hexgrid import (
    CELL_SPACING,
    COARSE_LEVEL,
    cell_centre_sql,
    cell_id_sql,
    cell_of_sql,
)
from gridops.functions.series import make_decompose_udf, make_fill_linear_udf
from gridops.functions.timestamps import BIN_ORIGIN, epoch_micros, time_literal
from gridops.plans.live_queries import TableSql, define_functions
from gridops.plans.meters.dashboard import UNRESPONSIVE_MINUTES
from gridops.plans.meters.exploration import REPORT_FILTER, REPORT_METRICS
from gridops.plans.series.reports import ANOMALY_MARKER, ANOMALY_COMPONENTS
from gridops.sources.schemas import METRICS
from gridops.sources.tables import parquet_sql
from gridops.timeframe import (
    AUTO_STEP,
    BIN_LIMITS,
    DEFAULT_BIN_LIMIT,
    LOOKBACK_OPTIONS,
    PERIOD_OPTIONS,
    SECOND,
    SORT_PREFIX_PATTERN,
    STEP_OPTIONS,
    parse_span,
)

# Exploration report filters, each mapped to the context column it applies to.
_INCLUDE_FILTERS = {
    "cities": "mtr_city",
    "feeder_names": "fdr_feeder_name",
    "service_classes": "mtr_service_class",
}
_EXCLUDE_FILTERS = {
    "hidden_cities": "mtr_city",
    "hidden_feeder_names": "fdr_feeder_name",
}


def define_report_functions(
    spark: SparkSession, context_path: str, table: TableSql, now: datetime
) -> None:
    """Register the report functions over the stored meter context and readings. `now` sets their default `now`.

    `table` must also resolve `latest_readings` and `known_metrics`: minimal subsets of the readings that preserve,
    respectively, the latest readings as of any time from `now` on, and the set of tags.
    """
    spark.udf.register("series_filled", make_fill_linear_udf())
    spark.udf.register(
        "series_marked", make_decompose_udf(period=None, parts=ANOMALY_COMPONENTS)
    )
    now_param = f"now TIMESTAMP DEFAULT {time_literal(now)}"
    context = parquet_sql(context_path)
    window_params = f"""{now_param}, look_back STRING DEFAULT '1hour',
        preferred_step STRING DEFAULT '{AUTO_STEP}', max_bins INT DEFAULT {DEFAULT_BIN_LIMIT},
        range_start TIMESTAMP DEFAULT NULL, range_end TIMESTAMP DEFAULT NULL"""
    filter_params = ", ".join(
        _list_parameter_sql(name, getattr(REPORT_FILTER, name))
        for name in _INCLUDE_FILTERS | _EXCLUDE_FILTERS
    )

    def tag_params_sql(default_metrics: Sequence[str]) -> str:
        return f"{_list_parameter_sql('tags', None)}, {_list_parameter_sql('metrics', default_metrics)}"

    series_params = f"{window_params}, {tag_params_sql(('active_power_kw', 'voltage_volts'))}, aggregation STRING DEFAULT 'avg'"
    readings = table("meter_readings")
    latest_readings = table("latest_readings")
    as_of_readings = f"""(
        SELECT * FROM {latest_readings} WHERE event_time <= now AND now >= {time_literal(now)} UNION ALL
        SELECT * FROM {readings} WHERE event_time <= now AND now < {time_literal(now)})"""
    queries = {
        "meter_context()": f"SELECT * FROM {context}",
        "meter_latest_reading()": _latest_reading_sql(latest_readings),
        f"meter_status({now_param}, level INT DEFAULT {COARSE_LEVEL})": _status_sql(
            as_of_readings, context
        ),
        f"meter_summary({now_param}, minutes INT DEFAULT 60)": _summary_sql(table),
        f"tag_telemetry({tag_params_sql(METRICS)})": f"SELECT tag, event_time, tag_value FROM ({_tag_values_sql(readings)})",
        "tag_metadata()": _tag_metadata_sql(table("known_metrics")),
        f"bin_step({window_params})": _bin_step_sql(),
        f"meter_series_report({series_params})": _series_report_sql(table),
        f"exploration_report({now_param}, look_back STRING DEFAULT '12hr', {filter_params})": _exploration_sql(
            table, context
        ),
    }
    define_functions(spark, queries)


def _array_literal(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, values))})"


def _list_parameter_sql(name: str, default: Sequence[str] | None) -> str:
    return f"{name} ARRAY<STRING> DEFAULT {'NULL' if default is None else _array_literal(as_list(default))}"


def _invalid_option_sql(argument: str, options: Iterable[object]) -> str:
    return f"raise_error({text_literal(f'{argument} must be one of ' + ', '.join(map(str, options)))})"


def _seconds(
    argument: str, labels: Sequence[str], extra_options: Mapping[str, int] | None = None
) -> str:
    """Build SQL that converts the option label in `argument` to seconds, ignoring case and any sort prefix."""
    options = {label: parse_span(label) // SECOND for label in labels} | dict(
        extra_options or {}
    )
    map_entries = ", ".join(
        f"'{label.lower()}', {seconds}L" for label, seconds in options.items()
    )
    normalised_label = (
        f"regexp_replace(lower(trim({argument})), r'{SORT_PREFIX_PATTERN}', '')"
    )
    return f"coalesce(try_element_at(map({map_entries}), {normalised_label}), {_invalid_option_sql(argument, options)})"


def _before_now_sql(seconds: str) -> str:
    return f"timestamp_micros(unix_micros(now) - 1000000 * {seconds})"


def _minutes_since_sql(timestamp: str) -> str:
    return f"floor(unix_seconds(now) / 60) - floor(unix_seconds({timestamp}) / 60)"


def _time_range_sql() -> tuple[str, str]:
    """Build the start and end expressions. `range_start` and `range_end` override the look-back bounds."""
    return (
        f"coalesce(range_start, {_before_now_sql(_seconds('look_back', PERIOD_OPTIONS))})",
        "coalesce(range_end, now)",
    )


def _preferred() -> str:
    return _seconds("preferred_step", STEP_OPTIONS, {AUTO_STEP: 0})


def _with_step_sql(query: str) -> str:
    """Add `step_seconds`: the smallest step option that satisfies the bin limit and is at least the preferred step."""
    start, end = _time_range_sql()
    min_step = f"greatest({_preferred()}, (unix_micros({end}) - unix_micros({start})) / 1000000 / max_bins)"
    allowed_steps = [parse_span(label) // SECOND for label in STEP_OPTIONS]
    step_cases = " ".join(
        f"WHEN least_step <= {seconds} THEN {seconds}L" for seconds in allowed_steps
    )
    return f"""
        SELECT * EXCEPT (least_step), CASE
            WHEN max_bins NOT BETWEEN 1 AND {max(BIN_LIMITS)} THEN raise_error('max_bins is out of range')
            {step_cases} ELSE raise_error('no listed step fits the range') END AS step_seconds
        FROM (SELECT *, {min_step} AS least_step FROM ({query}))"""


def _bin_step_sql() -> str:
    def format_iso(timestamp: str) -> str:
        utc_wall_time = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
        return f"replace(string({utc_wall_time}), ' ', 'T')"

    return f"""
        SELECT *, {_preferred()} NOT IN (0, step_seconds) AS widened,
               concat({format_iso("start_time")}, ' - ', {format_iso("end_time")}) AS period_label
        FROM ({_with_step_sql("SELECT {} AS start_time, {} AS end_time".format(*_time_range_sql()))})"""


def _latest_reading_sql(readings: str) -> str:
    window_spec = "PARTITION BY xxhash64(meter_id), meter_id ORDER BY event_time DESC, reading_id DESC"
    ranked = f"SELECT *, row_number() OVER ({window_spec}) AS age FROM {readings}"
    return f"SELECT * EXCEPT (age) FROM ({ranked}) WHERE age = 1"


def _status_sql(readings: str, context: str) -> str:
    def case_by_level(build_expr: Callable[[int], str]) -> str:
        cases = " ".join(
            f"WHEN {level} THEN {build_expr(level)}" for level in CELL_SPACING
        )
        return (
            f"CASE level {cases} ELSE {_invalid_option_sql('level', CELL_SPACING)} END"
        )

    cells = f"""
        SELECT mtr_meter_id AS meter_id, {case_by_level(partial(cell_of_sql, "mtr_longitude", "mtr_latitude"))} AS cell
        FROM {context}"""
    return f"""
        SELECT * EXCEPT (cell), {_minutes_since_sql("event_time")} AS minutes_since_last,
               {case_by_level(partial(cell_id_sql, "cell"))} AS cell_id,
               {case_by_level(lambda level: cell_centre_sql("cell", level)[0])} AS cell_longitude,
               {case_by_level(lambda level: cell_centre_sql("cell", level)[1])} AS cell_latitude
        FROM ({_latest_reading_sql(readings)}) JOIN ({cells}) USING (meter_id)"""


def _summary_sql(table: TableSql) -> str:
    return f"""
        SELECT *, minutes_since_last > {UNRESPONSIVE_MINUTES} AS is_unresponsive FROM (
            SELECT * EXCEPT (last_time), {_minutes_since_sql("last_time")} AS minutes_since_last FROM (
                SELECT meter_id, sum(energy_delivered_kwh) AS energy_delivered_kwh,
                       sum(energy_net_kwh) AS energy_net_kwh, min(frequency_hz) AS min_frequency_hz,
                       max(frequency_hz) AS max_frequency_hz, max(event_time) AS last_time
                FROM {table("meter_readings", (_before_now_sql("60L * minutes"), "now"))} GROUP BY meter_id))"""


def _tag_values_sql(readings: str) -> str:
    """Build SQL that unpivots `readings` to long format, for the given `tags` or else the `metrics` of all meters."""
    joined_tags = "concat(' ', array_join(tags, ' '), ' ')"
    metric_columns = (
        f"if(coalesce(contains({joined_tags}, '-{name} '), array_contains(metrics, '{name}')), {name}, NULL) AS {name}"
        for name in METRICS
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in METRICS)
    return f"""
        SELECT * FROM (
            SELECT *, concat(meter_id, '-', metric) AS tag FROM (
                SELECT meter_id, event_time, stack({len(METRICS)}, {stack_args}) AS (metric, tag_value)
                FROM (SELECT meter_id, event_time, {", ".join(metric_columns)} FROM {readings}
                      WHERE tags IS NULL OR contains({joined_tags}, concat(' ', meter_id, '-')))))
        WHERE tag_value IS NOT NULL AND (tags IS NULL OR array_contains(tags, tag))"""


def _tag_metadata_sql(readings: str) -> str:
    reported_metrics = ", ".join(
        f"if(count({name}) > 0, '{name}', NULL)" for name in METRICS
    )
    return f"""
        SELECT concat(meter_id, '-', metric) AS tag, meter_id AS meter, metric
        FROM (SELECT meter_id, explode(array_compact(array({reported_metrics}))) AS metric FROM {readings} GROUP BY meter_id)"""


def _series_report_sql(table: TableSql) -> str:
    origin = epoch_micros(BIN_ORIGIN) // 10**6
    values = _with_step_sql(_tag_values_sql(table("meter_readings", _time_range_sql())))
    agg_exprs = {name: f"{name}(tag_value)" for name in AGGREGATIONS} | {
        "count_distinct": "count(DISTINCT tag_value)"
    }
    agg_cases = " ".join(f"WHEN '{name}' THEN by_{name}" for name in agg_exprs)
    bins = f"""
        SELECT *, CASE aggregation {agg_cases} ELSE {_invalid_option_sql("aggregation", agg_exprs)} END AS value FROM (
            SELECT meter_id, metric, step_seconds, floor((unix_seconds(event_time) - {origin}) / step_seconds) AS bin,
                   {", ".join(f"double({expr}) AS by_{name}" for name, expr in agg_exprs.items())}
            FROM ({values}) GROUP BY ALL)"""
    points = "(known.bin AS bins, known.value AS `values`, bigint(NULL) AS first_bin, bigint(NULL) AS last_bin)"
    flagged_series = f"""
        SELECT meter_id, metric, step_seconds, inline(array(series_marked(series_filled({points}))))
        FROM (SELECT meter_id, metric, step_seconds, collect_list((bin, value)) AS known FROM ({bins}) GROUP BY ALL)"""
    return f"""
        SELECT concat(meter_id, '-', metric) AS tag,
               timestamp_seconds({origin} + (first_bin + place) * step_seconds) AS bin_start, meter_id, metric,
               point.series_value, period, if(point.anomaly_flag != 0, point.series_value, NULL) AS anomaly,
               if(point.anomaly_flag != 0, '{ANOMALY_MARKER}', '') AS anomaly_indicator
        FROM ({flagged_series}) LATERAL VIEW posexplode(arrays_zip(series_value, anomaly_flag)) AS place, point"""


def _exploration_sql(table: TableSql, context: str) -> str:
    predicates = [
        f"({name} IS NULL OR array_contains({name}, {column}))"
        for name, column in _INCLUDE_FILTERS.items()
    ]
    predicates += [
        f"array_contains({name}, {column}) IS NOT TRUE"
        for name, column in _EXCLUDE_FILTERS.items()
    ]
    selected_meters = f"""
        SELECT mtr_meter_id AS meter_id, mtr_longitude AS longitude, mtr_latitude AS latitude
        FROM {context} WHERE {" AND ".join(predicates)}"""
    recent_readings = table(
        "meter_readings",
        (_before_now_sql(_seconds("look_back", LOOKBACK_OPTIONS)), None),
    )
    minute_aggregates = f"""
        SELECT meter_id, timestamp_seconds(60 * floor(unix_seconds(event_time) / 60)) AS minute_start,
               sum(energy_net_kwh) AS energy, min(frequency_hz) AS lowest, max(frequency_hz) AS highest,
               {", ".join(f"sum({name}) AS sum_{name}, count({name}) AS count_{name}" for name in REPORT_METRICS)}
        FROM {recent_readings} GROUP BY ALL"""
    # Union an all-null row so the 'card' total is still returned when no meter matches the filters.
    return f"""
        SELECT * FROM (
            SELECT CASE 0 WHEN grouping(minute_start) THEN 'trend' WHEN grouping(longitude) THEN 'map' ELSE 'card' END
                       AS visual,
                   minute_start, longitude, latitude, count(DISTINCT meter_id) AS meter_count,
                   sum(energy) AS energy_net_kwh, min(lowest) AS min_frequency_hz, max(highest) AS max_frequency_hz,
                   {", ".join(f"try_divide(sum(sum_{n}), sum(count_{n})) AS avg_{n}" for n in REPORT_METRICS)}
            FROM ({selected_meters} UNION ALL SELECT NULL, NULL, NULL) LEFT JOIN ({minute_aggregates}) USING (meter_id)
            GROUP BY GROUPING SETS ((), (minute_start), (longitude, latitude)))
        WHERE visual = 'card' OR (meter_count > 0 AND (visual = 'map' OR minute_start IS NOT NULL))"""
