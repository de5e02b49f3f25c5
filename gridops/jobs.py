"""Entry points for all jobs in the library. Each takes a SparkSession and a data directory and returns a DataFrame."""

from gridops.plans.assets.context import meter_context_card, meter_context_refresh
from gridops.plans.assets.loading import load_reference_tables, reference_tables_load
from gridops.plans.catalog import live_map_queries, named_query_catalog
from gridops.plans.fleet.performance import journey_performance, tire_pressure_summary
from gridops.plans.fleet.routes import route_densify, route_deviation, route_files_load
from gridops.plans.fleet.tracking import (
    track_simplification,
    vehicle_fleet_roster,
    vehicle_positions,
    vehicle_tracking_feed,
    vehicle_tracks,
)
from gridops.plans.learning.failure_risk import meter_failure_risk, score_failure_risk
from gridops.plans.learning.load_shapes import load_shape_clusters
from gridops.plans.maps.layers import service_area_cells, transmission_lines_load
from gridops.plans.maps.service_map import service_map_refresh
from gridops.plans.meters.dashboard import (
    cell_status_map,
    class_feeder_summary,
    class_minute_energy,
    meter_last_heard,
    meter_latest_reading,
    meter_summary,
    meter_totals,
    reading_details,
)
from gridops.plans.meters.delivery import (
    ingest_latency_percentiles,
    reporting_meters_estimate,
)
from gridops.plans.meters.exploration import (
    avg_power_by_feeder_class,
    calendar_load_profile,
    energy_map_points,
    exploration_facets,
    exploration_report_refresh,
    hierarchy_rollup,
    meter_type_shares,
    metric_trend_by_minute,
)
from gridops.plans.meters.health import (
    active_meters,
    battery_depletion_forecast,
    failure_error_codes,
    low_battery_meters,
    meter_condition_feed,
)
from gridops.plans.meters.ledger import hourly_energy_ledger
from gridops.plans.meters.power_quality import (
    asset_peak_loading,
    electrical_consistency,
    feeder_power_quality,
    meter_supply_quality,
    thd_episodes,
)
from gridops.plans.outages.duration import (
    feeder_reliability,
    outage_restoration,
    outage_timeline,
)
from gridops.plans.outages.impact import (
    meters_with_outage,
    most_impacted_transformer,
    outage_gasp_correlation,
)
from gridops.plans.outages.response import (
    closest_vehicle_per_transformer,
    crew_dispatch,
    crew_response_times,
    outage_areas,
)
from gridops.plans.series.analysis import (
    load_period_detection,
    seasonal_load_decomposition,
    tag_anomaly_scan,
    tag_series_aggregations,
    tag_series_filled,
    tag_series_stats,
)
from gridops.plans.series.comparison import tag_comparison_report
from gridops.plans.series.correlation import (
    correlated_tag_search,
    metric_correlation_matrix,
    neighbour_voltage_correlation,
    tag_correlation,
    transformer_voltage_agreement,
)
from gridops.plans.series.reports import (
    meter_series_chart,
    meter_series_report,
    series_window_steps,
    vehicle_series_report,
)
from gridops.plans.series.tags import tag_metadata, tag_telemetry, tagged_assets
from gridops.plans.weather.exposure import (
    outage_weather_correlation,
    transformer_storm_exposure,
    vehicle_storm_exposure,
)
from gridops.plans.weather.impact import (
    lines_in_storm,
    storm_affected_assets,
    storm_downstream_meters,
    worst_hit_feeders,
    worst_hit_transformers,
)
from gridops.plans.weather.zones import latest_storm_zones, storm_zone_cell_cover
from gridops.streaming.alerts import (
    thd_sustained_alert_stream,
    unresponsive_meter_stream,
)
from gridops.streaming.boards import (
    feeder_balance_refresh,
    live_closest_truck,
    live_outage_board,
)
from gridops.streaming.credits import asset_change_stream
from gridops.streaming.dashboard import meter_dashboard_refresh
from gridops.streaming.dedup import message_dedup_stream
from gridops.streaming.ingest import (
    meter_stream_ingest,
    vehicle_stream_ingest,
    weather_stream_ingest,
)
from gridops.streaming.minutes import cycle_counters_stream, minute_energy_stream
from gridops.streaming.model import meter_model_refresh
from gridops.streaming.outages import (
    outage_episodes_stream,
    outage_gasp_stream_join,
    outage_weather_stream,
)
from gridops.streaming.publish import message_relay_stream, meter_message_publish
from gridops.streaming.readings import (
    late_reading_split,
    latest_reading_upsert,
    reading_enrichment_stream,
)
from gridops.streaming.register import apply_asset_changes
from gridops.streaming.reports import live_exploration_report, live_report_queries
from gridops.streaming.rollups import long_range_rollups, long_range_series_report
from gridops.streaming.store import (
    compact_store,
    superseded_folders,
    telemetry_store_ingest,
)
from gridops.streaming.storms import storm_outage_stream

__all__ = [
    "meter_context_refresh",
    "meter_context_card",
    "load_reference_tables",
    "reference_tables_load",
    "named_query_catalog",
    "journey_performance",
    "tire_pressure_summary",
    "route_files_load",
    "route_densify",
    "route_deviation",
    "vehicle_tracking_feed",
    "vehicle_positions",
    "vehicle_tracks",
    "vehicle_fleet_roster",
    "meter_failure_risk",
    "score_failure_risk",
    "load_shape_clusters",
    "service_area_cells",
    "transmission_lines_load",
    "service_map_refresh",
    "meter_summary",
    "class_feeder_summary",
    "meter_totals",
    "class_minute_energy",
    "cell_status_map",
    "meter_last_heard",
    "reading_details",
    "meter_latest_reading",
    "ingest_latency_percentiles",
    "reporting_meters_estimate",
    "metric_trend_by_minute",
    "exploration_facets",
    "energy_map_points",
    "hierarchy_rollup",
    "meter_type_shares",
    "calendar_load_profile",
    "avg_power_by_feeder_class",
    "low_battery_meters",
    "meter_condition_feed",
    "active_meters",
    "failure_error_codes",
    "battery_depletion_forecast",
    "electrical_consistency",
    "feeder_power_quality",
    "thd_episodes",
    "asset_peak_loading",
    "outage_restoration",
    "outage_timeline",
    "feeder_reliability",
    "meters_with_outage",
    "most_impacted_transformer",
    "outage_gasp_correlation",
    "outage_areas",
    "closest_vehicle_per_transformer",
    "crew_dispatch",
    "tag_series_aggregations",
    "tag_series_filled",
    "tag_series_stats",
    "tag_anomaly_scan",
    "seasonal_load_decomposition",
    "load_period_detection",
    "tag_correlation",
    "metric_correlation_matrix",
    "neighbour_voltage_correlation",
    "transformer_voltage_agreement",
    "meter_series_report",
    "meter_series_chart",
    "vehicle_series_report",
    "series_window_steps",
    "tag_telemetry",
    "tag_metadata",
    "tagged_assets",
    "transformer_storm_exposure",
    "vehicle_storm_exposure",
    "outage_weather_correlation",
    "storm_affected_assets",
    "worst_hit_transformers",
    "worst_hit_feeders",
    "storm_downstream_meters",
    "lines_in_storm",
    "latest_storm_zones",
    "storm_zone_cell_cover",
    "thd_sustained_alert_stream",
    "unresponsive_meter_stream",
    "meter_dashboard_refresh",
    "message_dedup_stream",
    "meter_stream_ingest",
    "vehicle_stream_ingest",
    "weather_stream_ingest",
    "minute_energy_stream",
    "cycle_counters_stream",
    "outage_gasp_stream_join",
    "outage_weather_stream",
    "outage_episodes_stream",
    "meter_message_publish",
    "latest_reading_upsert",
    "reading_enrichment_stream",
    "late_reading_split",
    "storm_outage_stream",
    "live_map_queries",
    "exploration_report_refresh",
    "hourly_energy_ledger",
    "crew_response_times",
    "tag_comparison_report",
    "feeder_balance_refresh",
    "live_closest_truck",
    "live_outage_board",
    "telemetry_store_ingest",
    "compact_store",
    "superseded_folders",
    "long_range_rollups",
    "long_range_series_report",
    "apply_asset_changes",
    "asset_change_stream",
    "meter_supply_quality",
    "meter_model_refresh",
    "correlated_tag_search",
    "track_simplification",
    "message_relay_stream",
    "live_report_queries",
    "live_exploration_report",
]
