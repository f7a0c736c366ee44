"""Every job by name, with the expected-result SQL that states its result where one
exists. Used by the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripwright.plans import approximate as ap
from tripwright.plans import batch_tables as bt
from tripwright.plans import incremental as inc
from tripwright.plans import landing as ld
from tripwright.plans import models as ml
from tripwright.plans import network as nw
from tripwright.plans import network_graph as gr
from tripwright.plans import operations as op
from tripwright.plans import retention as rt
from tripwright.plans import synthetic as sy
from tripwright.plans import quality as qa
from tripwright.plans import uploads as up
from tripwright.streaming import uploads as su

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, tuple[Job, str | None]] = {
    "parse_trip_records": (bt.parse_trip_records, bt.PARSE_TRIP_RECORDS_SQL),
    "enrich_trips": (bt.enrich_trips, bt.ENRICH_TRIPS_SQL),
    "enrich_trips_corrected": (bt.enrich_trips_corrected, bt.ENRICH_TRIPS_CORRECTED_SQL),
    "peak_hours": (bt.peak_hours, bt.PEAK_HOURS_SQL),
    "peak_hours_corrected": (bt.peak_hours_corrected, bt.PEAK_HOURS_CORRECTED_SQL),
    "route_stats": (bt.route_stats, bt.ROUTE_STATS_SQL),
    "route_stats_corrected": (bt.route_stats_corrected, bt.ROUTE_STATS_CORRECTED_SQL),
    "batch_passenger_mean": (bt.batch_passenger_mean, bt.BATCH_PASSENGER_MEAN_SQL),
    "split_date_parts": (bt.split_date_parts, bt.SPLIT_DATE_PARTS_SQL),
    "departure_clock_seconds": (bt.departure_clock_seconds, bt.DEPARTURE_CLOCK_SECONDS_SQL),
    "parse_arrival_clock": (bt.parse_arrival_clock, bt.PARSE_ARRIVAL_CLOCK_SQL),
    "overnight_arrival_counts": (bt.overnight_arrival_counts, bt.OVERNIGHT_ARRIVAL_COUNTS_SQL),
    "batch_profile": (bt.batch_profile, bt.BATCH_PROFILE_SQL),
    "list_batches": (ld.list_batches, ld.LIST_BATCHES_SQL),
    "batch_output_names": (ld.batch_output_names, ld.BATCH_OUTPUT_NAMES_SQL),
    "pending_batches": (ld.pending_batches, ld.PENDING_BATCHES_SQL),
    "late_arriving_files": (ld.late_arriving_files, ld.LATE_ARRIVING_FILES_SQL),
    "feed_month_gaps": (ld.feed_month_gaps, ld.FEED_MONTH_GAPS_SQL),
    "incomplete_outputs": (ld.incomplete_outputs, ld.INCOMPLETE_OUTPUTS_SQL),
    "feed_freshness": (ld.feed_freshness, ld.FEED_FRESHNESS_SQL),
    "batch_row_counts": (ld.batch_row_counts, ld.BATCH_ROW_COUNTS_SQL),
    "validate_trip_records": (qa.validate_trip_records, qa.VALIDATE_TRIP_RECORDS_SQL),
    "quarantine_invalid_trips": (qa.quarantine_invalid_trips, qa.QUARANTINE_INVALID_TRIPS_SQL),
    "duplicate_trip_lines": (qa.duplicate_trip_lines, qa.DUPLICATE_TRIP_LINES_SQL),
    "deduplicate_trips": (qa.deduplicate_trips, qa.DEDUPLICATE_TRIPS_SQL),
    "late_records": (qa.late_records, qa.LATE_RECORDS_SQL),
    "duration_anomalies": (qa.duration_anomalies, qa.DURATION_ANOMALIES_SQL),
    "route_stats_overall": (nw.route_stats_overall, nw.ROUTE_STATS_OVERALL_SQL),
    "peak_hours_overall": (nw.peak_hours_overall, nw.PEAK_HOURS_OVERALL_SQL),
    "monthly_route_trend": (nw.monthly_route_trend, nw.MONTHLY_ROUTE_TREND_SQL),
    "route_month_over_month": (nw.route_month_over_month, nw.ROUTE_MONTH_OVER_MONTH_SQL),
    "route_ytd_ridership": (nw.route_ytd_ridership, nw.ROUTE_YTD_RIDERSHIP_SQL),
    "delay_category_mix": (nw.delay_category_mix, nw.DELAY_CATEGORY_MIX_SQL),
    "delay_category_by_transport_type": (nw.delay_category_by_transport_type, nw.DELAY_CATEGORY_BY_TRANSPORT_TYPE_SQL),
    "on_time_rate_by_route_month": (nw.on_time_rate_by_route_month, nw.ON_TIME_RATE_BY_ROUTE_MONTH_SQL),
    "top_delayed_routes_per_month": (nw.top_delayed_routes_per_month, nw.TOP_DELAYED_ROUTES_PER_MONTH_SQL),
    "top_departure_stations_per_month": (nw.top_departure_stations_per_month, nw.TOP_DEPARTURE_STATIONS_PER_MONTH_SQL),
    "station_pair_flows": (nw.station_pair_flows, nw.STATION_PAIR_FLOWS_SQL),
    "busiest_hour_per_route": (nw.busiest_hour_per_route, nw.BUSIEST_HOUR_PER_ROUTE_SQL),
    "weekday_hour_load": (nw.weekday_hour_load, nw.WEEKDAY_HOUR_LOAD_SQL),
    "daily_ridership": (nw.daily_ridership, nw.DAILY_RIDERSHIP_SQL),
    "daily_ridership_rolling_7d": (nw.daily_ridership_rolling_7d, nw.DAILY_RIDERSHIP_ROLLING_7D_SQL),
    "extreme_delay_days": (nw.extreme_delay_days, nw.EXTREME_DELAY_DAYS_SQL),
    "delay_histogram_by_type": (nw.delay_histogram_by_type, nw.DELAY_HISTOGRAM_BY_TYPE_SQL),
    "route_delay_by_hour": (nw.route_delay_by_hour, nw.ROUTE_DELAY_BY_HOUR_SQL),
    "station_delay_hotspots": (nw.station_delay_hotspots, nw.STATION_DELAY_HOTSPOTS_SQL),
    "route_service_span": (nw.route_service_span, nw.ROUTE_SERVICE_SPAN_SQL),
    "route_headways": (nw.route_headways, nw.ROUTE_HEADWAYS_SQL),
    "route_station_coverage": (nw.route_station_coverage, nw.ROUTE_STATION_COVERAGE_SQL),
    "transport_type_share_by_month": (nw.transport_type_share_by_month, nw.TRANSPORT_TYPE_SHARE_BY_MONTH_SQL),
    "approx_delay_quantiles_by_route": (ap.approx_delay_quantiles_by_route, None),
    "approx_passenger_quantiles_by_hour": (ap.approx_passenger_quantiles_by_hour, None),
    "approx_distinct_station_pairs_by_route": (
        ap.approx_distinct_station_pairs_by_route,
        ap.APPROX_DISTINCT_STATION_PAIRS_BY_ROUTE_SQL,
    ),
    "approx_top_station_pairs": (ap.approx_top_station_pairs, ap.APPROX_TOP_STATION_PAIRS_SQL),
    "station_network_components": (gr.station_network_components, None),
    "station_hops_from_hub": (gr.station_hops_from_hub, None),
    "process_pending_batches": (inc.process_pending_batches, inc.PROCESS_PENDING_BATCHES_SQL),
    "run_summary": (inc.run_summary, inc.RUN_SUMMARY_SQL),
    "process_backlog": (inc.process_backlog, inc.PROCESS_BACKLOG_SQL),
    "reprocess_batches": (inc.reprocess_batches, inc.REPROCESS_BATCHES_SQL),
    "backfill_corrected_outputs": (inc.backfill_corrected_outputs, inc.BACKFILL_CORRECTED_OUTPUTS_SQL),
    "regroup_by_service_month": (inc.regroup_by_service_month, inc.REGROUP_BY_SERVICE_MONTH_SQL),
    "archive_oldest": (rt.archive_oldest, rt.ARCHIVE_OLDEST_SQL),
    "apply_retention": (rt.apply_retention, rt.APPLY_RETENTION_SQL),
    "service_calendar": (sy.service_calendar, sy.SERVICE_CALENDAR_SQL),
    "sample_weather_days": (sy.sample_weather_days, None),
    "draw_trips": (sy.draw_trips, None),
    "inject_night_buses": (sy.inject_night_buses, None),
    "inject_short_rides": (sy.inject_short_rides, None),
    "apply_weather": (sy.apply_weather, None),
    "generate_trips": (sy.generate_trips, None),
    "generate_trips_corrected": (sy.generate_trips_corrected, None),
    "hourly_load_forecast": (ml.hourly_load_forecast, None),
    "long_delay_risk_model": (ml.long_delay_risk_model, None),
    "hourly_load_forecast_backtest": (ml.hourly_load_forecast_backtest, None),
    "long_delay_risk_backtest": (ml.long_delay_risk_backtest, None),
    "run_upload_folder": (up.run_upload_folder, None),
    "stream_csv_uploads": (su.stream_csv_uploads, None),
    "curate_trips": (op.curate_trips, op.CURATE_TRIPS_SQL),
    "vehicles_in_service": (op.vehicles_in_service, op.VEHICLES_IN_SERVICE_SQL),
    "earliest_arrivals": (op.earliest_arrivals, op.EARLIEST_ARRIVALS_SQL),
    "transfer_waits": (op.transfer_waits, op.TRANSFER_WAITS_SQL),
    "minimum_fleet": (op.minimum_fleet, op.MINIMUM_FLEET_SQL),
    "feed_month_status": (ld.feed_month_status, ld.FEED_MONTH_STATUS_SQL),
    "route_punctuality_trend": (nw.route_punctuality_trend, nw.ROUTE_PUNCTUALITY_TREND_SQL),
}
