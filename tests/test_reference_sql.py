"""Queries against their reference SQL (run in DuckDB) on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tramline.operators import calendar_sql as cs, delays_sql as dq, demand_sql as ds
from tramline.operators import timetable_sql as ts, validation_sql as vs
from tramline.plans import delays, demand, jobs, network, timetable, validation

CASES = {
    "normalize_times": (timetable.normalize_times, ts.NORMALIZE_TIMES),
    "rush_hour_flag": (timetable.rush_hour_flag, ts.RUSH_HOUR_FLAG),
    "time_period": (timetable.time_period, ts.TIME_PERIOD),
    "terminal_stop_flags": (timetable.terminal_stop_flags, ts.TERMINAL_STOP_FLAGS),
    "stop_event_features": (timetable.stop_event_features, ts.STOP_EVENT_FEATURES),
    "route_type_names": (timetable.route_type_names, ts.ROUTE_TYPE_NAMES),
    "route_type_counts": (timetable.route_type_counts, ts.ROUTE_TYPE_COUNTS),
    "feed_summary": (timetable.feed_summary, ts.FEED_SUMMARY),
    "located_stops": (timetable.located_stops, ts.LOCATED_STOPS),
    "network_center": (timetable.network_center, ts.NETWORK_CENTER),
    "route_stops": (timetable.route_stops, ts.ROUTE_STOPS),
    "route_patterns": (timetable.route_patterns, ts.ROUTE_PATTERNS),
    "route_geometries": (timetable.route_geometries, ts.ROUTE_GEOMETRIES),
    "demand_forecast_run": (jobs.demand_forecast_run, ds.DEMAND_FORECAST_RUN_7_DAYS),
    "top_routes_by_trips": (timetable.top_routes_by_trips, ts.TOP_ROUTES_BY_TRIPS_TOP10),
    "top_routes_by_stops": (timetable.top_routes_by_stops, ts.TOP_ROUTES_BY_STOPS_TOP10),
    "rush_hour_slowest_routes": (timetable.rush_hour_slowest_routes,
                                 ts.RUSH_HOUR_SLOWEST_ROUTES_TOP10),
    "ride_edges": (network.ride_edges, ts.RIDE_EDGES_TRAVEL_TIME),
    "network_vertices": (network.network_vertices, ts.NETWORK_VERTICES),
    "transfer_edges": (network.transfer_edges, ts.TRANSFER_EDGES_TRAVEL_TIME),
    "network_edges": (network.network_edges, ts.NETWORK_EDGES_TRAVEL_TIME),
    "degree_centrality": (network.degree_centrality, ts.DEGREE_CENTRALITY),
    "connected_components": (network.connected_components, ts.CONNECTED_COMPONENTS),
    "clustering_coefficient": (network.clustering_coefficient, ts.CLUSTERING_COEFFICIENT),
    "delay_training_set": (delays.delay_training_set, ts.DELAY_TRAINING_SET),
    "delay_summary": (delays.delay_summary, ts.DELAY_SUMMARY),
    "delay_by_hour": (delays.delay_by_hour, ts.DELAY_BY_HOUR),
    "delay_by_route_type": (delays.delay_by_route_type, ts.DELAY_BY_ROUTE_TYPE),
    "delay_histogram": (delays.delay_histogram, ts.DELAY_HISTOGRAM_30),
    "hourly_ridership": (demand.hourly_ridership, ds.HOURLY_RIDERSHIP),
    "ridership_calendar": (demand.ridership_calendar, ds.RIDERSHIP_CALENDAR),
    "ridership_summary": (demand.ridership_summary, ds.RIDERSHIP_SUMMARY),
    "demand_by_hour": (demand.demand_by_hour, ds.DEMAND_BY_HOUR),
    "demand_by_weekday": (demand.demand_by_weekday, ds.DEMAND_BY_WEEKDAY),
    "demand_weekend_split": (demand.demand_weekend_split, ds.DEMAND_WEEKEND_SPLIT),
    "expected_load": (demand.expected_load, ds.EXPECTED_LOAD_AT_8),
    "peak_hours": (demand.peak_hours, ds.PEAK_HOURS_TOP3),
    "top_stops_by_ridership": (demand.top_stops_by_ridership, ds.TOP_STOPS_BY_RIDERSHIP_TOP10),
    "demand_profile": (demand.demand_profile, ds.DEMAND_PROFILE),
    "demand_forecast": (demand.demand_forecast, ds.DEMAND_FORECAST_7_DAYS),
    "daily_forecast": (demand.daily_forecast, ds.DAILY_FORECAST_7_DAYS),
    "forecast_totals": (demand.forecast_totals, ds.FORECAST_TOTALS_7_DAYS),
    "service_day_trips": (timetable.service_day_trips, cs.SERVICE_DAY_TRIPS),
    "stop_delay_hotspots": (delays.stop_delay_hotspots, dq.STOP_DELAY_HOTSPOTS_TOP20),
    "route_headways": (timetable.route_headways, cs.ROUTE_HEADWAYS),
    "route_performance": (lambda spark, folder: jobs.route_performance(spark, folder).drop("speed_kmh"),
                          cs.ROUTE_PERFORMANCE_WITHOUT_SPEED),
    "feed_validation": (validation.feed_validation, vs.FEED_VALIDATION),
    "demand_forecast_backtest": (demand.demand_forecast_backtest, ds.DEMAND_FORECAST_BACKTEST),
    "route_delay_profile": (delays.route_delay_profile, dq.ROUTE_DELAY_PROFILE),
}

SCALES = [s for s in os.environ.get("TRAMLINE_TEST_SCALES", "sf0.01,odd").split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    query, sql = CASES[name]
    assert_same(query(spark, folder), duck(folder), sql)
