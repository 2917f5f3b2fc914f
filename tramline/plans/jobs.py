"""End-to-end jobs: ingest, demand forecast run, streams, report and dashboard tables.

Each job writes its tables under an output folder (a fresh folder in the
shared work folder unless one is given) and returns a DataFrame read back
from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph import stats
from tramline.operators import demand as dm, geo, routes as rt
from tramline.operators import model as ml, performance
from tramline.operators.calendar import active_services
from tramline.plans import delays as delay_plans, timetable
from tramline.plans.network import load_network
from tramline.session import new_output_dir, path_join
from tramline.sources.feed import FEED_TABLES, read_table
from tramline.streaming import delays as streams


def feed_ingest(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                output_dir: str | None = None) -> DataFrame:
    """Load the eight feed tables by name, write each present one typed, report presence and rows.

    A missing table is reported, not fatal; a table that exists but cannot be
    read raises.
    """
    out = output_dir or new_output_dir(spark, "feed")
    report = []
    for name in FEED_TABLES:
        df = read_table(spark, source_dir, name, fmt, required=False)
        if df is None:
            report.append((name, False, 0))
            continue
        df.write.mode("overwrite").parquet(path_join(out, f"{name}.parquet"))
        report.append((name, True, spark.read.parquet(path_join(out, f"{name}.parquet")).count()))
    # Eight rows, one per feed table name, assembled from the per-table counts.
    return spark.createDataFrame(report, "table_name string, present boolean, num_rows bigint")


def demand_forecast_run(spark: SparkSession, data_dir: str, days: int = 7,
                        output_dir: str | None = None) -> DataFrame:
    """Clean the hourly counts, profile them, forecast ``days`` ahead and write the tables."""
    out = output_dir or new_output_dir(spark, "demand-forecast")
    raw = read_table(spark, data_dir, "ridership")
    dm.hourly_ridership(raw).write.mode("overwrite").parquet(f"{out}/hourly_ridership")
    dm.hourly_ridership_report(raw).write.mode("overwrite").parquet(f"{out}/cleaning_report")
    cleaned = spark.read.parquet(f"{out}/hourly_ridership")
    dm.demand_profile(cleaned).write.mode("overwrite").parquet(f"{out}/demand_profile")
    dm.demand_forecast(cleaned, days).write.mode("overwrite").parquet(f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    dm.daily_forecast(forecast).write.mode("overwrite").parquet(f"{out}/daily_forecast")
    return forecast


def analysis_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row: feed counts, connectivity and density, test R squared, forecast total, peak hour."""
    out = output_dir or new_output_dir(spark, "analysis-report")
    feed = {t: read_table(spark, data_dir, t, required=False)
            for t in ("agency", "routes", "stops", "trips", "stop_times")}
    counts = rt.feed_summary(spark, *feed.values()).drop("num_agencies")
    network = load_network(spark, data_dir)
    comps = stats.connected_components(spark, network)
    n, m = F.col("num_nodes"), F.col("num_edges")
    net = (network.vertices.agg(F.count(F.lit(1)).alias("num_nodes"))
           .crossJoin(network.edges.agg(F.count(F.lit(1)).alias("num_edges")))
           .crossJoin(comps.agg((F.count_distinct("component_id") == 1).alias("is_connected")))
           .select("num_nodes", "num_edges", "is_connected",
                   F.when(n == 1, F.lit(0.0)).when(n > 1, 2.0 * m / (n * (n - 1)))
                   .alias("network_density")))
    model = delay_plans.fitted_model(spark, data_dir)
    metrics = ml.regression_metrics(model.predict_many(ml.with_split(
        delay_plans.training_set(spark, data_dir))))
    test_r2 = metrics.where(F.col("split") == "test").agg(F.max("r2").alias("test_r2"))
    forecast = demand_forecast_run(spark, data_dir, output_dir=f"{out}/demand")
    total = dm.forecast_totals(dm.daily_forecast(forecast)).select("total_forecast").withColumnRenamed(
        "total_forecast", "forecast_total")
    ridership = read_table(spark, data_dir, "ridership")
    peak = dm.peak_hours(ridership, 1).agg(F.max("hour").alias("peak_hour"))
    report = (counts.crossJoin(net).crossJoin(test_r2).crossJoin(total).crossJoin(peak)
              .select("num_routes", "num_stops", "num_trips", "num_stop_times", "num_nodes",
                      "num_edges", "is_connected", "network_density", "test_r2",
                      "forecast_total", "peak_hour"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def dashboard_tables(spark: SparkSession, data_dir: str, hour: int = 14,
                     output_dir: str | None = None) -> DataFrame:
    """Write the six dashboard datasets, one table each; report rows written per dataset.

    A dataset whose input tables are absent is skipped and has no row.
    """
    out = output_dir or new_output_dir(spark, "dashboard")
    t = {name: read_table(spark, data_dir, name, required=False)
         for name in ("stops", "trips", "routes", "stop_times", "agency",
                      "delay_observations", "ridership")}
    have = lambda *names: all(t[n] is not None for n in names)
    datasets = []
    if have("stops"):
        datasets.append(("located_stops", lambda: geo.located_stops(t["stops"])))
    if have("routes", "stop_times", "trips", "stops", "delay_observations"):
        datasets.append(("route_delay_ranking", lambda: ml.route_delay_ranking(
            delay_plans.fitted_model(spark, data_dir), t["routes"], hour)))
    if have("ridership"):
        datasets.append(("demand_by_hour", lambda: dm.demand_by_hour(t["ridership"])))
    if have("stop_times", "stops", "trips"):
        datasets.append(("route_speeds", lambda: rt.route_speeds(
            timetable.trip_segments(spark, data_dir), t["trips"])))
    if have("ridership"):
        datasets.append(("daily_forecast", lambda: dm.daily_forecast(
            dm.demand_forecast(t["ridership"]))))
    if any(t[n] is not None for n in ("agency", "routes", "stops", "trips", "stop_times")):
        datasets.append(("feed_summary", lambda: rt.feed_summary(
            spark, t["agency"], t["routes"], t["stops"], t["trips"], t["stop_times"])))
    report = []
    for name, make in datasets:
        make().write.mode("overwrite").parquet(f"{out}/{name}")
        report.append((name, spark.read.parquet(f"{out}/{name}").count()))
    # One row per dataset written (at most six).
    return spark.createDataFrame(report, "dataset string, num_rows bigint")


def delay_observation_stream(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Run the upsert stream over all available observations; return the current table."""
    out = output_dir or new_output_dir(spark, "current-delays")
    streams.run_current_delays(spark, data_dir, f"{out}/table", f"{out}/checkpoint")
    return streams.current_delays(spark, f"{out}/table")


def delay_observations_hourly_stream(spark: SparkSession, data_dir: str,
                                     output_dir: str | None = None) -> DataFrame:
    """Run the hourly stream over all available observations; return its final groups."""
    out = output_dir or new_output_dir(spark, "hourly-delays")
    streams.run_hourly_delays(spark, data_dir, data_dir, f"{out}/table", f"{out}/checkpoint")
    return streams.hourly_delays(spark, f"{out}/table")


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route by riders per trip run, with its delays and speed, to find underperforming ones."""
    routes, trips, ridership, observations = (
        read_table(spark, data_dir, t) for t in ("routes", "trips", "ridership", "delay_observations"))
    calendars = (read_table(spark, data_dir, t, required=False) for t in ("calendar", "calendar_dates"))
    return performance.route_performance(
        routes, trips, active_services(*calendars), dm.kept_records(ridership), observations,
        rt.route_speeds(timetable.trip_segments(spark, data_dir), trips))
