"""Observed delays: the model training set and its descriptive statistics.

Observations are joined to stop events on (trip_id, stop_sequence). Both
sides are de-duplicated first (repeated deliveries share obs_id; repeated
calls share trip and sequence), so one observation yields at most one row.
Quantiles use Spark's exact ``percentile`` aggregate, whose partial buffers
count distinct values (delays are recorded to the hundredth of a minute, so
the buffer is bounded by the value range, not by the row count); the
approximate variant uses ``percentile_approx`` sketches for unbounded domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramline.functions.route_types import route_type_plot_label
from tramline.functions.times import clock_seconds, hour_of_clock, rush_hour_flag, time_period, with_gtfs_seconds
from tramline.operators.common import equal_width_histogram, top_k
from tramline.operators.timetable import distinct_calls, with_route, with_times

#: Model inputs, in the order the model sees them.
FEATURES = ("hour", "is_rush_hour", "route_type", "time_period", "route_type_name",
            "stop_sequence", "is_first_stop", "is_last_stop", "weather_condition")
TEXT_FEATURES = ("time_period", "route_type_name")
LABEL = "delay_minutes"


def unique_observations(observations: DataFrame) -> DataFrame:
    """One row per obs_id (rows sharing an obs_id are the same delivery)."""
    return observations.dropDuplicates(["obs_id"])


def delay_training_set(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                       observations: DataFrame) -> DataFrame:
    """Observed delays joined to the features of their calls; rows with any null dropped.

    The timetable is shuffled once, as one row for each trip with its calls.
    Times, routes and modes are found for the observed calls alone.
    """
    obs = unique_observations(observations).select(
        "obs_id", "trip_id", "stop_sequence", "weather_condition", LABEL)
    trip_calls = stop_times.groupBy("trip_id").agg(
        F.collect_list(F.struct("stop_sequence", "arrival_time")).alias("calls"),
        F.max("stop_sequence").alias("last_sequence"))
    seq = F.col("stop_sequence")
    # Repeated rows of a call are copies, so the first will do. Without a call there is no hour, and the row drops out.
    call = F.get(F.filter("calls", lambda c: c["stop_sequence"] == seq), F.lit(0))
    observed = (obs.join(trip_calls, "trip_id").withColumn("arrival_time", call["arrival_time"]).drop("calls")
                .withColumn("is_first_stop", (seq == 1).cast("int"))
                .withColumn("is_last_stop", (seq == F.col("last_sequence")).cast("int")))
    timed = (with_gtfs_seconds(observed, {"arrival_seconds": "arrival_time"})
             .withColumn("hour", hour_of_clock(clock_seconds("arrival_seconds")))
             .withColumn("is_rush_hour", rush_hour_flag("hour")).withColumn("time_period", time_period("hour")))
    # Forests draw their rows by position, so the rows keep the order of the timetable.
    return (with_route(timed, trips, routes)
            .select("obs_id", "trip_id", *FEATURES, LABEL).dropna(subset=[*FEATURES, LABEL])
            .sortWithinPartitions("trip_id", "stop_sequence"))


def delay_summary(training: DataFrame) -> DataFrame:
    """One row: count, mean, median, maximum and minimum delay."""
    d = F.col(LABEL)
    return training.agg(F.count(F.lit(1)).alias("num_rows"), F.avg(d).alias("mean_delay"),
                        F.percentile(d, 0.5).alias("median_delay"),
                        F.max(d).alias("max_delay"), F.min(d).alias("min_delay"))


def delay_histogram(training: DataFrame, bins: int = 30) -> DataFrame:
    """Delays in equal-width bins between the minimum and maximum; every row counts."""
    return equal_width_histogram(training, LABEL, bins, "lower_minutes", "upper_minutes",
                                 "num_rows")


def delay_by_hour(training: DataFrame) -> DataFrame:
    """Row count and mean delay per hour."""
    return training.groupBy("hour").agg(F.count(F.lit(1)).alias("num_rows"),
                                        F.avg(LABEL).alias("mean_delay"))


def delay_by_route_type(training: DataFrame) -> DataFrame:
    """Five-number summary per route type with linearly interpolated quartiles."""
    d = F.col(LABEL)
    q = F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (training.groupBy("route_type")
            .agg(F.count(F.lit(1)).alias("num_rows"), F.min(d).alias("min_delay"),
                 q.alias("q"), F.max(d).alias("max_delay"))
            .select("route_type", route_type_plot_label("route_type").alias("label"),
                    "num_rows", "min_delay", F.col("q")[0].alias("q1_delay"),
                    F.col("q")[1].alias("median_delay"), F.col("q")[2].alias("q3_delay"),
                    "max_delay"))


def approximate_delay_quantiles(training: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`delay_by_route_type` with sketch quantiles (rank error <= 1/accuracy)."""
    d = F.col(LABEL)
    q = F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy)
    return (training.groupBy("route_type")
            .agg(F.count(F.lit(1)).alias("num_rows"), F.min(d).alias("min_delay"),
                 q.alias("q"), F.max(d).alias("max_delay"))
            .select("route_type", "num_rows", "min_delay", F.col("q")[0].alias("q1_delay"),
                    F.col("q")[1].alias("median_delay"), F.col("q")[2].alias("q3_delay"),
                    "max_delay"))


#: A delay above this many minutes counts as late in the hotspot report.
LATE_MINUTES = 5.0


def stop_delay_hotspots(stop_times: DataFrame, observations: DataFrame, stops: DataFrame,
                        min_observations: int = 20, k: int | None = 20) -> DataFrame:
    """Stops ranked by mean observed delay, where delays build up.

    Each delivered observation counts once. Its stop is the one it reports,
    or, when it names none, the stop of its call in the timetable (trip and
    sequence). Stops with fewer than ``min_observations`` delays are left out
    so that a handful of readings cannot top the list. Ranked by mean delay,
    then stop id; ``k`` keeps the first k (``None`` keeps all).

    The per-stop aggregation is partial (map-side), so a stop that holds a
    large share of all observations, such as a hub, adds one row per task to
    the shuffle, not its observations.
    """
    obs = (unique_observations(observations).where(F.col(LABEL).isNotNull())
           .select("trip_id", "stop_sequence", F.col("stop_id").alias("reported_stop"), LABEL))
    calls = distinct_calls(stop_times.select("trip_id", "stop_sequence", "stop_id"))
    located = (obs.join(calls, ["trip_id", "stop_sequence"], "left")
               .select(F.coalesce("reported_stop", "stop_id").alias("stop_id"), LABEL))
    d = F.col(LABEL)
    per_stop = (located.where(F.col("stop_id").isNotNull()).groupBy("stop_id")
                .agg(F.count(F.lit(1)).alias("num_observations"), F.avg(d).alias("mean_delay"),
                     F.max(d).alias("max_delay"),
                     F.avg((d > LATE_MINUTES).cast("double")).alias("share_late"))
                .where(F.col("num_observations") >= min_observations))
    order = [F.desc("mean_delay"), F.asc("stop_id")]
    cols = ["stop_id", "num_observations", "mean_delay", "max_delay", "share_late"]
    if k is None:
        # one row per qualifying stop, so the ranking window is bounded by the network
        ranked = per_stop.withColumn("rank", F.row_number().over(Window.orderBy(*order))
                                     .cast("int")).select("rank", *cols)
    else:
        ranked = top_k(per_stop, order, k, cols)
    names = stops.select("stop_id", "stop_name")
    return (ranked.join(names, "stop_id", "left")
            .select("rank", "stop_id", "stop_name", "num_observations", "mean_delay",
                    "max_delay", "share_late"))


def route_delay_profile(stop_times: DataFrame, trips: DataFrame,
                        observations: DataFrame) -> DataFrame:
    """Observed delay per route and hour of day: count, mean, maximum and share late.

    The hour is that of the observed call's timetabled arrival (as in the
    delay model's features), and the route that of its trip. Each delivered
    observation counts once; calls without a parsable arrival or a known trip
    are left out. The aggregation is partial, so a route with most of the
    observations adds one row per task and hour to the shuffle.
    """
    calls = with_times(distinct_calls(stop_times.select(
        "trip_id", "stop_sequence", "arrival_time", "departure_time"))).select(
        "trip_id", "stop_sequence", "hour")
    obs = (unique_observations(observations).where(F.col(LABEL).isNotNull())
           .select("trip_id", "stop_sequence", LABEL))
    rows = (obs.join(calls, ["trip_id", "stop_sequence"])
            .join(trips.select("trip_id", "route_id"), "trip_id")
            .where(F.col("route_id").isNotNull() & F.col("hour").isNotNull()))
    d = F.col(LABEL)
    return rows.groupBy("route_id", "hour").agg(
        F.count(F.lit(1)).alias("num_observations"), F.avg(d).alias("mean_delay"),
        F.max(d).alias("max_delay"), F.avg((d > LATE_MINUTES).cast("double")).alias("share_late"))
