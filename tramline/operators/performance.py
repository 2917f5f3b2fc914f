"""Routes compared by riders, delay and speed.

Each measure is summed by route before routes are joined, so no row of one
source multiplies those of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramline.operators.delays import LABEL, unique_observations

#: Observed delays above so many minutes are late.
LATE_MINUTES = 5


def trips_run(trips: DataFrame, active: DataFrame, period: DataFrame) -> DataFrame:
    """Pairs of trip and date per route within the one-row ``period`` (first, last)."""
    days = (active.join(F.broadcast(period), F.col("service_date").between(F.col("first"), F.col("last")))
            .groupBy("service_id").agg(F.count(F.lit(1)).alias("days")))
    per_service = trips.groupBy("route_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_service.join(days, "service_id").groupBy("route_id")
            .agg(F.sum(F.col("n") * F.col("days")).alias("trips_run")))


def route_performance(routes: DataFrame, trips: DataFrame, active: DataFrame, records: DataFrame,
                      observations: DataFrame, speeds: DataFrame) -> DataFrame:
    """Every route with its trips run, riders, riders per trip, mean delay, share of late calls and speed, fewest
    riders per trip first.

    ``records`` are cleaned counter records; their first and last date are the
    period in which trips count. ``speeds`` holds route_id and speed_kmh.
    """
    period = records.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    riders = records.groupBy("route_id").agg(F.sum("ridership").cast("bigint").alias("riders"))
    late = (unique_observations(observations).where(F.col(LABEL).isNotNull())
            .join(trips.select("trip_id", "route_id"), "trip_id").groupBy("route_id")
            .agg(F.avg(LABEL).alias("mean_delay_minutes"),
                 F.avg((F.col(LABEL) > LATE_MINUTES).cast("double")).alias("late_share")))
    found = routes.select("route_id")
    for measure in (trips_run(trips, active, period), riders, late, speeds):
        found = found.join(measure, "route_id", "left")
    found = found.fillna(0, ["trips_run", "riders"]).withColumn(
        "riders_per_trip", F.try_divide(F.col("riders"), F.col("trips_run")))
    # One row per route: an ordered window over them is small.
    order = Window.orderBy(F.asc_nulls_last("riders_per_trip"), "route_id")
    return found.select(F.row_number().over(order).alias("rank"), "route_id", "trips_run", "riders", "riders_per_trip",
                        "mean_delay_minutes", "late_share", "speed_kmh")
