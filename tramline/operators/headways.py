"""How often routes serve their stops on each service date.

The timetable is not repeated for every date. A route's dates on which the
same of its services run have the same departures, so headways are found once
for each such set of services and then given to its dates. All departures of a
route at a stop are gathered once, by service, and each set of services takes
its own from there, so what is shuffled grows with the timetable alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.times import with_gtfs_seconds
from tramline.operators.timetable import distinct_calls, with_terminal_flags


def route_day_patterns(trips: DataFrame, active: DataFrame) -> DataFrame:
    """The sets of services that run together on a route: route_id, pattern, services and dates.

    ``pattern`` is the first of its ``dates``. A route has no more patterns than dates.
    """
    return (trips.select("route_id", "service_id").distinct().join(active, "service_id")
            .groupBy("route_id", "service_date").agg(F.sort_array(F.collect_set("service_id")).alias("services"))
            .groupBy("route_id", "services")
            .agg(F.min("service_date").alias("pattern"), F.collect_set("service_date").alias("dates")))


def departures(stop_times: DataFrame) -> DataFrame:
    """Calls with a departure time, each once, without the last call of each trip."""
    calls = with_terminal_flags(distinct_calls(stop_times.select("trip_id", "stop_sequence", "stop_id", "departure_time")))
    return (with_gtfs_seconds(calls.where("is_last_stop = 0"), {"departure": "departure_time"})
            .where("departure is not null").select("trip_id", "stop_id", "departure"))


def route_headways(stop_times: DataFrame, trips: DataFrame, active: DataFrame) -> DataFrame:
    """Departures, first and last of them, mean and longest gap by date, route, direction and stop.

    ``active`` holds the service_id and service_date of all services that run.
    Times count from the start of the service day, so a departure at 25:10:00
    belongs to the date its trip began. A single departure has no gap.
    """
    keys = ["route_id", "direction_id", "stop_id"]
    calls = departures(stop_times).join(trips.select("trip_id", "route_id", "service_id", "direction_id"), "trip_id")
    # Both groupings below keep to this one partitioning.
    served = (calls.select(*keys, "service_id", "departure").repartition(*keys)
              .groupBy(*keys, "service_id").agg(F.collect_list("departure").alias("times"))
              .groupBy(*keys).agg(F.collect_list(F.struct("service_id", "times")).alias("by_service")))
    patterns = route_day_patterns(trips, active)
    services = (patterns.select("route_id", F.explode("services").alias("service_id")).groupBy("route_id")
                .agg(F.sort_array(F.collect_set("service_id")).alias("all_services")))
    # Each set of services becomes one flag for each service of the route, which is found by its number.
    flags = F.transform("all_services", lambda s: F.array_contains("services", s)).alias("runs")
    patterns = patterns.join(services, "route_id").select("route_id", "dates", flags)
    numbered = F.transform("by_service", lambda s: F.struct(
        (F.array_position("all_services", s["service_id"]) - 1).cast("int").alias("number"), s["times"].alias("times")))
    running = F.filter("by_number", lambda s: F.get("runs", s["number"]))
    times = F.sort_array(F.flatten(F.transform(running, lambda s: s["times"])))
    found = (served.join(services, "route_id").select(*keys, numbered.alias("by_number"))
             .join(patterns, "route_id")
             .select(*keys, "dates", times.alias("times")).where(F.size("times") > 0)
             .withColumn("num_departures", F.size("times").cast("bigint")))
    gaps = F.zip_with(F.slice("times", 2, F.size("times")), F.slice("times", 1, F.size("times") - 1), lambda b, a: b - a)
    first, last = F.element_at("times", 1), F.element_at("times", -1)
    return (found.select("dates", *keys, "num_departures", first.alias("first_departure"), last.alias("last_departure"),
                         (F.try_divide(last - first, F.col("num_departures") - 1) / 60.0).alias("mean_headway_minutes"),
                         (F.array_max(gaps) / 60.0).alias("max_headway_minutes"))
            .select(F.explode("dates").alias("service_date"), *keys, "num_departures", "first_departure", "last_departure",
                    "mean_headway_minutes", "max_headway_minutes"))
