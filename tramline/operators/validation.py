"""Quality rules of a feed: every row is marked with the rules that it breaks.

Rules judge rows one by one, by the tables that they refer to, or by the other
calls of a trip. References are joins with distinct ids, which Spark broadcasts
or splits by size; the calls of a trip meet in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramline.functions.times import with_gtfs_seconds

BROKEN = "broken_rules"

#: The rules of each checked table.
RULES = {
    "stop_times": ("unknown_trip", "unknown_stop", "bad_time", "backward_ride", "repeated_call"),
    "trips": ("unknown_route", "unknown_service"),
    "routes": ("missing_type",),
    "stops": ("unlocated",),
    "transfers": ("unknown_stop",),
}


def _marked(rows: DataFrame, columns: list[str], broken: dict[str, Column]) -> DataFrame:
    """``columns`` of ``rows`` and the names of the rules in ``broken`` that hold."""
    marks = F.array(*[F.when(condition, F.lit(rule)) for rule, condition in broken.items()])
    return rows.select(*columns, F.array_compact(marks).alias(BROKEN))


def _with_known(rows: DataFrame, key: str, known: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true where ``key`` is one of the ids in the single column of ``known``."""
    ids = known.toDF(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(ids, key, "left").withColumn(flag, F.col(flag).isNotNull())


def checked_stop_times(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls with an unknown trip or stop, a time that does not parse, an arrival before the departure of the
    trip's preceding call, or rows beyond the first of a call.

    Copies of a call share its faults and count once in finding the preceding call.
    """
    rows = _with_known(stop_times, "stop_id", stops.select("stop_id"), "_stop")
    rows = _with_known(rows, "trip_id", trips.select("trip_id"), "_trip")
    rows = with_gtfs_seconds(rows, {"_arrival": "arrival_time", "_departure": "departure_time"})
    order = Window.partitionBy("trip_id").orderBy("stop_sequence")
    earlier = order.rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_before": F.last("_departure").over(earlier), "_copy": F.row_number().over(
        Window.partitionBy("trip_id", "stop_sequence").orderBy("stop_id")) > 1})
    bad = [F.col(text).isNotNull() & F.col(seconds).isNull()
           for text, seconds in (("arrival_time", "_arrival"), ("departure_time", "_departure"))]
    return _marked(rows, stop_times.columns, {
        "unknown_trip": ~F.col("_trip"), "unknown_stop": ~F.col("_stop"), "bad_time": bad[0] | bad[1],
        "backward_ride": F.col("_arrival") < F.col("_before"), "repeated_call": F.col("_copy")})


def checked_trips(trips: DataFrame, routes: DataFrame, *calendars: DataFrame | None) -> DataFrame:
    """Trips of an unknown route, or of a service that no calendar table has."""
    rows = _with_known(trips, "route_id", routes.select("route_id"), "_route")
    services = trips.select("service_id").limit(0)
    for calendar in calendars:
        if calendar is not None:
            services = services.union(calendar.select("service_id"))
    rows = _with_known(rows, "service_id", services, "_service")
    return _marked(rows, trips.columns, {"unknown_route": ~F.col("_route"), "unknown_service": ~F.col("_service")})


def checked_routes(routes: DataFrame) -> DataFrame:
    """Routes without a type; extended types are valid."""
    return _marked(routes, routes.columns, {"missing_type": F.col("route_type").isNull()})


def checked_stops(stops: DataFrame) -> DataFrame:
    """Stops without a latitude in -90..90 and a longitude in -180..180."""
    located = F.col("stop_lat").between(-90, 90) & F.col("stop_lon").between(-180, 180)
    return _marked(stops, stops.columns, {"unlocated": ~F.coalesce(located, F.lit(False))})


def checked_transfers(transfers: DataFrame, stops: DataFrame) -> DataFrame:
    """Transfers with an unknown stop at either end."""
    rows = _with_known(transfers, "from_stop_id", stops.select("stop_id"), "_from")
    rows = _with_known(rows, "to_stop_id", stops.select("stop_id"), "_to")
    return _marked(rows, transfers.columns, {"unknown_stop": ~(F.col("_from") & F.col("_to"))})
