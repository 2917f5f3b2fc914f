"""A tiny feed with hand-computed answers.

Stops A..E lie about a kilometre apart; F has no coordinates and no calls.
R1 is a tram, R2 a bus and R3 an extended type without a name. A transfer
links A and C (600 s) and another leads from C to the unknown stop Z.
"""

from __future__ import annotations

from types import SimpleNamespace

from tramline.sources.feed import conform

STOPS = [("A", "Alpha", 49.20, 16.60), ("B", "Beta", 49.21, 16.60), ("C", "Gamma", 49.21, 16.61),
         ("D", "Delta", 49.20, 16.61), ("E", "Epsilon", 49.19, 16.61), ("F", "Phi", None, None)]
ROUTES = [("R1", 0), ("R2", 3), ("R3", 800)]
TRIPS = [("T1", "R1"), ("T2", "R1"), ("T3", "R2"), ("T4", "R3")]
STOP_TIMES = [
    ("T1", 1, "A", "07:00:00", "07:00:00"), ("T1", 2, "B", "07:03:00", "07:04:00"),
    ("T1", 3, "C", "07:06:00", "07:06:00"),
    ("T2", 1, "A", "16:00:00", "16:00:00"), ("T2", 2, "B", "16:02:00", "16:02:00"),
    ("T2", 3, "C", "16:04:00", "16:04:00"),
    ("T3", 1, "A", "23:58:00", "23:58:00"), ("T3", 2, "D", "24:01:00", "24:01:00"),
    ("T3", 3, "C", "24:02:00", "24:02:00"),
    ("T4", 0, "D", "10:00:00", "10:00:00"), ("T4", 5, "E", "", ""),
]
TRANSFERS = [("A", "C", 2, 600), ("C", "Z", 2, 60)]


def make_feed(spark):
    stops = conform(spark.createDataFrame(
        STOPS, "stop_id string, stop_name string, stop_lat double, stop_lon double"), "stops")
    routes = conform(spark.createDataFrame(ROUTES, "route_id string, route_type int"), "routes")
    trips = conform(spark.createDataFrame(TRIPS, "trip_id string, route_id string"), "trips")
    stop_times = conform(spark.createDataFrame(
        STOP_TIMES, "trip_id string, stop_sequence int, stop_id string, arrival_time string, "
                    "departure_time string"), "stop_times")
    transfers = conform(spark.createDataFrame(
        TRANSFERS, "from_stop_id string, to_stop_id string, transfer_type int, "
                   "min_transfer_time int"), "transfers")
    return SimpleNamespace(stops=stops, routes=routes, trips=trips, stop_times=stop_times,
                           transfers=transfers)
