"""Headways of a small timetable, worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

from tramline.operators.headways import route_headways


def test_headways_by_date(spark):
    trips = spark.createDataFrame(
        [("T1", "R", "week", 0), ("T2", "R", "week", 0), ("T3", "R", "extra", 0), ("T4", "R", "week", None), ("T5", "Q", "none", 0)],
        "trip_id string, route_id string, service_id string, direction_id int")
    calls = [("T1", 1, "A", "08:00:00"), ("T1", 2, "B", "08:05:00"), ("T1", 3, "C", "08:10:00"),
             ("T2", 1, "A", "25:10:00"), ("T2", 1, "A", "25:10:00"), ("T2", 2, "B", None), ("T2", 3, "A", "25:40:00"), ("T2", 4, "C", "26:00:00"),
             ("T3", 10, "A", "08:00:00"), ("T3", 20, "C", "09:00:00"), ("T4", 1, "A", "07:00:00"), ("T4", 2, "B", "07:10:00"),
             ("T5", 1, "A", "07:00:00"), ("T5", 2, "B", "07:10:00")]
    stop_times = spark.createDataFrame(calls, "trip_id string, stop_sequence int, stop_id string, departure_time string")
    monday, tuesday, wednesday = (dt.date(2026, 3, d) for d in (2, 3, 4))
    active = spark.createDataFrame([("week", monday), ("week", tuesday), ("week", wednesday), ("extra", tuesday)], "service_id string, service_date date")
    got = {(r.service_date, r.route_id, r.direction_id, r.stop_id): tuple(r)[4:] for r in route_headways(stop_times, trips, active).collect()}
    plain = {("R", 0, "A"): (3, 28800, 92400, 530.0, 1030.0), ("R", 0, "B"): (1, 29100, 29100, None, None),
             ("R", None, "A"): (1, 25200, 25200, None, None)}
    busier = plain | {("R", 0, "A"): (4, 28800, 92400, 1060 / 3, 1030.0)}
    assert got == {(day, *key): value for day, rows in ((monday, plain), (tuesday, busier), (wednesday, plain)) for key, value in rows.items()}


def test_departures_are_not_repeated_for_each_set_of_services(spark, capsys):
    trips = spark.createDataFrame([("T1", "R", "week", 0)], "trip_id string, route_id string, service_id string, direction_id int")
    stop_times = spark.createDataFrame([("T1", 1, "A", "08:00:00"), ("T1", 2, "B", "08:05:00")],
                                       "trip_id string, stop_sequence int, stop_id string, departure_time string")
    active = spark.createDataFrame([("week", dt.date(2026, 3, 2))], "service_id string, service_date date")
    route_headways(stop_times, trips, active).explain()
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    by_stop = [re.sub(r"#\d+", "", keys) for keys in shuffles if "stop_id" in keys]
    assert by_stop == ["route_id, direction_id, stop_id"]
