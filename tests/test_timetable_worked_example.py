"""Timetable operators on the hand-worked six-stop feed."""

from __future__ import annotations

import pytest

from tramline.functions.times import gtfs_seconds
from tramline.graph.build import first_segment_edges
from tramline.operators import routes as rt, timetable as tt


def test_time_parsing_edge_cases(spark):
    cases = {"7:05:00": 25500, "00:00:00": 0, "47:59:59": 172799, "48:00:00": None,
             "08:60:00": None, "08:00": None, " 07:05:00 ": 25500, "07.05.00": None, "": None,
             "07:05:00:99": 25500, "+7:05:00": None, "24:05:00": 86700, "007:05:00": 25500,
             "07:05:00x": None, "07:05: 00": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.s for r in df.select("t", gtfs_seconds("t").alias("s")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_stop_event_features(small_feed):
    f = small_feed
    rows = tt.stop_event_features(f.stop_times, f.trips, f.routes, f.stops).collect()
    assert len(rows) == 11
    by = {(r.trip_id, r.stop_sequence): r for r in rows}
    t2 = by[("T2", 1)]
    assert (t2.hour, t2.is_rush_hour, t2.time_period) == (16, 0, "Evening Rush")
    t3d = by[("T3", 2)]
    assert (t3d.arrival_seconds, t3d.hour, t3d.time_period) == (86460, 0, "Night")
    t4 = [r for r in rows if r.trip_id == "T4"]
    assert all(r.is_first_stop == 0 and r.route_type_name is None for r in t4)
    assert by[("T4", 5)].is_last_stop == 1 and by[("T4", 5)].hour is None
    assert by[("T1", 1)].route_type_name == "Tram" and by[("T1", 1)].is_first_stop == 1


def test_trip_segments(small_feed):
    rows = tt.trip_segments(small_feed.stop_times, small_feed.stops).collect()
    minutes = sorted((r.trip_id, r.from_stop_sequence, r.travel_time_minutes) for r in rows)
    assert minutes == [("T1", 1, 3.0), ("T1", 2, 2.0), ("T2", 1, 2.0), ("T2", 2, 2.0),
                       ("T3", 1, 3.0), ("T3", 2, 1.0)]
    speeds = {(r.trip_id, r.from_stop_sequence): r.speed_kmh for r in rows}
    assert speeds[("T1", 1)] == pytest.approx(1.112137 / (3 / 60), abs=1e-4)


def test_segment_distances(small_feed):
    got = {(r.from_stop_id, r.to_stop_id): r.distance_km
           for r in tt.segment_distances(small_feed.stop_times, small_feed.stops).collect()}
    assert got[("A", "B")] == pytest.approx(1.112137, abs=1e-6)
    assert got[("B", "C")] == pytest.approx(0.728637, abs=1e-6)
    assert got[("A", "D")] == pytest.approx(0.728784, abs=1e-6)
    assert got[("D", "C")] == pytest.approx(1.112137, abs=1e-6)
    assert got[("D", "E")] == pytest.approx(1.112, abs=1e-2)


def test_first_segment_edges(small_feed):
    segs = tt.trip_segments(small_feed.stop_times, small_feed.stops)
    got = {(r.src, r.dst): r.travel_time_minutes for r in first_segment_edges(segs).collect()}
    assert got == {("A", "B"): 3.0, ("B", "C"): 2.0, ("A", "D"): 3.0, ("C", "D"): 1.0}


def test_repeated_calls_count_once(spark, small_feed):
    doubled = small_feed.stop_times.unionByName(small_feed.stop_times)
    assert tt.trip_segments(doubled, small_feed.stops).count() == 6
    counts = {r.route_id: r.mean_calls for r in rt.top_routes_by_stops(
        doubled, small_feed.trips, 10).collect()}
    assert counts == {"R1": 3.0, "R2": 3.0, "R3": 2.0}


def test_route_id_zero_is_kept(spark):
    trips = spark.createDataFrame([("T", "0")], "trip_id string, route_id string")
    st = spark.createDataFrame([("T", 1, "S")], "trip_id string, stop_sequence int, stop_id string")
    assert [tuple(r) for r in rt.route_stops(st, trips).collect()] == [("0", "S")]


def test_route_patterns_and_geometries(small_feed):
    f = small_feed
    pats = {(r.route_id, tuple(r.pattern)): r.num_trips
            for r in rt.route_patterns(f.stop_times, f.trips).collect()}
    assert pats == {("R1", ("A", "B", "C")): 2, ("R2", ("A", "D", "C")): 1, ("R3", ("D", "E")): 1}
    geo = {r.route_id: [(p.lat, p.lon) for p in r.points]
           for r in rt.route_geometries(f.stop_times, f.trips, f.stops).collect()}
    assert geo["R1"] == [(49.20, 16.60), (49.21, 16.60), (49.21, 16.61)]
