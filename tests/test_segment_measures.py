"""Measures of segments and central stops on the six-stop feed, worked out by hand."""

from __future__ import annotations

import pytest
from tramline.operators import routes as rt, timetable as tt
from tramline.plans import network as network_plans, timetable

# Kilometres between the stops of the feed.
AB, BC, AD, DC = 1.112137, 0.728637, 0.728784, 1.112137


@pytest.fixture(scope="module")
def folder(spark, small_feed, tmp_path_factory):
    path = tmp_path_factory.mktemp("feed")
    for name, rows in vars(small_feed).items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_travel_time_summary(spark, folder):
    (row,) = timetable.travel_time_summary(spark, folder).collect()
    speeds = [AB / 3, BC / 2, AB / 2, BC / 2, AD / 3, DC / 1]
    assert (row.num_segments, row.mean_travel_time_minutes) == (6, pytest.approx(13 / 6))
    assert row.mean_distance_km == pytest.approx((2 * AB + 2 * BC + AD + DC) / 6, abs=1e-5)
    assert row.mean_speed_kmh == pytest.approx(10 * sum(speeds), abs=1e-3)


def test_travel_time_summary_without_segments(small_feed):
    (row,) = tt.travel_time_summary(tt.trip_segments(small_feed.stop_times.limit(0), small_feed.stops)).collect()
    assert tuple(row) == (0, None, None, None)


def test_route_speeds(spark, folder):
    got = {r.route_id: r.speed_kmh for r in timetable.route_speeds(spark, folder).collect()}
    assert got == {"R1": pytest.approx((2 * AB + 2 * BC) / (9 / 60), abs=1e-3), "R2": pytest.approx((AD + DC) / (4 / 60), abs=1e-3)}


def test_route_length_histogram(spark, folder, small_feed):
    rows = timetable.route_length_histogram(spark, folder).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, 21))
    assert [r.num_routes for r in rows] == [1, *[0] * 18, 1]
    assert rows[0].lower_km == pytest.approx(AB + BC, abs=1e-5) and rows[-1].upper_km == pytest.approx(AD + DC, abs=1e-5)
    segments = tt.trip_segments(small_feed.stop_times.where("trip_id = 'T1'"), small_feed.stops)
    only = rt.route_length_histogram(segments, small_feed.trips).collect()
    assert [r.num_routes for r in sorted(only, key=lambda r: r.bin)] == [1, *[0] * 19]
    assert {r.lower_km for r in only} == {r.upper_km for r in only} and len({r.lower_km for r in only}) == 1


def test_network_analysis_writes_its_tables(spark, folder, tmp_path):
    got = network_plans.network_analysis(spark, folder, 2, str(tmp_path)).collect()
    assert sorted((r["measure"], r["rank"], r.stop_id, r.score) for r in got) == [
        ("betweenness", 1, "D", pytest.approx(0.35)), ("betweenness", 2, "C", pytest.approx(0.2)),
        ("degree", 1, "A", 3.0), ("degree", 2, "C", 3.0)]
    (row,) = spark.read.parquet(f"{tmp_path}/network_statistics").collect()
    assert (row.num_nodes, row.num_edges, row.is_connected) == (6, 6, False)
