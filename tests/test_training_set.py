"""The delay training set of a small timetable, worked out by hand."""

from __future__ import annotations

import re

import pytest

from tramline.operators.delays import delay_summary, delay_training_set


@pytest.fixture(scope="module")
def training(spark):
    calls = [("T1", 1, "07:59:00"), ("T1", 2, "08:10:00"), ("T1", 2, "08:10:00"), ("T1", 3, "24:20:00"), ("T2", 5, None), ("T3", 1, "10:00:00")]
    stop_times = spark.createDataFrame(calls, "trip_id string, stop_sequence int, arrival_time string")
    trips = spark.createDataFrame([("T1", "R"), ("T2", "R"), ("T3", "unknown")], "trip_id string, route_id string")
    routes = spark.createDataFrame([("R", 3)], "route_id string, route_type int")
    seen = [(1, "T1", 1, 0, 2.0), (1, "T1", 1, 0, 2.0), (2, "T1", 2, 1, 4.5), (3, "T1", 3, 0, -1.0), (4, "T1", 3, 0, None),
            (5, "T1", 4, 0, 9.0), (6, "T2", 5, 0, 9.0), (7, "T3", 1, 0, 9.0), (8, "T4", 1, 0, 9.0)]
    observations = spark.createDataFrame(seen, "obs_id long, trip_id string, stop_sequence int, weather_condition int, delay_minutes double")
    return delay_training_set(stop_times, trips, routes, observations)


def test_the_timetable_is_shuffled_by_trip_only(training, capsys):
    training.explain()
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert any("trip_id" in keys for keys in shuffles) and not any("stop_sequence" in keys for keys in shuffles)


def test_each_complete_observation_counts_once(training):
    got = {r.obs_id: (r.hour, r.is_rush_hour, r.is_first_stop, r.is_last_stop) for r in training.collect()}
    assert got == {1: (7, 1, 1, 0), 2: (8, 1, 0, 0), 3: (0, 0, 0, 1)}
    assert tuple(delay_summary(training).first()) == (3, pytest.approx(5.5 / 3), 2.0, 4.5, -1.0)
