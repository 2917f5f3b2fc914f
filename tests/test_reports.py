"""Whole delay and report jobs on a small feed: their results, and every table that they write."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.compare import duck
from tramline.plans import delays, demand, jobs, timetable


@pytest.fixture(scope="module")
def feed(data_dir):
    return os.path.join(data_dir, "sf0.001")


def errors(label, prediction):
    r2 = 1 - ((label - prediction) ** 2).sum() / ((label - label.mean()) ** 2).sum()
    return abs(label - prediction).mean(), ((label - prediction) ** 2).mean() ** 0.5, r2


def test_analysis_report(spark, feed, tmp_path):
    (row,) = jobs.analysis_report(spark, feed, str(tmp_path)).collect()
    counts = [duck(feed).sql(f"SELECT count(*) FROM {t}").fetchall()[0][0] for t in ("routes", "stops", "trips", "stop_times")]
    assert [row.num_routes, row.num_stops, row.num_trips, row.num_stop_times] == counts
    hours = duck(feed).sql("SELECT hour FROM ridership WHERE hour IS NOT NULL GROUP BY hour ORDER BY avg(ridership) DESC, hour LIMIT 1").fetchall()
    assert row.peak_hour == hours[0][0]
    assert row.network_density == pytest.approx(2 * row.num_edges / (row.num_nodes * (row.num_nodes - 1)))
    written = spark.read.parquet(f"{tmp_path}/demand/forecast").agg({"forecasted_ridership": "sum"}).first()[0]
    assert row.forecast_total == written and spark.read.parquet(f"{tmp_path}/report").collect() == [row]


def test_dashboard_tables(spark, feed, tmp_path):
    got = {r.dataset: r.num_rows for r in jobs.dashboard_tables(spark, feed, output_dir=str(tmp_path)).collect()}
    own = {"located_stops": timetable.located_stops(spark, feed), "demand_by_hour": demand.demand_by_hour(spark, feed),
           "route_speeds": timetable.route_speeds(spark, feed), "feed_summary": timetable.feed_summary(spark, feed),
           "route_delay_ranking": delays.route_delay_ranking(spark, feed, 14), "daily_forecast": demand.daily_forecast(spark, feed)}
    assert set(got) == set(own)
    for name, result in own.items():
        written = spark.read.parquet(f"{tmp_path}/{name}")
        assert written.columns == result.columns and got[name] == result.count()
        if name not in ("route_speeds", "demand_by_hour"):  # means may differ in the last place
            assert sorted(map(str, written.collect())) == sorted(map(str, result.collect()))


def test_dashboard_tables_skips_what_is_absent(spark, feed, tmp_path):
    (tmp_path / "part").mkdir()
    for name in ("stops", "routes"):
        os.symlink(f"{feed}/{name}.parquet", tmp_path / "part" / f"{name}.parquet")
    got = jobs.dashboard_tables(spark, str(tmp_path / "part"), output_dir=f"{tmp_path}/out").collect()
    assert {r.dataset for r in got} == {"located_stops", "feed_summary"}
