"""Feed ingestion from GTFS text files, and restartable delay streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tramline.plans import jobs
from tramline.sources.feed import read_table
from tramline.streaming import delays as streams


def _write(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_feed_by_name(spark):
    folder = tempfile.mkdtemp()
    # A byte-order mark, CRLF line ends, a quoted comma, reordered and extra columns.
    _write(folder, "routes.txt", '\ufeffroute_type,route_id,route_long_name,extra\r\n'
                                 '3,007,"Alpha, Beta",x\r\n0,7,Gamma,y\r\n')
    _write(folder, "stops.txt", "stop_id,stop_lat,stop_lon\nS1,49.2,not-a-number\n")
    routes = read_table(spark, folder, "routes", fmt="csv")
    rows = {r.route_id: r for r in routes.collect()}
    assert set(rows) == {"007", "7"}
    assert rows["007"].route_type == 3 and rows["007"].route_long_name == "Alpha, Beta"
    assert rows["007"].extra == "x" and rows["007"].agency_id is None
    stop = read_table(spark, folder, "stops", fmt="csv").first()
    assert stop.stop_lat == 49.2 and stop.stop_lon is None
    assert read_table(spark, folder, "trips", fmt="csv", required=False) is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder, "trips", fmt="csv")

    report = {r.table_name: (r.present, r.num_rows)
              for r in jobs.feed_ingest(spark, folder, fmt="csv").collect()}
    assert len(report) == 8
    assert report["routes"] == (True, 2) and report["stops"] == (True, 1)
    assert report["trips"] == (False, 0)


def _observations(spark, rows):
    schema = ("obs_id bigint, trip_id string, stop_sequence int, stop_id string, "
              "service_date date, recorded_at timestamp, received_at timestamp, "
              "delay_minutes double, weather_condition int, vehicle_id string")
    return spark.createDataFrame(rows, schema)


def test_upsert_stream_survives_restart(spark):
    day = dt.date(2026, 3, 2)
    t = lambda h, m: dt.datetime(2026, 3, 2, h, m)
    first = [(1, "T", 1, "S", day, t(8, 0), t(8, 0), 2.0, 0, "V"),
             (2, "T", 2, "S", day, t(8, 5), t(8, 5), 3.0, 1, "V"),
             (2, "T", 2, "S", day, t(8, 5), t(8, 5), 3.0, 1, "V"),
             (3, None, 2, "S", day, t(8, 6), t(8, 6), 1.0, 1, "V")]
    # A late delivery with a later recording replaces the earlier row for call 1.
    second = [(4, "T", 1, "S", day, t(8, 9), t(11, 0), 5.0, 2, "V"),
              (5, "T", 3, "S", day, t(8, 7), t(8, 7), None, None, "V")]
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _observations(spark, first).write.parquet(os.path.join(src, "delay_observations.parquet"))
    streams.run_current_delays(spark, src, f"{out}/table", f"{out}/checkpoint")
    # New observations arrive as another file; the stream restarts from its checkpoint.
    _observations(spark, second).coalesce(1).write.mode("append").parquet(
        os.path.join(src, "delay_observations.parquet"))
    streams.run_current_delays(spark, src, f"{out}/table", f"{out}/checkpoint")
    current = {r.stop_sequence: (r.obs_id, r.delay_minutes, r.weather_condition)
               for r in streams.current_delays(spark, f"{out}/table").collect()}
    assert current == {1: (4, 5.0, 2), 2: (2, 3.0, 1), 3: (5, None, None)}
    assert [r.obs_id for r in streams.quarantined_delays(spark, f"{out}/table").collect()] == [3]


def test_hourly_stream_matches_batch(spark):
    day = dt.date(2026, 3, 2)
    t = lambda h, m: dt.datetime(2026, 3, 2, h, m)
    rows = [(1, "T1", 1, "S", day, t(8, 0), t(8, 0), 2.0, 0, "V"),
            (1, "T1", 1, "S", day, t(8, 0), t(8, 0), 2.0, 0, "V"),
            (2, "T1", 2, "S", day, t(8, 30), t(9, 0), 4.0, 0, "V"),
            (3, "T2", 1, "S", day, t(9, 10), t(9, 10), 1.0, 0, "V"),
            (4, "TX", 1, "S", day, t(9, 10), t(9, 10), 1.0, 0, "V")]
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _observations(spark, rows).write.parquet(os.path.join(src, "delay_observations.parquet"))
    spark.createDataFrame([("T1", "R1"), ("T2", "R2")], "trip_id string, route_id string") \
        .write.parquet(os.path.join(src, "trips.parquet"))
    spark.createDataFrame([("R1", 3), ("R2", None)], "route_id string, route_type int") \
        .write.parquet(os.path.join(src, "routes.parquet"))
    streams.run_hourly_delays(spark, src, src, f"{out}/table", f"{out}/checkpoint")
    got = {(r.route_type, r.window_start.hour): (r.num_observations, r.mean_delay_minutes)
           for r in streams.hourly_delays(spark, f"{out}/table").collect()}
    assert got == {(3, 8): (2, 3.0), (None, 9): (1, 1.0)}
    # An observation that arrives long after newer ones still counts in its hour.
    later = dt.datetime(2026, 5, 2, 8, 0)
    for row in [(6, "T2", 1, "S", day, t(9, 20), later, 3.0, 0, "V"), (7, "T1", 1, "S", day, t(8, 40), t(8, 41), 9.0, 0, "V")]:
        _observations(spark, [row]).coalesce(1).write.mode("append").parquet(os.path.join(src, "delay_observations.parquet"))
        streams.run_hourly_delays(spark, src, src, f"{out}/table", f"{out}/checkpoint")
    got = {(r.route_type, r.window_start.hour): (r.num_observations, r.mean_delay_minutes)
           for r in streams.hourly_delays(spark, f"{out}/table").collect()}
    assert got == {(3, 8): (3, 5.0), (None, 9): (2, 2.0)}
