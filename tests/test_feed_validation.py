"""Quality rules on a small made-up feed with known faults, and what the check writes."""

from __future__ import annotations

from tramline.plans.validation import feed_validation

TABLES = {
    "routes": ([("R1", 3), ("R2", None), ("R3", 800)], "route_id string, route_type int"),
    "stops": ([("A", 49.0, 16.0), ("B", 91.0, 16.0), ("C", None, 16.0), ("D", 0.0, 0.0), ("E", float("nan"), 1.0)],
              "stop_id string, stop_lat double, stop_lon double"),
    "trips": ([("T1", "R1", "week"), ("T2", "r1", "single"), ("T3", "R2", "none")], "trip_id string, route_id string, service_id string"),
    "stop_times": ([("T1", 1, "A", "07:00:00", "07:05:00"),
                    ("T1", 2, "B", "07:04:00", "07:06:00"),   # arrives before the last departure
                    ("T1", 2, "B", "07:04:00", "07:06:00"),   # the same call again
                    ("T1", 3, "Z", None, None),
                    ("T1", 4, "A", "07:01:00", "07:60:00"),   # the call before it has no times
                    ("T9", 1, "A", "", "25:00:00"),
                    ("T2", 10, "A", "09:00:00", "09:00:00"), ("T2", 20, "D", "09:00:00", None)],
                   "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"),
    "transfers": ([("A", "B", 2), ("A", "z", 2), ("Q", "Q", 0)], "from_stop_id string, to_stop_id string, transfer_type int"),
    "calendar": ([("week", 1)], "service_id string, monday int"),
    "calendar_dates": ([("single", "20260303", 1)], "service_id string, date string, exception_type int"),
}
FAULTS = {
    ("stop_times", "unknown_trip"): (8, 1), ("stop_times", "unknown_stop"): (8, 1), ("stop_times", "bad_time"): (8, 2),
    ("stop_times", "backward_ride"): (8, 2), ("stop_times", "repeated_call"): (8, 1), ("trips", "unknown_route"): (3, 1),
    ("trips", "unknown_service"): (3, 1), ("routes", "missing_type"): (3, 1), ("stops", "unlocated"): (5, 3),
    ("transfers", "unknown_stop"): (3, 2),
}


def _write(spark, folder, tables):
    for name in tables:
        rows, schema = TABLES[name]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_faults_are_counted_and_set_apart(spark, tmp_path):
    _write(spark, tmp_path, TABLES)
    got = feed_validation(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert {(r.table_name, r.rule): (r.num_rows, r.num_faulty) for r in got} == FAULTS and len(got) == 10
    for table in ("stop_times", "trips", "routes", "stops", "transfers"):
        clean, faulty = (spark.read.parquet(f"{tmp_path}/out/{part}/{table}.parquet") for part in ("clean", "quarantine"))
        assert clean.count() + faulty.count() == len(TABLES[table][0])
        assert [*clean.columns, "broken_rules"] == faulty.columns
    calls = spark.read.parquet(f"{tmp_path}/out/quarantine/stop_times.parquet").collect()
    assert sorted((r.trip_id, r.stop_sequence, sorted(r.broken_rules)) for r in calls) == [
        ("T1", 2, ["backward_ride"]), ("T1", 2, ["backward_ride", "repeated_call"]), ("T1", 3, ["unknown_stop"]),
        ("T1", 4, ["bad_time"]), ("T9", 1, ["bad_time", "unknown_trip"])]


def test_a_feed_without_transfers(spark, tmp_path):
    _write(spark, tmp_path, [t for t in TABLES if t != "transfers"])
    first = feed_validation(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [(r.num_rows, r.num_faulty) for r in first if r.table_name == "transfers"] == [(0, 0)]
    assert spark.read.parquet(f"{tmp_path}/out/clean/routes.parquet").count() == 2
