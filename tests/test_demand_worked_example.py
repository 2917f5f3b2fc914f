"""The seasonal-mean forecast on a hand-worked ridership table."""

from __future__ import annotations

import datetime as dt

from tramline.operators import demand as dm


def test_forecast_worked_example(spark):
    d = dt.date
    rows = [(d(2024, 1, 1), 8, "A", 100), (d(2024, 1, 8), 8, "A", 120), (d(2024, 1, 8), 8, "B", 50),
            (d(2024, 1, 8), 3, "A", 9)]
    ridership = spark.createDataFrame(rows, "date date, hour int, stop_id string, ridership bigint")
    got = sorted(tuple(r) for r in dm.demand_forecast(ridership, 7).collect())
    assert got == [(d(2024, 1, 15), 8, "A", 110, 95, 124, False, 0),
                   (d(2024, 1, 15), 8, "B", 50, 40, 60, False, 0)]
    totals = dm.forecast_totals(dm.daily_forecast(dm.demand_forecast(ridership, 7))).first()
    assert (totals.total_forecast, totals.num_days) == (160, 1)


def test_no_history_gives_no_forecast(spark):
    empty = spark.createDataFrame([], "date date, hour int, stop_id string, ridership bigint")
    assert dm.demand_forecast(empty).count() == 0
    assert dm.forecast_totals(dm.daily_forecast(dm.demand_forecast(empty))).first().total_forecast \
        is None


def test_hourly_ridership_cleaning(spark):
    d = dt.date(2024, 1, 1)
    rows = [(d, 8, "A", "R1", 10), (d, 8, "A", "R1", 10), (d, 8, "A", "R2", 5),
            (d, 25, "A", None, 7), (None, 8, "A", None, 3), (d, 8, "A", None, None)]
    df = spark.createDataFrame(rows, "date date, hour int, stop_id string, route_id string, "
                                     "ridership bigint")
    assert [tuple(r) for r in dm.hourly_ridership(df).collect()] == [(d, 8, "A", 15)]


def test_horizon_has_as_many_dates_as_asked_for(spark):
    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(days=i), 8, "A", 10) for i in range(14)]
    ridership = spark.createDataFrame(rows, "date date, hour int, stop_id string, ridership bigint")
    for days in (0, 1, 7):
        assert dm.demand_forecast(ridership, days).select("date").distinct().count() == days
