"""Runnable ridership and forecast queries over a data directory.

The directory holds ``ridership.parquet`` (hourly counter records).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tramline.operators import demand as dm
from tramline.session import new_output_dir
from tramline.sources.feed import read_table


def _ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ridership")


def hourly_ridership(spark: SparkSession, data_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Cleaned total riders per date, hour and stop.

    Writes the cleaned table and a one-row count of input, repeated and
    invalid records under ``output_dir`` (a fresh work folder by default) and
    returns the cleaned table read back.
    """
    out = output_dir or new_output_dir(spark, "hourly-ridership")
    raw = _ridership(spark, data_dir)
    dm.hourly_ridership(raw).write.mode("overwrite").parquet(f"{out}/hourly_ridership")
    dm.hourly_ridership_report(raw).write.mode("overwrite").parquet(f"{out}/cleaning_report")
    return spark.read.parquet(f"{out}/hourly_ridership")


def ridership_calendar(spark: SparkSession, data_dir: str,
                       holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Records with weekday, weekend, month and holiday columns."""
    return dm.ridership_calendar(_ridership(spark, data_dir), holidays)


def ridership_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, date range, total and mean daily riders."""
    return dm.ridership_summary(_ridership(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders per record by hour."""
    return dm.demand_by_hour(_ridership(spark, data_dir))


def demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders per record by weekday."""
    return dm.demand_by_weekday(_ridership(spark, data_dir))


def demand_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean riders per record, weekend against weekday."""
    return dm.demand_weekend_split(_ridership(spark, data_dir))


def expected_load(spark: SparkSession, data_dir: str, hour: int = 8) -> DataFrame:
    """Expected riders per record at one hour."""
    return dm.expected_load(_ridership(spark, data_dir), hour)


def peak_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest hours."""
    return dm.peak_hours(_ridership(spark, data_dir), k)


def top_stops_by_ridership(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stops with the most riders."""
    return dm.top_stops_by_ridership(_ridership(spark, data_dir), k)


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation per hour, weekday and stop."""
    return dm.demand_profile(_ridership(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Seasonal-mean forecast for the next days."""
    return dm.demand_forecast(_ridership(spark, data_dir), days)


def daily_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Forecast totals per day."""
    return dm.daily_forecast(demand_forecast(spark, data_dir, days))


def forecast_totals(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Total and mean daily forecast over the horizon."""
    return dm.forecast_totals(daily_forecast(spark, data_dir, days))


def demand_forecast_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How well the forecast would have met the last four weeks, each seen from the day before it.

    Every run uses only counts up to its cutoff. Writes the table ``forecasts``
    (forecasts beside their counts) and returns one row of errors per cutoff;
    none if there are no counts.
    """
    out = output_dir or new_output_dir(spark, "forecast-backtest")
    dm.hourly_ridership(read_table(spark, data_dir, "ridership")).write.mode("overwrite").parquet(f"{out}/hourly_ridership")
    counts = spark.read.parquet(f"{out}/hourly_ridership")
    last = counts.agg({"date": "max"}).first()[0]
    if last is None:
        return dm.backtest_errors(dm.forecast_backtest(counts, [dt.date.min]), []).limit(0)
    cutoffs = [last - dt.timedelta(weeks=weeks) for weeks in (4, 3, 2, 1)]
    dm.forecast_backtest(counts, cutoffs).write.mode("overwrite").parquet(f"{out}/forecasts")
    return dm.backtest_errors(spark.read.parquet(f"{out}/forecasts"), cutoffs)
