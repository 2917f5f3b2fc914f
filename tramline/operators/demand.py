"""Ridership profiles, demand patterns and the seasonal-mean forecast.

Hourly counter records are grouped by calendar keys; everything here is a
partial (map-side) aggregation followed by one shuffle on the group key.
The forecast joins the per-(hour, weekday, stop) profile to a horizon of at
most ``days`` dates, a table that is tiny and therefore broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.operators.common import top_k

#: Hours of the day that the forecast covers.
FORECAST_FIRST_HOUR = 5
FORECAST_LAST_HOUR = 23


def day_of_week(date_col: str = "date"):
    """Monday 0 .. Sunday 6."""
    return F.weekday(F.col(date_col)).cast("int")


def is_weekend(date_col: str = "date"):
    return day_of_week(date_col).isin(5, 6)


def kept_records(ridership: DataFrame) -> DataFrame:
    """Counter records without exact copies and without those that lack a key or a count, or have an hour outside
    0..23; partitioned by date, hour and stop."""
    kept = ridership.where(
        F.col("date").isNotNull() & F.col("hour").isNotNull() & F.col("stop_id").isNotNull()
        & F.col("ridership").isNotNull() & F.col("hour").between(0, 23))
    return kept.repartition("date", "hour", "stop_id").dropDuplicates()


def hourly_ridership(ridership: DataFrame) -> DataFrame:
    """Total riders per (date, hour, stop_id) from cleaned counter records.

    A single shuffle on the output key serves both the de-duplication and the sum.
    """
    return (kept_records(ridership).groupBy("date", "hour", "stop_id")
            .agg(F.sum("ridership").cast("bigint").alias("ridership")))


def hourly_ridership_report(ridership: DataFrame) -> DataFrame:
    """One row counting input records, exact repeats and records dropped as invalid."""
    invalid = ~(F.col("date").isNotNull() & F.col("hour").isNotNull()
                & F.col("stop_id").isNotNull() & F.col("ridership").isNotNull()
                & F.col("hour").between(0, 23))
    distinct_valid = ridership.where(~invalid).dropDuplicates().agg(
        F.count(F.lit(1)).alias("distinct_valid_records"))
    totals = ridership.agg(F.count(F.lit(1)).alias("input_records"),
                           F.count_if(invalid).alias("invalid_records"))
    return totals.crossJoin(distinct_valid).select(
        "input_records", "invalid_records",
        (F.col("input_records") - F.col("invalid_records")
         - F.col("distinct_valid_records")).alias("repeated_records"))


def ridership_calendar(ridership: DataFrame, holidays: Iterable[dt.date] = ()) -> DataFrame:
    """Records with day_of_week (Monday 0), is_weekend, month and is_holiday."""
    hol = sorted(set(holidays))
    holiday = F.col("date").isin(*hol) if hol else F.lit(False)
    return ridership.select(
        "date", "hour", "stop_id", "ridership",
        day_of_week().alias("day_of_week"),
        is_weekend().alias("is_weekend"),
        F.month("date").cast("int").alias("month"),
        F.when(F.col("date").isNotNull(), holiday).alias("is_holiday"))


def ridership_summary(ridership: DataFrame) -> DataFrame:
    """One row: records, first and last date, total riders and mean daily total."""
    daily = (ridership.where(F.col("date").isNotNull()).groupBy("date")
             .agg(F.coalesce(F.sum("ridership"), F.lit(0)).alias("day_total"))
             .agg(F.avg("day_total").alias("mean_daily_ridership")))
    overall = ridership.agg(F.count(F.lit(1)).alias("num_records"),
                            F.min("date").alias("first_date"),
                            F.max("date").alias("last_date"),
                            F.sum("ridership").cast("bigint").alias("total_ridership"))
    return overall.crossJoin(daily)


def demand_by_hour(ridership: DataFrame) -> DataFrame:
    """Mean riders per record for each hour present."""
    return (ridership.where(F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.avg("ridership").alias("mean_ridership")))


def demand_by_weekday(ridership: DataFrame) -> DataFrame:
    """Mean riders per record for each day of the week (Monday 0)."""
    return (ridership.where(F.col("date").isNotNull())
            .groupBy(day_of_week().alias("day_of_week"))
            .agg(F.avg("ridership").alias("mean_ridership")))


def demand_weekend_split(ridership: DataFrame) -> DataFrame:
    """Mean riders per record on weekends and on weekdays."""
    return (ridership.where(F.col("date").isNotNull())
            .groupBy(is_weekend().alias("is_weekend"))
            .agg(F.avg("ridership").alias("mean_ridership")))


def expected_load(ridership: DataFrame, hour: int) -> DataFrame:
    """One row: the mean riders per record at ``hour``, 0.0 when never counted."""
    if not 0 <= hour <= 23:
        raise ValueError("hour must be within 0..23")
    at_hour = ridership.where(F.col("hour") == hour).agg(F.avg("ridership").alias("m"))
    return at_hour.select(F.lit(hour).cast("int").alias("hour"),
                          F.coalesce(F.col("m"), F.lit(0.0)).alias("expected_ridership"))


def peak_hours(ridership: DataFrame, k: int = 3) -> DataFrame:
    """The k hours with the highest mean riders per record; ties to the lower hour."""
    by_hour = demand_by_hour(ridership).where(F.col("mean_ridership").isNotNull())
    return top_k(by_hour, [F.desc("mean_ridership"), F.asc("hour")], k,
                 ["hour", "mean_ridership"])


def top_stops_by_ridership(ridership: DataFrame, k: int = 10) -> DataFrame:
    """The k stops with the most riders in total."""
    totals = (ridership.where(F.col("stop_id").isNotNull()).groupBy("stop_id")
              .agg(F.coalesce(F.sum("ridership"), F.lit(0)).cast("bigint")
                   .alias("total_ridership")))
    return top_k(totals, [F.desc("total_ridership"), F.asc("stop_id")], k,
                 ["stop_id", "total_ridership"])


def demand_profile(ridership: DataFrame) -> DataFrame:
    """Mean and sample deviation of riders per (hour, weekday, stop).

    A single record gets ``0.2 * mean`` as its deviation.
    """
    kept = ridership.where(F.col("date").isNotNull() & F.col("hour").isNotNull()
                           & F.col("stop_id").isNotNull() & F.col("ridership").isNotNull())
    return (kept.groupBy("hour", day_of_week().alias("day_of_week"), "stop_id")
            .agg(F.count(F.lit(1)).alias("num_records"),
                 F.avg("ridership").alias("avg_ridership"),
                 F.stddev_samp("ridership").alias("_sd"))
            .select("hour", "day_of_week", "stop_id", "num_records", "avg_ridership",
                    F.when(F.col("num_records") == 1, 0.2 * F.col("avg_ridership"))
                    .otherwise(F.col("_sd")).alias("std_ridership")))


def _floor_nonneg(x):
    # Rounding to 6 places first keeps values such as 94.99999999999 from
    # falling to the integer below through floating-point noise.
    return F.greatest(F.lit(0), F.floor(F.round(x, 6))).cast("bigint")


def demand_forecast(ridership: DataFrame, days: int = 7, after: dt.date | None = None) -> DataFrame:
    """Seasonal-mean forecast for each day after the last date (or ``after``), hours 5..23.

    One row per (date, hour, stop) that has a profile for that hour and the
    date's weekday. The band is the mean plus or minus one deviation, not a
    confidence interval.
    """
    if days < 0:
        raise ValueError("days must be non-negative")
    profile = demand_profile(ridership).where(
        F.col("hour").between(FORECAST_FIRST_HOUR, FORECAST_LAST_HOUR))
    last = F.max("date") if after is None else F.lit(after)
    horizon = (ridership.agg(last.alias("last"))
               .where(F.col("last").isNotNull())
               .select(F.explode(F.sequence(F.lit(1), F.lit(days))).alias("d"), "last")
               .where(F.col("d").between(1, days))
               .select(F.date_add("last", F.col("d")).alias("date"))
               .withColumn("day_of_week", day_of_week()))
    avg, std = F.col("avg_ridership"), F.col("std_ridership")
    return (profile.join(F.broadcast(horizon), "day_of_week")
            .select("date", "hour", "stop_id",
                    _floor_nonneg(avg).alias("forecasted_ridership"),
                    _floor_nonneg(avg - std).alias("confidence_lower"),
                    _floor_nonneg(avg + std).alias("confidence_upper"),
                    is_weekend().alias("is_weekend"), "day_of_week"))


def daily_forecast(forecast: DataFrame) -> DataFrame:
    """Per forecast date: sums of the forecast and of both bounds."""
    return forecast.groupBy("date").agg(
        F.sum("forecasted_ridership").cast("bigint").alias("forecasted_ridership"),
        F.sum("confidence_lower").cast("bigint").alias("confidence_lower"),
        F.sum("confidence_upper").cast("bigint").alias("confidence_upper"))


def forecast_totals(daily: DataFrame) -> DataFrame:
    """One row: total forecast, mean per forecast day and the number of days."""
    return daily.agg(F.sum("forecasted_ridership").cast("bigint").alias("total_forecast"),
                     F.avg("forecasted_ridership").alias("mean_daily_forecast"),
                     F.count(F.lit(1)).alias("num_days"))


def forecast_backtest(ridership: DataFrame, cutoffs: list[dt.date], days: int = 7) -> DataFrame:
    """Forecasts made from the counts up to each cutoff, with what was counted later.

    ``ridership`` holds cleaned counts. Returns the columns of
    :func:`demand_forecast`, cutoff_date and ridership (null where nothing was
    counted).
    """
    runs = [demand_forecast(ridership.where(F.col("date") <= F.lit(day)), days, day).withColumn("cutoff_date", F.lit(day))
            for day in cutoffs]
    counted = ridership.select("date", "hour", "stop_id", "ridership")
    return reduce(DataFrame.unionByName, runs).join(counted, ["date", "hour", "stop_id"], "left")


def backtest_errors(backtest: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Per cutoff: forecasts, those with a count, and the errors of these (null if there are none)."""
    count, error = F.col("ridership"), F.col("ridership") - F.col("forecasted_ridership")
    inside = count.between(F.col("confidence_lower"), F.col("confidence_upper"))
    squares = F.sum(error * error)
    spread = F.var_pop("ridership") * F.count("ridership")
    found = backtest.groupBy("cutoff_date").agg(
        F.count(F.lit(1)).alias("num_forecasts"), F.count("ridership").alias("num_compared"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.when(spread > 0, 1 - squares / spread).alias("r2"),
        F.percentile(F.abs(error), 0.5).alias("median_error"), F.avg(inside.cast("double")).alias("band_share"))
    every = backtest.sparkSession.createDataFrame([(day,) for day in cutoffs], "cutoff_date date")
    return every.join(found, "cutoff_date", "left").fillna(0, ["num_forecasts", "num_compared"])
