"""Column expressions for GTFS times of day.

GTFS writes times as ``H:MM:SS`` text measured from the start of the service
day, so hours 24 and above mean "after midnight". All work here stays in
native Spark expressions (whole-stage codegen, no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

#: Hours of the day flagged as rush hour.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

#: Periods of the day as (first hour, last hour, label), covering 0..23.
TIME_PERIODS = (
    (6, 9, "Morning Rush"),
    (10, 15, "Midday"),
    (16, 19, "Evening Rush"),
    (20, 23, "Evening"),
    (0, 5, "Night"),
)

#: A GTFS time: optional surrounding white space, then unsigned decimal hours
#: 0..47, minutes 0..59 and seconds 0..59 separated by ':'; any further
#: ':'-separated fields are ignored. Leading zeros are allowed.
_TIME_PATTERN = (r"(?s)^\s*0*([0-9]|[1-3][0-9]|4[0-7]):0*([0-9]|[1-5][0-9])"
                 r":0*([0-9]|[1-5][0-9])(?::.*)?\s*$")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gtfs_seconds(text: Column | str) -> Column:
    """Seconds since the start of the service day, or null when the text is not a time.

    After trimming white space the text must split on ':' into at least three
    fields whose first three are unsigned decimal integers: hours 0..47,
    minutes 0..59 and seconds 0..59. Further fields are ignored.

    One regular-expression pass does the work: a valid time is rewritten to
    ``h:m:s`` from its captured fields, and any other text (the second
    alternative) to ``::``, whose empty fields cast to null.
    """
    canonical = F.regexp_replace(_as_col(text), _TIME_PATTERN + "|^.*$", "$1:$2:$3")
    fields = F.split(canonical, ":")
    h, m, s = (F.get(fields, i).try_cast("int") for i in range(3))
    return (h * 3600 + m * 60 + s).cast("int")


def with_gtfs_seconds(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``out`` = :func:`gtfs_seconds` of ``src`` for each ``out: src`` pair."""
    return df.withColumns({out: gtfs_seconds(src) for out, src in columns.items()})


def clock_seconds(seconds: Column | str) -> Column:
    """Wrap service-day seconds onto a 24-hour clock."""
    return F.pmod(_as_col(seconds), F.lit(SECONDS_PER_DAY)).cast("int")


def hour_of_clock(clock: Column | str) -> Column:
    """Hour 0..23 of clock seconds."""
    return F.floor(_as_col(clock) / 3600).cast("int")


def rush_hour_flag(hour: Column | str) -> Column:
    """1 for rush hours, 0 for other hours, null for a null hour."""
    hour = _as_col(hour)
    return F.when(hour.isNotNull(), hour.isin(*RUSH_HOURS).cast("int"))


def time_period(hour: Column | str) -> Column:
    """Period-of-day label of an hour; null for a null or out-of-range hour."""
    hour = _as_col(hour)
    expr = None
    for lo, hi, label in TIME_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
