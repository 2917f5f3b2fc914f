"""Stops as map points and the map centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def located_stops(stops: DataFrame) -> DataFrame:
    """Stops with both coordinates (0 counts as a coordinate), labelled by name or id."""
    return (stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
            .select("stop_id", F.coalesce("stop_name", "stop_id").alias("label"),
                    "stop_lat", "stop_lon"))


def network_center(stops: DataFrame) -> DataFrame:
    """One row: mean latitude and longitude of the located stops."""
    return located_stops(stops).agg(F.avg("stop_lat").alias("center_lat"),
                                    F.avg("stop_lon").alias("center_lon"))
