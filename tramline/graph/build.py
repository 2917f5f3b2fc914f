"""The stop network: vertices, ride edges, transfer edges and the routing graph.

The network is undirected. Every edge is stored once with ``src <= dst``
(text order); a self-loop has ``src == dst``. Besides the user-facing
``weight`` (minutes, km or 1.0), each edge carries an integer ``cost`` in the
weight type's own unit (seconds, micrometres or hops) so that path costs
add and compare exactly in the graph algorithms.

Sizes: edges are bounded by the number of distinct consecutive stop pairs and
transfers, i.e. by the network, not by the timetable. Building them reads the
timetable once (one shuffle by trip for the pairing, then a partial
aggregation by stop pair).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators.timetable import consecutive_calls, pair_distances
from tramline.session import new_output_dir

WEIGHT_TYPES = ("travel_time", "distance", "uniform")

#: Integer cost units per unit of weight: seconds per minute, micrometres per km, hops.
#: Sums of distances from one stop to all others fit a long up to nine billion km.
COST_SCALE = {"travel_time": 60, "distance": 1_000_000_000, "uniform": 1}

#: Weight of a ride whose times do not parse (minutes), of an unlocated
#: distance (km) and of a transfer without a minimum time (seconds).
DEFAULT_RIDE_MINUTES = 5.0
DEFAULT_DISTANCE_KM = 1.0
DEFAULT_TRANSFER_SECONDS = 120


def check_weight_type(weight_type: str) -> str:
    if weight_type not in WEIGHT_TYPES:
        raise ValueError(f"unknown weight_type {weight_type!r}; use one of {WEIGHT_TYPES}")
    return weight_type


def _undirected(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.withColumn("src", F.least(a, b)).withColumn("dst", F.greatest(a, b))


def _cost_of(weight_type: str):
    """Integer cost from the double weight: exact for seconds, rounded to micrometres for km."""
    return F.round(F.col("weight") * COST_SCALE[weight_type]).cast("bigint")


def ride_edges(stop_times: DataFrame, stops: DataFrame,
               weight_type: str = "travel_time") -> DataFrame:
    """One edge per unordered pair of consecutive stops with the cheapest ride weight."""
    check_weight_type(weight_type)
    pairs = consecutive_calls(stop_times)
    if weight_type == "travel_time":
        minutes = (F.col("arrival_seconds") - F.col("departure_seconds")) / 60.0
        weighted = pairs.withColumn("weight", F.coalesce(minutes, F.lit(DEFAULT_RIDE_MINUTES)))
    elif weight_type == "distance":
        dist = pair_distances(pairs, stops)
        weighted = (pairs.join(dist, ["from_stop_id", "to_stop_id"], "left")
                    .withColumn("weight", F.coalesce("distance_km", F.lit(DEFAULT_DISTANCE_KM))))
    else:
        weighted = pairs.withColumn("weight", F.lit(1.0))
    return (_undirected(weighted, "from_stop_id", "to_stop_id")
            .groupBy("src", "dst").agg(F.min("weight").alias("weight")))


def network_vertices(stops: DataFrame, rides: DataFrame) -> DataFrame:
    """All stops plus ride-edge ends missing from ``stops``, with stop attributes."""
    ids = (stops.select("stop_id")
           .unionByName(rides.select(F.col("src").alias("stop_id")))
           .unionByName(rides.select(F.col("dst").alias("stop_id")))
           .where(F.col("stop_id").isNotNull()).distinct())
    attrs = stops.select("stop_id", "stop_name", "stop_lat", "stop_lon", "zone_id")
    return ids.join(attrs, "stop_id", "left")


def transfer_edges(transfers: DataFrame, vertices: DataFrame, stops: DataFrame,
                   weight_type: str = "travel_time") -> DataFrame:
    """Transfers between two network vertices as undirected edges, minimum weight per pair."""
    check_weight_type(weight_type)
    ids = vertices.select("stop_id")
    kept = (transfers.select("from_stop_id", "to_stop_id", "min_transfer_time")
            .join(ids.withColumnRenamed("stop_id", "from_stop_id"), "from_stop_id", "left_semi")
            .join(ids.withColumnRenamed("stop_id", "to_stop_id"), "to_stop_id", "left_semi"))
    if weight_type == "travel_time":
        weighted = kept.withColumn(
            "weight", F.coalesce("min_transfer_time", F.lit(DEFAULT_TRANSFER_SECONDS)) / 60.0)
    elif weight_type == "distance":
        dist = pair_distances(kept, stops)
        weighted = (kept.join(dist, ["from_stop_id", "to_stop_id"], "left")
                    .withColumn("weight", F.coalesce("distance_km", F.lit(DEFAULT_DISTANCE_KM))))
    else:
        weighted = kept.withColumn("weight", F.lit(1.0))
    return (_undirected(weighted, "from_stop_id", "to_stop_id")
            .groupBy("src", "dst").agg(F.min("weight").cast("double").alias("weight")))


def network_edges(rides: DataFrame, transfers: DataFrame) -> DataFrame:
    """Ride edges without a transfer on the same pair, plus every transfer edge."""
    ride_only = rides.join(transfers.select("src", "dst"), ["src", "dst"], "left_anti")
    return (ride_only.withColumn("edge_type", F.lit("ride"))
            .unionByName(transfers.withColumn("edge_type", F.lit("transfer")))
            .select("src", "dst", "weight", "edge_type"))


def first_segment_edges(segments: DataFrame) -> DataFrame:
    """One edge per unordered pair with the time and km of its first timed segment.

    "First" is the smallest (trip_id, from_stop_sequence); ``min_by`` keeps it
    in a partial aggregation, so no group is ever sorted or collected.
    """
    und = _undirected(segments, "from_stop_id", "to_stop_id")
    first = F.min_by(F.struct("travel_time_minutes", "distance_km"),
                     F.struct("trip_id", "from_stop_sequence"))
    return (und.groupBy("src", "dst").agg(first.alias("f"))
            .select("src", "dst", "f.travel_time_minutes", "f.distance_km"))


@dataclass(frozen=True)
class Network:
    """An undirected weighted stop network.

    ``vertices``: stop_id, stop_name, stop_lat, stop_lon, zone_id.
    ``edges``: src, dst (src <= dst), weight, edge_type, cost (integer, exact).
    ``scale``: cost units per unit of weight.
    """

    vertices: DataFrame
    edges: DataFrame
    weight_type: str
    scale: int

    def arcs(self) -> DataFrame:
        """Edges in both directions (a self-loop once): src, dst, weight, cost."""
        e = self.edges.select("src", "dst", "weight", "cost")
        back = e.where(F.col("src") != F.col("dst")).select(
            F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", "cost")
        return e.unionByName(back)


def build_network(spark: SparkSession, stop_times: DataFrame, stops: DataFrame,
                  transfers: DataFrame | None, weight_type: str = "travel_time",
                  persist: bool = True) -> Network:
    """Build the routing graph. With ``persist`` the vertex and edge tables are
    written once to the shared work folder and read back, so every graph
    algorithm starts from a short, fault-tolerant lineage."""
    check_weight_type(weight_type)
    rides = ride_edges(stop_times, stops, weight_type)
    if persist:
        # Vertices and the routing graph both read the ride edges; writing them
        # once (a table bounded by the network) keeps the timetable to one pass.
        out = new_output_dir(spark, "network")
        rides.write.parquet(f"{out}/rides")
        rides = spark.read.schema(rides.schema).parquet(f"{out}/rides")
    vertices = network_vertices(stops, rides)
    if persist:
        vertices.write.parquet(f"{out}/vertices")
        vertices = spark.read.schema(vertices.schema).parquet(f"{out}/vertices")
    if transfers is not None:
        trans = transfer_edges(transfers, vertices, stops, weight_type)
        edges = network_edges(rides, trans)
    else:
        edges = rides.withColumn("edge_type", F.lit("ride"))
    edges = edges.withColumn("cost", _cost_of(weight_type))
    if persist:
        edges.write.parquet(f"{out}/edges")
        edges = spark.read.schema(edges.schema).parquet(f"{out}/edges")
    return Network(vertices, edges, weight_type, COST_SCALE[weight_type])

