"""Runnable stop-network queries over a feed directory.

Each query builds the routing graph from ``stop_times``, ``stops`` and
``transfers`` (persisted once to the shared work folder) and runs one graph
operator on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph import build, centrality, paths, ranking, stats
from tramline.graph.build import Network
from tramline.plans import timetable
from tramline.session import new_output_dir
from tramline.sources.feed import input_version, read_table


_NETWORKS: dict[tuple, Network] = {}


def load_network(spark: SparkSession, feed_dir: str,
                 weight_type: str = "travel_time") -> Network:
    """Build and persist the routing graph of the feed in ``feed_dir``.

    The persisted graph is kept per session, input folder and weight type, so
    the graph queries of one process build it once while the tables' files stay
    as they are.
    """
    key = (input_version(spark, feed_dir, "stop_times", "stops", "transfers"), weight_type)
    if key not in _NETWORKS:
        st = read_table(spark, feed_dir, "stop_times")
        stops = read_table(spark, feed_dir, "stops")
        transfers = read_table(spark, feed_dir, "transfers", required=False)
        _NETWORKS[key] = build.build_network(spark, st, stops, transfers, weight_type)
    return _NETWORKS[key]


def ride_edges(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Cheapest ride between each pair of consecutive stops."""
    st, stops = (read_table(spark, feed_dir, t) for t in ("stop_times", "stops"))
    return build.ride_edges(st, stops, weight_type)


def network_vertices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All stops plus ride-edge ends missing from stops."""
    st, stops = (read_table(spark, feed_dir, t) for t in ("stop_times", "stops"))
    return build.network_vertices(stops, build.ride_edges(st, stops, "uniform"))


def transfer_edges(spark: SparkSession, feed_dir: str,
                   weight_type: str = "travel_time") -> DataFrame:
    """Transfers between network vertices as weighted edges."""
    st, stops, transfers = (read_table(spark, feed_dir, t)
                            for t in ("stop_times", "stops", "transfers"))
    vertices = build.network_vertices(stops, build.ride_edges(st, stops, "uniform"))
    return build.transfer_edges(transfers, vertices, stops, weight_type)


def network_edges(spark: SparkSession, feed_dir: str,
                  weight_type: str = "travel_time") -> DataFrame:
    """The routing graph's edges, read from the persisted edge table."""
    return load_network(spark, feed_dir, weight_type).edges.select(
        "src", "dst", "weight", "edge_type")


def first_segment_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Time and km of the first timed segment between each stop pair."""
    return build.first_segment_edges(timetable.trip_segments(spark, feed_dir))


def _requests(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_table(spark, feed_dir, "route_requests")


def shortest_paths(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time",
                   algorithm: str = "dijkstra") -> DataFrame:
    """Cheapest path for every routing request."""
    return paths.shortest_paths(spark, load_network(spark, feed_dir, weight_type),
                                _requests(spark, feed_dir), algorithm)


def fewest_hop_paths(spark: SparkSession, feed_dir: str,
                     weight_type: str = "travel_time") -> DataFrame:
    """Path with the fewest edges for every routing request."""
    return paths.fewest_hop_paths(spark, load_network(spark, feed_dir, weight_type),
                                  _requests(spark, feed_dir))


def alternative_paths(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time",
                      max_routes: int = 3) -> DataFrame:
    """Up to ``max_routes`` edge-disjoint paths for every routing request."""
    return paths.alternative_paths(spark, load_network(spark, feed_dir, weight_type),
                                   _requests(spark, feed_dir), max_routes)


def degree_centrality(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Raw degree of every stop."""
    return centrality.degree_centrality(load_network(spark, feed_dir, weight_type))


def betweenness_centrality(spark: SparkSession, feed_dir: str,
                           batches: int | None = None, weight_type: str = "travel_time") -> DataFrame:
    """Exact weighted betweenness of every stop."""
    return centrality.betweenness_centrality(spark, load_network(spark, feed_dir, weight_type), batches)


def sampled_betweenness(spark: SparkSession, feed_dir: str, fraction: float = 0.25,
                        seed: int = 42, weight_type: str = "travel_time") -> DataFrame:
    """Betweenness estimated from a hash-chosen fraction of origins."""
    return centrality.betweenness_centrality(spark, load_network(spark, feed_dir, weight_type),
                                             sample_fraction=fraction, seed=seed)


def closeness_centrality(spark: SparkSession, feed_dir: str,
                         batches: int | None = None, weight_type: str = "travel_time") -> DataFrame:
    """Weighted closeness of every stop."""
    return centrality.closeness_centrality(spark, load_network(spark, feed_dir, weight_type), batches)


def eigenvector_centrality(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Weighted eigenvector centrality of every stop."""
    return centrality.eigenvector_centrality(spark, load_network(spark, feed_dir, weight_type))


def pagerank(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Weighted PageRank of every stop."""
    return centrality.pagerank(spark, load_network(spark, feed_dir, weight_type))


def connected_components(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Component of every stop and the component count."""
    return stats.connected_components(spark, load_network(spark, feed_dir, weight_type))


def clustering_coefficient(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Average local clustering coefficient."""
    return stats.clustering_coefficient(load_network(spark, feed_dir, weight_type))


def path_length_statistics(spark: SparkSession, feed_dir: str,
                           largest_only: bool = False, weight_type: str = "travel_time") -> DataFrame:
    """Diameter and mean path length in edges (null unless connected)."""
    return stats.path_length_statistics(spark, load_network(spark, feed_dir, weight_type),
                                        largest_only=largest_only)


def path_length_statistics_largest_component(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Diameter and mean path length of the largest component."""
    return path_length_statistics(spark, feed_dir, True, weight_type)


def network_statistics(spark: SparkSession, feed_dir: str, weight_type: str = "travel_time") -> DataFrame:
    """Size, density, connectivity, clustering and path-length statistics in one row."""
    return stats.network_statistics(spark, load_network(spark, feed_dir, weight_type))


def top_central_stops(spark: SparkSession, feed_dir: str, k: int = 5,
                      measures: tuple[str, ...] = centrality.DEFAULT_MEASURES, weight_type: str = "travel_time") -> DataFrame:
    """The k most central stops per measure."""
    network = load_network(spark, feed_dir, weight_type)
    return ranking.top_central_stops(spark, network, read_table(spark, feed_dir, "stops"),
                                     k, measures)


def network_analysis(spark: SparkSession, feed_dir: str, k: int = 5,
                     output_dir: str | None = None, weight_type: str = "travel_time") -> DataFrame:
    """Whole network job: graph, degree and betweenness leaders, statistics row.

    Writes the network statistics row and the ranking under ``output_dir``
    (a fresh folder in the work folder by default) and returns the ranking.
    """
    out = output_dir or new_output_dir(spark, "network-analysis")
    network = load_network(spark, feed_dir, weight_type)
    stops = read_table(spark, feed_dir, "stops")
    stats.network_statistics(spark, network).write.mode("overwrite").parquet(
        f"{out}/network_statistics")
    top = ranking.top_central_stops(spark, network, stops, k, ("degree", "betweenness"))
    top.write.mode("overwrite").parquet(f"{out}/top_central_stops")
    return spark.read.parquet(f"{out}/top_central_stops").select(
        "measure", F.col("rank").cast("int"), "stop_id", "stop_name", "score")
