"""Connected components by contraction of stars.

Two steps alternate. The large star hangs every greater neighbour of a node on
the node's smallest neighbour; the small star does the same for its smaller
neighbours and itself. Paths fold up, so the number of rounds grows with the
logarithm of the diameter, and no step gathers a node's neighbours in one
place: each is a partial minimum and a join that adaptive execution can split
when a node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph.iterate import RoundLimitExceeded, RoundStore


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("lo", "hi"))
    least = both.groupBy("hi").agg(F.min("lo").alias("m"))
    least = least.select("hi", F.least("hi", "m").alias("m"))
    return (both.join(least, "hi").filter("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    inner = edges.join(least, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return inner.union(least).distinct()


def component_labels(spark: SparkSession, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    ``edges`` has two columns of one comparable type, in any order and number;
    edges with a null end and loops are ignored. Returns (node, component).
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), a.isNull().alias("x"),
                            b.isNull().alias("y"))
               .filter("not x and not y and hi <> lo").select("hi", "lo").distinct())
    metrics = {"n": F.count(F.lit(1)), "s": F.sum(F.hash("hi", "lo").cast("long"))}
    store = RoundStore(spark, "component-stars")
    current, before = store.write(current, metrics)
    for _ in range(max_rounds):
        current, after = store.write(_small_star(_large_star(current)), metrics)
        if after == before:
            stars = store.keep(current)
            roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
        before = after
    raise RoundLimitExceeded(f"components did not settle in {max_rounds} rounds")
