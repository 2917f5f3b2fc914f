"""Mix documents to target weights under a token budget.

Weights belong to the nodes of a tree, for instance domain, language and
source. The budget goes down the tree in proportion to them. What a node cannot
use, since its documents would have to repeat too often, goes to its siblings,
and only what they cannot use either to the siblings of their parent. Each leaf
then takes whole epochs of its documents and, of one more epoch in a seeded
order, as many documents from the start as its budget allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.graph.iterate import materialize
from tramline.session import path_join

LEVELS = ("domain", "lang", "source")
#: Shares of the languages of a domain; languages that are not named weigh 1.
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}
#: A document is taken so many times at most.
EPOCHS = 4
#: Documents of a leaf are put in order in bins of about this many.
BIN_DOCUMENTS = 4096
_SPAN = 1 << 40


def estimated_tokens() -> Column:
    """A quarter of the text's bytes, and one for its end."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4) + 1


def source_domain() -> Column:
    """One of four domains, by the number at the end of a source's name, for tables that name none."""
    return F.concat(F.lit("domain"), F.coalesce(F.regexp_extract("source", r"(\d{1,9})$", 1).try_cast("int"), F.lit(0)) % 4)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 budget: float, epochs: int) -> DataFrame:
    """The token budget of every leaf.

    ``leaves`` has the ``levels`` and n_tokens, and gains ``budget``.
    ``weights`` gives for a level the weights of its values; others weigh 1.
    """
    found = leaves.withColumn("capacity", (F.col("n_tokens") * epochs).cast("double"))
    above = found.agg(F.least(F.sum("capacity"), F.lit(float(budget))).alias("budget"))
    for depth, level in enumerate(levels):
        given = F.coalesce(*[F.when(F.col(level) == k, F.lit(float(v))) for k, v in weights.get(level, {}).items()],
                           F.lit(1.0))
        nodes = found.groupBy(*levels[:depth + 1]).agg(F.sum("capacity").alias("room")).withColumn("weight", given)
        nodes = nodes.join(above, list(levels[:depth])) if depth else nodes.crossJoin(F.broadcast(above))
        # Nodes with the least room for their weight fill up first; the others share what is left by weight.
        order = Window.partitionBy(*levels[:depth]).orderBy(F.try_divide("room", "weight").asc_nulls_last(), level)
        rest = order.rowsBetween(0, Window.unboundedFollowing)
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        nodes = nodes.withColumn("rate", (F.col("budget") - full) / F.sum("weight").over(rest))
        fits = F.when(F.col("rate") * F.col("weight") <= F.col("room"), F.col("rate"))
        nodes = nodes.withColumn("rate", F.first(fits, ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        share = F.least("room", F.coalesce(F.col("rate") * F.col("weight"), F.col("room")))
        above = nodes.select(*levels[:depth + 1], share.alias("budget"))
    return leaves.join(above, list(levels))


def chosen_documents(docs: DataFrame, levels: Sequence[str] = LEVELS,
                     weights: Mapping[str, Mapping[str, float]] | None = None, budget: float | None = None,
                     epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """The documents of a mixture, a row for each time that one is taken.

    ``docs`` has doc_id, text and the ``levels`` (null counts as an empty
    name). ``budget`` is in tokens as :func:`estimated_tokens` counts them and
    defaults to those of all documents. Returns doc_id, row_key, the levels,
    n_tokens and epoch (from 0). ``row_key`` names a row by id and text; rows
    that are equal in both are taken alike.
    """
    spark = docs.sparkSession
    weights = {"lang": LANGUAGE_WEIGHTS} if weights is None else weights
    sizes = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels],
                        estimated_tokens().alias("n_tokens"))
    sizes = materialize(spark, sizes, "mixture-sizes")
    leaves = sizes.groupBy(*levels).agg(F.sum("n_tokens").alias("n_tokens"), F.count(F.lit(1)).alias("n_docs"))
    if budget is None:
        budget = sizes.agg(F.sum("n_tokens")).first()[0] or 0
    leaves = leaf_budgets(leaves, levels, weights, budget, epochs)
    whole = F.floor(F.col("budget") / F.col("n_tokens") + 1e-12)
    leaves = materialize(spark, leaves.select(
        *levels, whole.alias("whole"), (F.col("budget") - whole * F.col("n_tokens")).alias("part"),
        F.ceil(F.col("n_docs") / BIN_DOCUMENTS).alias("bins")), "mixture-budgets")

    place = F.pmod(F.xxhash64(F.lit(seed), "whole", "row_key"), F.lit(_SPAN))
    rows = sizes.join(leaves, list(levels)).withColumn("place", place)
    rows = rows.withColumn("bin", F.floor(F.col("place") / _SPAN * F.col("bins")))
    bins = rows.groupBy(*levels, "bin").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*levels).orderBy("bin")) - F.col("size")
    bins = bins.select(*levels, "bin", before.alias("before"))
    upto = F.sum("n_tokens").over(Window.partitionBy(*levels, "bin").orderBy("place", "row_key"))
    rows = rows.join(bins, [*levels, "bin"]).withColumn("upto", F.col("before") + upto)
    times = (F.col("whole") + F.when(F.col("upto") <= F.col("part") + 1e-6, 1).otherwise(0)).cast("int")
    return (rows.withColumn("times", times).filter("times > 0")
            .select("doc_id", "row_key", *levels, "n_tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture of the documents table with as many tokens as it has; see :func:`chosen_documents`."""
    docs = spark.read.parquet(path_join(data_dir, "documents.parquet"))
    return chosen_documents(docs.withColumn("domain", source_domain())).drop("row_key")


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the proportions of the mixture, repeated where it repeats them; all columns stay."""
    chosen = chosen_documents(docs.select("doc_id", "text", "lang", "source").withColumn("domain", source_domain()))
    times = (chosen.groupBy(F.col("row_key").alias("__key")).agg((F.max("epoch") + 1).alias("__times")))
    rows = docs.join(times, F.xxhash64("doc_id", "text") == F.col("__key"))
    return rows.withColumn("__time", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)
