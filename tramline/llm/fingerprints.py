"""Document fingerprints from closed syncmers of words.

A run of three words is kept when its smallest word, by hash, stands at one of
its ends. That depends on the run alone, so texts that share a passage keep the
same runs in it, whatever stands around them. The fingerprint holds all these runs,
each with its first place in the text, so it grows with the text and a passage
counts wherever it stands. Two fingerprints are alike by the share of common
runs that stand in the same order in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tramline.session import path_join

_PLACE = (1 << 32) - 1
_SECOND = 1 << 31


def with_anchors(rows: DataFrame, text: str, anchors: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of longs: a 32-bit run hash, then its word place.

    White space separates words. A text of one or two words is one run; a null
    or blank text has none.
    """
    words, hashes = f"__{anchors}_words", f"__{anchors}_hashes"

    def run(first: Column, i: Column) -> Column:
        middle, last = F.get(F.col(hashes), i + 1), F.get(F.col(hashes), i + 2)
        packed = F.xxhash64(first, middle, last).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("bigint"))
        return F.when(F.least(first, last) <= middle, packed)

    whole = F.array(F.xxhash64(hashes).bitwiseAND(F.lit(~_PLACE)))
    rows = rows.withColumn(words, F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+|\s+$", "")), r"\s+"))
    rows = rows.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    kept = F.sort_array(F.array_compact(F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), run)))
    rows = rows.withColumn(anchors, F.when(F.get(words, F.lit(0)) == "", F.array().cast("array<bigint>"))
                           .when(F.size(hashes) < 3, whole).otherwise(kept)).drop(words, hashes)
    return rows.withColumn(anchors, F.filter(anchors, lambda x, i: (i == 0) | (
        F.shiftright(x, 32) != F.shiftright(F.get(F.col(anchors), i - 1), 32))))


def as_text(anchors: str) -> Column:
    """A fingerprint as text: run hashes in hexadecimal with their places, by rising hash."""
    return F.array_join(F.transform(anchors, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, 32).bitwiseAND(F.lit(_PLACE)))), F.lit(":"), x.bitwiseAND(F.lit(_PLACE)))), " ")


def with_likeness(rows: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add how alike two fingerprints are, from 0 to 1; two empty ones are alike."""
    both, met = f"__{name}_both", f"__{name}_met"
    # Sorted together, a run of ``a`` stands right before the same run of ``b``, whose places are marked by a higher bit.
    rows = rows.withColumn(both, F.sort_array(F.concat(a, F.transform(b, lambda x: x.bitwiseOR(F.lit(_SECOND))))))

    def pair(x: Column, i: Column) -> Column:
        after = F.get(F.col(both), i + 1)
        return F.when(F.shiftright(x, 32) == F.shiftright(after, 32),
                      F.shiftleft(x.bitwiseAND(F.lit(_PLACE)), 32).bitwiseOR(after.bitwiseAND(F.lit(_SECOND - 1))))

    rows = rows.withColumn(met, F.sort_array(F.array_compact(F.transform(both, pair))))
    in_order = F.size(F.filter(met, lambda x, i: (i == 0) | (
        x.bitwiseAND(F.lit(_PLACE)) > F.get(F.col(met), i - 1).bitwiseAND(F.lit(_PLACE)))))
    value = F.when(F.size(both) == 0, F.lit(1.0)).otherwise(in_order / (F.size(both) - F.size(met)))
    return rows.withColumn(name, value).drop(both, met)


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Deal documents into ranges of ids that also hold the document after each range.

    Returns the rows (``__ahead`` is 1 for the added ones) and the window in
    which the next row is the next document; the first follows the last.
    Range limits are approximate quantiles, so ranges hold about as many rows
    each and no task sorts more than one range.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    found = docs.agg(F.min(key).alias("least"),
                     F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges).alias("cuts")).first()
    starts = sorted({found["least"], *(found["cuts"] or [])} - {None}) or [0]
    limits = F.array(*[F.lit(x).cast("bigint") for x in starts])
    at = F.size(F.filter(limits, lambda x: x <= key))
    before = F.when(at == 1, len(starts)).otherwise(at - 1)
    places = F.when(F.array_contains(limits, key), F.array(F.struct(at.alias("range"), F.lit(0).alias("ahead")),
                                                           F.struct(before.alias("range"), F.lit(1).alias("ahead"))))
    rows = docs.withColumn("__in", F.explode(F.coalesce(places, F.array(F.struct(at.alias("range"), F.lit(0).alias("ahead"))))))
    rows = rows.select("*", F.col("__in.range").alias("__range"), F.col("__in.ahead").alias("__ahead")).drop("__in")
    return rows, Window.partitionBy("__range").orderBy("__ahead", "doc_id", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the text whose second half is taken from the next document.

    ``docs`` has doc_id (integer) and text; other columns are ignored. The last
    floor(n / 2) of a text's n characters give way to as many from the start of
    the next document by id, or all of it. Null texts count as empty, a null id
    comes first, and rows that repeat an id follow each other by text. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and
    near_edited and near_next: how alike the text's fingerprint is to the
    edited text's and to the next document's.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows, order = with_next(docs)
    rows = rows.withColumns({"n_chars": F.length("text").cast("bigint"), "following": F.lead("text").over(order)})
    rows = with_anchors(rows, "text", "own").withColumn("next", F.lead("own").over(order)).filter("__ahead = 0")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("following", half)))
    rows = with_anchors(rows, "edited", "changed")
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "changed", "next")
    rows = with_likeness(with_likeness(rows, "own", "changed", "near_edited"), "own", "next", "near_next")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                       as_text("changed").alias("edited_fingerprint"), "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the documents table; see :func:`edited_fingerprints`."""
    return edited_fingerprints(spark.read.parquet(path_join(data_dir, "documents.parquet")))
