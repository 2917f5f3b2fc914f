"""Benchmark questions in texts, also when their numbers, names or units were changed.

Texts are reduced to templates: capitalised words, numbers and units of
measure become typed placeholders. Windows of template words are hashed and
joined with those of the benchmark items. The same is done with all letters in
one case, so that capitals or their lack hide nothing. What stands in the placeholders is
then compared: a re-parameterised question puts one new value wherever the item
has one old value, while a chance match of templates does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.graph.iterate import materialize
from tramline.session import path_join

WINDOW = 8
#: A window says something when at least so many of its words are not placeholders.
PLAIN_WORDS = 4
#: An item counts as present when this share of its windows is found in a text ...
SHARE = 0.4
#: ... and this share of its placeholder values is always replaced by the same value.
CONSISTENT = 0.8
#: The readings of a text: as it is, in one case, and in one case without placeholders.
TYPED, FOLDED, PLAIN = range(3)
#: Windows belong to one occurrence of an item when at most so many words were put in or left out between them.
SHIFT = 4
#: Items of fewer words are ordinary language ("Yes", "Who knows?"), unless they have so many letters and digits:
#: a question in a script without spaces is one word.
LEAST_WORDS = 3
LEAST_LETTERS = 20
#: Windows of all items are broadcast up to this number and shuffled beyond it.
BROADCAST_WINDOWS = 1_000_000

_WORD = r"\p{L}\p{N}"
#: Units of measure, money and time that become a placeholder.
UNITS = ["mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "kmh", "mph", "miles", "mile", "feet", "foot", "inches",
         "inch", "pounds", "pound", "ounces", "litres", "liters", "metres", "meters", "grams", "dollars", "dollar",
         "euros", "euro", "cents", "percent", "seconds", "minutes", "hours", "days", "weeks", "months", "years"]


def words(text: Column | str) -> Column:
    """The runs of letters and digits, between two empty entries."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), rf"[^{_WORD}]+")


def template(text_words: str | Column) -> Column:
    """Words with placeholders: A for capitalised words, 0 for those that begin with a digit, U for units."""
    def placed(word: Column) -> Column:
        first = F.left(word, F.lit(1))
        return (F.when(F.lower(first) != first, "A").when(first.between("0", "9"), "0")
                .when(word.isin(UNITS), "U").otherwise(word))
    return F.transform(text_words, placed)


def word_hashes(template_words: str) -> Column:
    return F.transform(template_words, lambda w: F.xxhash64(w))


def windows(hashes: str, size: Column | None = None) -> Column:
    """The hash of every window of ``size`` (else WINDOW) template words, from their own hashes."""
    size = F.lit(WINDOW) if size is None else size
    last = F.size(hashes) - size
    return F.when(last >= 2, F.transform(F.sequence(F.lit(2), last), lambda i: F.xxhash64(F.slice(hashes, i, size))))


def _is_slot(word: Column) -> Column:
    return word.isin("A", "0", "U")


def readings(text: Column | str) -> Column:
    """A text as it is, and with its letters in one case: capitals then hide no word and show no name."""
    return F.array(text, F.replace(F.lower(text), F.lit("ß"), F.lit("ss")))


def _is_telling(text: Column | str) -> Column:
    found = F.filter(words(text), lambda w: w != "")
    return (F.size(found) >= LEAST_WORDS) | (F.length(F.array_join(found, "")) >= LEAST_LETTERS)


def untestable_items(benchmark: DataFrame) -> DataFrame:
    """The rows of ``benchmark`` that are too short to be searched for; null and empty texts are among them."""
    return benchmark.filter(~_is_telling("text"))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The telling windows of both readings of all items, with the number of windows of the reading.

    An item without any, as it is short or full of numbers, has all windows of
    its plain words instead; one of fewer than WINDOW words is one window.
    Returns item (a key of its id and text), item_id, reading, size, item_at,
    hash, item_words and n_windows.
    """
    items = benchmark.filter(_is_telling("text")).select("item_id", "text").distinct()
    items = items.select(F.xxhash64("item_id", "text").alias("item"), "item_id",
                         F.posexplode(readings("text")).alias("reading", "text"))
    items = items.withColumn("item_words", words("text"))
    items = items.withColumn("size", F.least(F.size("item_words") - 2, F.lit(WINDOW))).filter("size > 0")

    def cut(rows: DataFrame, compared: str | Column) -> DataFrame:
        rows = rows.withColumn("hashes", word_hashes(compared))
        rows = rows.select("item", "item_id", "reading", "size", F.posexplode(windows("hashes", F.col("size"))).alias("item_at", "hash"),
                           "item_words")
        return rows.withColumn("item_words", F.slice("item_words", F.col("item_at") + 2, F.col("size")))

    telling = cut(items.filter(F.col("size") == WINDOW), template("item_words")).filter(
        F.size(F.filter(template("item_words"), lambda x: ~_is_slot(x))) >= PLAIN_WORDS)
    others = items.filter(F.col("reading") == FOLDED).join(telling.select("item").distinct(), "item", "left_anti")
    found = telling.unionByName(cut(others.withColumn("reading", F.lit(PLAIN)), "item_words"))
    # All plain words must stand in their order, so their windows count by place.
    window = F.when(F.col("reading") == PLAIN, F.col("item_at").cast("bigint")).otherwise(F.col("hash"))
    found = found.withColumn("window", window)
    return found.join(found.groupBy("item", "reading").agg(F.count_distinct("window").alias("n_windows")), ["item", "reading"])


def _text_windows(docs: DataFrame, plain_sizes: list[int]) -> DataFrame:
    """Windows of template words of all texts, and of plain words in the given sizes: row, reading, size, at and hash."""
    texts = docs.select("row", F.posexplode(readings("text")).alias("reading", "text"))
    found = (texts.select("row", "reading", word_hashes(template(words("text"))).alias("hashes"))
             .select("row", "reading", F.lit(WINDOW).alias("size"), F.posexplode(windows("hashes")).alias("at", "hash")))
    if not plain_sizes:
        return found
    plain = (docs.select("row", word_hashes(words(readings("text")[FOLDED])).alias("hashes"))
             .select("row", "hashes", F.explode(F.array(*map(F.lit, plain_sizes))).alias("size"))
             .select("row", F.lit(PLAIN).alias("reading"), "size", F.posexplode(windows("hashes", F.col("size"))).alias("at", "hash")))
    return found.unionByName(plain)


def _by_occurrence(found: DataFrame) -> DataFrame:
    """Matched windows with the ``occurrence`` they may belong to, three rows for each.

    These are the windows without any shift against the item, those with no
    shift or small ones, and all of the text, for an item in distant parts.
    """
    near = Window.partitionBy("row", "item", "reading").orderBy("shift")
    found = found.withColumn("shift", F.col("at") - F.col("item_at"))
    found = found.withColumn("breaks", (F.col("shift") - F.lag("shift").over(near) > SHIFT).cast("int"))
    found = found.withColumn("part", F.coalesce(F.sum("breaks").over(near), F.lit(0)))
    kinds = [("same", F.col("shift")), ("near", F.col("part")), ("text", F.lit(0))]
    return found.withColumn("occurrence", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), value.cast("bigint").alias("value")) for kind, value in kinds]))).drop(
        "shift", "breaks", "part", "at", "item_at")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in texts: a row for each document and item.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other
    columns are ignored. Texts are compared as they are and in one case, and
    the best match of any one occurrence counts. Returns doc_id, item_id, share (of the item's windows
    that stand in the text), n_slots and n_changed (placeholder values of the
    item, and how many of them differ in the text). Items that are too short or
    too full of numbers for a template are found where all their words stand in
    order; those of :func:`untestable_items` are not searched for. Null texts are
    never reported. Repeated rows are reported once; a null id is kept as it is.
    """
    spark = docs.sparkSession
    items = materialize(spark, _item_windows(benchmark), "benchmark-windows")
    plain_sizes = sorted(r["size"] for r in items.filter(F.col("reading") == PLAIN).select("size").distinct().collect())
    hashes = items.select("reading", "size", "hash").distinct()
    if hashes.count() <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("text is not null")
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    places = _text_windows(docs, plain_sizes).join(hashes, ["reading", "size", "hash"])
    places = materialize(spark, places.distinct(), "benchmark-places")

    # The words at those places, from the texts that have any. The places grow with the corpus, so
    # this join never broadcasts them.
    known = places.groupBy("row").agg(F.collect_list(F.struct("reading", "size", "at", "hash")).alias("places"))
    held = (docs.join(known.hint("merge"), "row")
            .select("row", "doc_id", "places", F.posexplode(readings("text")).alias("text_reading", "text"))
            .select("row", "doc_id", words("text").alias("words"), F.filter("places", lambda p: F.least(
                p["reading"], F.lit(FOLDED)) == F.col("text_reading")).alias("places")))
    held = held.select("row", "doc_id", F.explode(F.transform("places", lambda p: F.struct(
        *[p[x].alias(x) for x in ("reading", "size", "at", "hash")], F.slice("words", p["at"] + 2, p["size"]).alias("words")))).alias("w"))
    found = _by_occurrence(held.select("row", "doc_id", "w.*").join(items, ["reading", "size", "hash"]))
    match = ["row", "item", "reading", "occurrence"]
    shares = found.groupBy(*match, "doc_id", "item_id", "n_windows").agg(F.count_distinct("window").alias("n_found"))
    values = (found.select(*match, F.explode(F.arrays_zip(template("words").alias("template"), "words", "item_words")).alias("v"))
              .filter(_is_slot(F.col("v.template")))
              .groupBy(*match, "v.item_words").agg(F.min("v.words").alias("value"), F.max("v.words").alias("other"))
              .groupBy(*match)
              .agg(F.count(F.lit(1)).alias("n_slots"), F.count_if(F.col("value") == F.col("other")).alias("n_steady"),
                   F.count_if((F.col("value") != F.col("item_words")) | (F.col("other") != F.col("item_words"))).alias("n_changed")))
    joined = shares.join(values, match, "left").fillna(0, ["n_slots", "n_steady", "n_changed"])
    best = F.max(F.struct("share", (-F.col("n_changed")).alias("kept"), "n_slots")).alias("best")
    whole = (F.col("occurrence.kind") == "same") & (F.col("share") == 1)
    return (joined.withColumn("share", F.col("n_found") / F.col("n_windows"))
            .filter(F.when(F.col("reading") == PLAIN, whole).otherwise(F.col("share") >= SHARE) & (F.col("n_steady") >= CONSISTENT * F.col("n_slots")))
            .groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.share", "best.n_slots", (-F.col("best.kept")).alias("n_changed")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table; see :func:`benchmark_hits`."""
    return benchmark_hits(spark.read.parquet(path_join(data_dir, "documents.parquet")),
                          spark.read.parquet(path_join(data_dir, "benchmark.parquet")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows whose text holds no benchmark item; all columns stay.

    Rows that share an id go together when one of them holds an item. Rows
    with a null id can't be told apart and stay.
    """
    found = benchmark_hits(docs, benchmark).select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("__gone"), "left_anti")
