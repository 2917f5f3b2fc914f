"""Near duplicates by word shingles, found through parity sketches.

Two texts are linked when the Jaccard likeness of their sets of five-word
shingles reaches 0.8. A text's shingles are dealt by hash into P parts, and
each part keeps the exclusive-or of its shingle hashes. Two texts whose sets
differ in d shingles differ in at most d parts, so linked texts, where d is at
most a ninth of both sizes together, agree in at least P - d parts and meet in
a join on (size band, part, parity). Overlapping size bands let each linked
pair share one P. A shorter bit sketch, whose Hamming distance is also a lower
bound of d, then drops most false pairs before the texts are compared.

* For small sets P exceeds the bound on d, so no linked pair is missed. Larger
  sets have fewer parts than that; P is then set so that 32 parts with shingles
  are expected to agree at the very threshold, and a pair meets in fewer than
  five of them with a chance below one in a billion.
* Equal sets count as one class, so copies are never paired with each other.
* In a part that many classes share, members are compared with one of them,
  not with each other; only those that this leaves in another component are
  compared with the rest. Each text leaves out its most common parts (a passage
  found all over the corpus), as many as linked texts must agree in beyond one.
* Sets and classes are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.graph.components import component_labels
from tramline.graph.iterate import materialize
from tramline.llm.per_text import map_texts
from tramline.llm.text_arrays import SPACED_WORDS, blocks, mix, shingles, words_of
from tramline.session import path_join

SHINGLE_WORDS = 5
PERCENT = 80
#: Size bands grow by this factor.
BAND_GROWTH = 1.6
#: Members of shared parts are compared with single members for so many turns at most, and with
#: all that are still in other components once those are no more than so many per row.
HUB_TURNS = 3
PAIRS_PER_ROW = 8
#: Pairs of texts that a task compares at a time.
_COMPARED = 128
_SKETCH_BITS = 1024
_SKETCH_COLUMNS = {"main": "boolean", "n_shingles": "bigint", "set_hash": "bigint", "bits": "array<bigint>",
                   "band": "int", "spare": "int", "parts": "array<bigint>"}


def size_bands(n: int, percent: int) -> Iterator[int]:
    """The bands of a set size; two sets that can be linked share at least one."""
    for band in range(int(math.log(n) / math.log(BAND_GROWTH) + 1e-9), -1, -1):
        if n > _top(band, percent):
            return
        yield band


def _top(band: int, percent: int) -> int:
    return int(100 / percent * BAND_GROWTH ** (band + 1))


def most_differing(n: int, percent: int) -> int:
    """In how many shingles a set of n can differ from one that it is linked with."""
    return (n + 100 * n // percent) * (100 - percent) // (100 + percent)


def part_count(band: int, percent: int) -> tuple[int, bool]:
    """The parts of a band, and whether more agree for certain than can differ."""
    top = _top(band, percent)
    sure = int(1.25 * (most_differing(top, percent) + 1)) + 4

    def agreeing(parts: int, n: float) -> float:
        common = 2 * percent / (100 + percent) * n
        return parts * math.exp(-most_differing(int(n), percent) / parts) * (1 - math.exp(-common / parts))

    for parts in range(32, sure):
        if min(agreeing(parts, top), agreeing(parts, BAND_GROWTH ** band)) >= 32:
            return parts, False
    return sure, True


def _sketches(percent: int, size: int):
    """Per text and size band: the set's size, hash and bit sketch, and its parts' parities."""
    counts: dict[int, tuple[int, bool]] = {}

    def rows(found: np.ndarray) -> Iterator[tuple]:
        n = len(found)
        if n == 0:
            yield True, 0, None, None, None, None, None
            return
        mixed = mix(found)
        whole = int(mix(np.array([mixed.sum(dtype=np.uint64) ^ np.uint64(n)])).view(np.int64)[0])
        bits = np.bincount((mixed & np.uint64(_SKETCH_BITS - 1)).astype(np.int64), minlength=_SKETCH_BITS) & 1
        bits = np.packbits(bits.astype(np.uint8)).view(np.int64)
        for k, band in enumerate(size_bands(n, percent)):
            if band not in counts:
                counts[band] = part_count(band, percent)
            parts, certain = counts[band]
            place = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            begins = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            parity = np.bitwise_xor.reduceat(mixed, begins)
            names = place[begins]
            spare = len(begins) - most_differing(n, percent) - 1 if certain else 4
            if spare < 0:
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), names, assume_unique=True)
                names = np.concatenate([names, empty])
                parity = np.concatenate([parity, np.zeros(len(empty), dtype=np.uint64)])
            keys = mix(parity ^ mix(names + np.uint64((band + 1) << 32)))
            yield k == 0, n, whole, bits if k == 0 else None, band, spare, keys.view(np.int64)

    def run(raw: list[bytes]) -> dict:
        made = [(i, *row) for i, found in enumerate(shingles(words_of(raw, SPACED_WORDS), size)) for row in rows(found)]
        return dict(zip(["at", *_SKETCH_COLUMNS], zip(*made)))
    return run


def _compare(percent: int, size: int):
    """Keep the pairs whose shingle sets are alike enough."""
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, raw in blocks(texts.to_pylist()):
            yield from shingles(words_of(raw, SPACED_WORDS), size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch holds two whole texts in each row, so only a few of them become Python strings at a time.
        for batch in (whole.slice(i, _COMPARED) for whole in batches for i in range(0, whole.num_rows, _COMPARED)):
            keep = []
            for a, b in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _alike(spark: SparkSession, pairs: DataFrame, held: DataFrame, percent: int, size: int) -> DataFrame:
    """The (a, b) class pairs that are linked: sizes and bit sketches first, then the texts."""
    def side(name: str, *columns: str) -> DataFrame:
        return held.select(F.col("set_hash").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    distance = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda total, x: total + x)
    near = (pairs.join(side("a", "bits", "n_shingles"), "a").join(side("b", "bits", "n_shingles"), "b")
            .filter((100 * F.least("n_shingles_a", "n_shingles_b")
                     >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
                    & ((100 + percent) * distance
                       <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))))
            .select("a", "b"))
    both = near.join(side("a", "text"), "a").join(side("b", "text"), "b")
    return materialize(spark, both.mapInArrow(_compare(percent, size), "a bigint, b bigint"), "set-links")


def _meetings(spark: SparkSession, sketches: DataFrame) -> DataFrame:
    """The (part, class) rows of parts that several classes share."""
    parts = sketches.filter("n_shingles > 0").select(
        F.col("set_hash").alias("a"), "band", "spare", F.explode("parts").alias("part"))
    shared = (parts.groupBy("part").agg(F.min("a").alias("least"), F.max("a").alias("most"))
              .filter("least <> most").select("part"))
    return materialize(spark, parts.join(shared, "part").distinct(), "sketch-meetings")


def _telling(spark: SparkSession, meetings: DataFrame) -> DataFrame:
    """Leave out the most common parts of each class, as many as it can spare, and parts that this leaves to one class.

    Linked classes agree in more parts than either can spare. The rarest part that they agree in, by one order
    for all, therefore stays for both.
    """
    sizes = meetings.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("a", "band").orderBy(F.desc("n"), "part")
    kept = (meetings.join(sizes, "part").withColumn("rank", F.row_number().over(order))
            .filter("rank > spare").select("part", "a"))
    kept = materialize(spark, kept, "telling-parts")
    shared = kept.groupBy("part").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("part")
    return kept.join(shared, "part")


def _marks(classes: DataFrame) -> DataFrame:
    """What a join by parts compares of each class: its size and its bit sketch, folded to a quarter."""
    folded = [F.col("bits")[i].bitwiseXOR(F.col("bits")[i + 4]).bitwiseXOR(F.col("bits")[i + 8])
              .bitwiseXOR(F.col("bits")[i + 12]).alias(f"bits_{i}") for i in range(4)]
    return classes.select(F.col("set_hash").alias("a"), F.struct("n_shingles", *folded).alias("mark"))


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether two marks leave it open that their classes are linked."""
    m, n = a["n_shingles"], b["n_shingles"]
    distance = sum(F.bit_count(a[f"bits_{i}"].bitwiseXOR(b[f"bits_{i}"])) for i in range(4))
    return ((100 * F.least(m, n) >= percent * F.greatest(m, n))
            & ((100 + percent) * distance <= (100 - percent) * (m + n)))


def _joined_labels(spark: SparkSession, labels: DataFrame, links: DataFrame) -> DataFrame:
    """Carry new links over to the (node, component) labels, by two steps to the smallest label beside each.

    Equal labels always mean linked classes, and a class that many are linked with passes one label to all of
    them. Longer chains may keep several labels, which only leaves more pairs to compare.
    """
    new = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(labels, "node", "left_anti")
    labels = labels.union(new.select("node", F.col("node").alias("component")))

    def label(end: str) -> DataFrame:
        return labels.select(F.col("node").alias(end), F.col("component").alias(f"label_{end}"))

    ends = links.join(label("a"), "a").join(label("b"), "b").filter("label_a <> label_b")
    pairs = F.array(F.struct(F.col("label_a").alias("component"), F.col("label_b").alias("beside")),
                    F.struct(F.col("label_b").alias("component"), F.col("label_a").alias("beside")))
    beside = materialize(spark, ends.select(F.inline(pairs)).distinct(), "labels-beside")
    once = beside.groupBy(F.col("component").alias("beside")).agg(F.min("beside").alias("least"))
    once = once.select("beside", F.least("beside", "least").alias("least"))
    twice = beside.join(once, "beside").groupBy("component").agg(F.min("least").alias("least"))
    return materialize(spark, labels.join(twice, "component", "left").select(
        "node", F.coalesce("least", "component").alias("component")), "set-labels")


def _with_labels(meetings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each class's label, which is the class itself while nothing links it."""
    return (meetings.join(labels.withColumnRenamed("node", "a"), "a", "left")
            .select("part", "a", "mark", F.coalesce("component", "a").alias("label")))


def _pairs_apart(met: DataFrame) -> int:
    """How many pairs share a part but not a component, counting a pair in each of its parts."""
    sizes = met.groupBy("part", "label").agg(F.count(F.lit(1)).cast("double").alias("n"))
    sizes = sizes.groupBy("part").agg((F.pow(F.sum("n"), F.lit(2.0)) - F.sum(F.col("n") * F.col("n"))).alias("n"))
    return int((sizes.agg(F.sum("n")).first()[0] or 0) / 2)


def _hub_pairs(met: DataFrame, turn: int, percent: int) -> DataFrame:
    """In each part, one member against all of other components; another member each turn."""
    order = F.xxhash64("a", F.lit(turn))
    hubs = met.groupBy("part").agg(F.min_by(F.struct("a", "label", "mark"), order).alias("hub"))
    apart = (F.col("label") != F.col("hub.label")) & _may_link(F.col("mark"), F.col("hub.mark"), percent)
    return _ordered(met.join(hubs, "part").filter(apart), F.col("hub.a"))


def _all_apart(met: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a part but not a component, and may be linked by their marks."""
    sizes = met.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("part").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    apart = met.join(main, "part").filter("label <> main").select("part", F.col("a").alias("b"),
                                                                  F.col("label").alias("label_b"),
                                                                  F.col("mark").alias("mark_b"))
    met = met.join(apart, "part").filter((F.col("label") != F.col("label_b"))
                                         & _may_link(F.col("mark"), F.col("mark_b"), percent))
    return _ordered(met, F.col("b"))


def _ordered(rows: DataFrame, other) -> DataFrame:
    return rows.select(F.least("a", other).alias("a"), F.greatest("a", other).alias("b")).distinct()


def shingle_components(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Near-duplicate components of documents: (doc_id, n_shingles, component_id), a row for each row.

    ``docs`` has doc_id (integer) and text; other columns are ignored. Words
    are runs of anything but ASCII white space, with A-Z folded. A text with
    fewer than ``size`` words has its whole word sequence as its one shingle. A
    null or wordless text has an empty set and is linked with nothing.
    ``component_id`` is the smallest id reachable by links. Rows that repeat an
    id are judged by their own texts; a null id joins a component but never
    names one, unless the component has no other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("member"), "text")
    sketches = materialize(spark, map_texts(texts, _sketches(percent, size), _SKETCH_COLUMNS), "parity-sketches")
    rows = sketches.filter("main").select("doc_id", "n_shingles", "set_hash")
    classes = (sketches.filter("main and n_shingles > 0").groupBy("set_hash")
               .agg(F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"),
                    F.min("member").alias("member")))
    texts = texts.select("member", "text")

    meetings = _telling(spark, _meetings(spark, sketches)).join(_marks(classes), "a")
    meetings = materialize(spark, meetings, "telling-meetings")
    wanted = meetings.select(F.col("a").alias("set_hash")).distinct().join(classes, "set_hash")
    held = materialize(spark, texts.join(wanted, "member").dropDuplicates(["set_hash"]), "sketch-texts")
    links, labels = None, spark.createDataFrame([], "node bigint, component bigint")
    for turn in range(HUB_TURNS + 1):
        met = _with_labels(meetings, labels)
        full = turn == HUB_TURNS or _pairs_apart(met) <= PAIRS_PER_ROW * meetings.count()
        pairs = _all_apart(met, percent) if full else _hub_pairs(met, turn, percent)
        found = _alike(spark, pairs, held, percent, size)
        links = found if links is None else links.union(found)
        if full:
            break
        labels = _joined_labels(spark, labels, found)
    labels = component_labels(spark, links)

    named = (rows.filter("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("least_id"))
             .join(labels.withColumnRenamed("node", "set_hash"), "set_hash", "left")
             .withColumn("component", F.coalesce("component", "set_hash")))
    ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(ids, "component").select("set_hash", "component_id")
    return rows.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table; see :func:`shingle_components`."""
    return shingle_components(spark.read.parquet(path_join(data_dir, "documents.parquet")))


def first_of_each_component(docs: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate component: that of its smallest doc_id.

    Texts without words are linked with nothing, so they all stay, and so do
    rows with a null id and rows that repeat the smallest id itself. All
    columns are kept.
    """
    found = shingle_components(docs)
    gone = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("__gone"), "left_anti")
