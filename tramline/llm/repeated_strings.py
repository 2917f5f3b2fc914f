"""Removal of every long string of bytes that also stands elsewhere in the corpus.

Strings of a fixed length are compared at all places of all texts, as a suffix
array would compare them, but only a few sampled places take part in shuffles.
A string is named after the place with the smallest hash among its first
``SAMPLE`` places. The choice depends on nothing outside the string, so equal
strings choose the same place, and neighbouring strings mostly share theirs. A
sampled place stands for all strings that chose it:

* if what surely follows it occurs nowhere else, none of them is repeated;
* if all that they cover together occurs twice, every one of them is;
* in between, near the ends of repeated passages, each is compared by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph.iterate import materialize
from tramline.llm.per_text import map_texts
from tramline.llm.text_arrays import mix, range_hashes, utf8
from tramline.session import path_join

LENGTH = 400
#: A string chooses among its first so many places, by the hash of the bytes there.
SAMPLE = 128
HASHED = 16
#: The low bits of a hash give way to the place, so the first of equal ones is chosen.
_PLACE = np.uint64((1 << 32) - 1)


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every place, that of the smallest hash among ``width`` from there on."""
    size = len(hashes)
    keys = np.full(-(-size // width) * width + width, ~np.uint64(0))
    keys[:size] = (hashes & ~_PLACE) | np.arange(size, dtype=np.uint64)
    rows = keys.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[:size], before[width - 1:width - 1 + size]) & _PLACE).astype(np.int64)


def sampled_strings(raw: list[bytes], length: int = LENGTH) -> dict:
    """The sampled places of some texts, each with all strings of ``length`` bytes that chose it.

    ``first`` and ``last`` are where the first and last of these strings begin,
    ``core`` is the hash of what lies in all of them, ``whole`` of all that they
    cover. Neighbouring places with equal strings, as in long loops, are one
    entry; ``n`` counts them.
    """
    width = min(SAMPLE, length // 2)
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    size = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
    begin = np.cumsum(size) - size
    hashed = min(HASHED, length - width)
    at = np.arange(max(0, len(data) - hashed + 1))
    place = _least_places(range_hashes(data, at, at + hashed), width)
    count = np.maximum(0, size - length + 1)
    text = np.repeat(np.arange(len(raw)), count)
    start = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
    chosen = place[start]
    first = np.flatnonzero(np.append(True, (np.diff(chosen) != 0) | (np.diff(text) != 0))[:len(start)])
    last = np.append(first, len(start))[1:] - 1
    text, chosen, first, last = text[first], chosen[first], start[first], start[last]
    core = range_hashes(data, chosen, chosen + length - width + 1)
    whole = range_hashes(data, first, last + length)
    new = np.flatnonzero(np.append(True, (np.diff(whole) != 0) | (np.diff(core) != 0) | (np.diff(text) != 0))[:len(text)])
    end = np.append(new, len(text))[1:]
    return {"at": text[new], "first": first[new] - begin[text[new]], "last": last[end - 1] - begin[text[new]],
            "core": core[new].view(np.int64), "whole": whole[new].view(np.int64), "n": end - new}


def _cut(raw: bytes, spans: list[dict], length: int) -> tuple[list[list[int]], bytes]:
    """The spans that repeated strings cover, and what is left; ``spans`` hold where such strings begin."""
    covered: list[list[int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if covered and first <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], last + length)
        else:
            covered.append([first, last + length])
    borders = [0, *(x for span in covered for x in span), len(raw)]
    return covered, b"".join([raw[a:b] for a, b in zip(borders[::2], borders[1::2])])


def _each_string(raw: bytes, places: list[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and hash of each string of some sampled places; equal ones of one place once."""
    data = np.frombuffer(raw, dtype=np.uint8)
    begins, hashes = [], []
    for place in places:
        at = np.arange(place["first"], place["last"] + 1)
        found, new = np.unique(range_hashes(data[at[0]:at[-1] + length], at - at[0], at - at[0] + length), return_index=True)
        begins.append(at[new])
        hashes.append(mix(found ^ np.int64(place["core"]).view(np.uint64)).view(np.int64))
    return np.concatenate(begins), np.concatenate(hashes)


def without_repeated_strings(docs: DataFrame, columns: dict[str, pa.DataType], make: Callable[[bytes], tuple],
                             length: int = LENGTH) -> DataFrame:
    """Remove from every text all bytes of strings of ``length`` bytes that also begin elsewhere.

    ``docs`` has doc_id (integer) and text; other columns are ignored. Texts are
    taken as UTF-8; strings lie within one text, but the other place may be in the
    same text, also overlapping. No copy stays. Returns doc_id, n_bytes,
    removed (spans of bytes, the end excluded) and the ``columns`` that
    ``make`` gives for the bytes that are left, which may begin or end inside a
    character. Null and short texts lose nothing. Every row gives one row; rows
    that are equal in id and text are copies of each other like any others.
    """
    from pyspark.sql.pandas.types import from_arrow_type

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    rows = map_texts(docs.select("row", "text"), lambda raw: sampled_strings(raw, length), {
        "first": "bigint", "last": "bigint", "core": "bigint", "whole": "bigint", "n": "bigint"})
    cores = rows.groupBy("core").agg(F.sum("n").alias("in_core")).filter("in_core > 1").drop("in_core")
    hits = materialize(spark, rows.join(cores, "core"), "repeated-cores")
    wholes = hits.groupBy("core", "whole").agg(F.sum("n").alias("copies"), F.min(F.struct("row", "first")).alias("one"))
    wholes = materialize(spark, wholes, "repeated-strings")
    unlike = wholes.groupBy("core").agg(F.count(F.lit(1)).alias("k")).filter("k > 1").select("core", F.lit(True).alias("unlike"))
    wholes = wholes.join(unlike, "core", "left").filter("copies > 1 or unlike")
    # Where what surrounds a core differs, one place of each kind has its strings compared one by one.
    judged = hits.drop("n").join(wholes, ["core", "whole"]).select(
        "row", "first", "last", "core", (F.col("copies") > 1).alias("repeated"),
        (F.col("unlike").isNotNull() & (F.struct("row", "first") == F.col("one"))).alias("compare"))
    place = F.struct("first", "last", "core")
    judged = judged.filter("repeated or compare").groupBy("row").agg(
        F.collect_set(F.when(F.col("repeated"), F.struct("first", "last"))).alias("repeated"),
        F.collect_set(F.when(F.col("compare"), place)).alias("compare"),
        F.max(F.col("compare") & ~F.col("repeated")).alias("open"))
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "removed": pa.list_(pa.list_(pa.int64())), **columns}
    names = ", ".join(f"`{name}` {from_arrow_type(kind).simpleString()}" for name, kind in kinds.items())
    spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    later = {"row": pa.int64(), "text": pa.string(), "repeated": spans, "begin": pa.list_(pa.int64()), "hash": pa.list_(pa.int64())}

    def batch_of(made: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
        values = zip(*made) if made else [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(list(v), k) for v, k in zip(values, fields.values())], names=list(fields))

    def finished(doc_id: int | None, raw: bytes, repeated: list[dict]) -> tuple:
        removed, left = _cut(raw, repeated, length)
        return doc_id, len(raw), removed, *make(left)

    def first_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            raw, compare = utf8(row["text"]), row["compare"] or []
            begin, hashes = _each_string(raw, compare, length) if compare else ((), ())
            if row["open"]:
                yield (row["doc_id"], None, None, *[None] * len(columns), row["row"], row["text"], row["repeated"], begin, hashes)
            else:
                yield (*finished(row["doc_id"], raw, row["repeated"] or []), None, None, None, begin, hashes)

    def second_cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            more = [{"first": x, "last": x} for x in row["more"] or []]
            yield finished(row["doc_id"], utf8(row["text"]), row["repeated"] + more)

    def in_batches(work: Callable, fields: dict[str, pa.DataType]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[tuple] = []
            for made in work(batches):
                held.append(made)
                if len(held) == 256:
                    yield batch_of(held, fields)
                    held = []
            yield batch_of(held, fields)
        return run

    after = ", ".join(f"`{name}` {from_arrow_type(kind).simpleString()}" for name, kind in later.items())
    cut = docs.join(judged, "row", "left").mapInArrow(in_batches(first_cut, kinds | later), f"{names}, {after}")
    cut = materialize(spark, cut, "first-cut")
    strings = cut.select("row", F.explode(F.arrays_zip("begin", "hash")).alias("x")).select("row", "x.begin", "x.hash")
    again = strings.groupBy("hash").agg(F.count(F.lit(1)).alias("k")).filter("k > 1").select("hash")
    more = strings.filter("row is not null").join(again, "hash").groupBy("row").agg(F.collect_set("begin").alias("more"))
    rest = cut.filter("row is not null").select("doc_id", "row", "text", "repeated").join(more, "row", "left")
    return cut.filter("row is null").select(*kinds).unionByName(rest.mapInArrow(in_batches(second_cut, kinds), names))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            yield from batch.slice(i, 64).to_pylist()


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the documents table, summed up by document; see :func:`without_repeated_strings`.

    ``removed`` lists where each removed run begins and ends, in bytes.
    """
    import hashlib

    left = without_repeated_strings(spark.read.parquet(path_join(data_dir, "documents.parquet")),
                                    {"kept_sha256": pa.string()}, lambda left: (hashlib.sha256(left).hexdigest(),))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                       "kept_sha256", "removed")
