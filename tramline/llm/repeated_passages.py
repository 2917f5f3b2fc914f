"""Passages that several texts share, found by runs of consecutive sentences.

From every sentence on, and up to every sentence, the shortest run of at least
two sentences and twelve words is hashed. Runs are grouped over the whole corpus, and every run but the
first of its group marks its sentences as repeated. Long sentences are cut into
clauses at words chosen by their hash, and each clause counts as a sentence. A
passage is so found wherever it stands and whatever surrounds it, also when it
is part of one long sentence or has no full stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph.iterate import RoundStore, materialize
from tramline.llm.per_text import map_texts
from tramline.llm.text_arrays import PLAIN_WORDS, range_hashes, utf8, words_of
from tramline.session import path_join

RUN_SENTENCES = 2
RUN_WORDS = 12
#: Sentences of at least so many words are cut into clauses ...
LONG_SENTENCE = 16
#: ... which begin at the word with the smallest hash among any so many in a row.
CLAUSE_WORDS = 12
#: In scripts without spaces, so many bytes between two separators count as a word.
WORD_BYTES = 12
#: Full stops, commas and closing marks outside ASCII, by the character that they are read as.
MARKS = {".": "。．！？｡।॥؟۔።။។…", ",": "，、،；：", '"': "”’»」』）"}
_MARKS = [(mark.encode(), (b". " if kind == "." else kind.encode() * 2).ljust(len(mark.encode()), b" " if kind == "." else kind.encode()))
          for kind, marks in MARKS.items() for mark in marks]
#: Runs with more than one part in so many of all repeated places are joined by broadcast; there are fewer of them
#: than this.
FREQUENT = 1000


def _plain_marks(raw: bytes) -> bytes:
    """A text with ASCII marks in the place of others, as long as before."""
    if not raw.isascii():
        for mark, plain in _MARKS:
            raw = raw.replace(mark, plain)
    return raw


def _clauses(hashes: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The words at which clauses of long sentences begin, from the hashes of all words and the first of each sentence."""
    size = np.diff(np.append(new, len(hashes)))
    left = np.repeat(new + size, size) - np.arange(len(hashes))
    start = np.flatnonzero((left >= CLAUSE_WORDS) & np.repeat(size >= LONG_SENTENCE, size))
    if not len(start):
        return start
    return np.unique(start + np.lib.stride_tricks.sliding_window_view(hashes, CLAUSE_WORDS)[start].argmin(axis=1))


class Sentences:
    """The sentences with words of a block of texts: their bytes, words and texts.

    A sentence ends with a line, or with a full stop and any other marks before
    white space. Its bytes reach to the next sentence. The clauses of long
    sentences are sentences here.
    """

    def __init__(self, raw: list[bytes]):
        words = words_of([_plain_marks(r) for r in raw], PLAIN_WORDS)
        data, text = words.data, words.text_of_word()
        line = np.cumsum(data == 0x0A)
        stops = np.flatnonzero((data == 0x2E) | (data == 0x21) | (data == 0x3F))
        blanks = np.flatnonzero((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
        # Between two words: the first full stop, and white space after it.
        after = np.append(stops, len(data))[np.searchsorted(stops, words.ends[:-1])]
        blank = np.append(blanks, len(data))[np.searchsorted(blanks, after)]
        ends = (line[words.starts[1:]] != line[words.ends[:-1] - 1]) | (blank < words.starts[1:]) | (text[1:] != text[:-1])
        new = np.flatnonzero(np.concatenate([[True], ends]) if len(text) else np.zeros(0, dtype=bool))
        new = np.union1d(new, _clauses(words.hashes, new))
        self.words = words
        self.text = text[new]
        self.first = new
        self.last = np.append(new, len(text))[1:]
        self.begin = words.starts[new] - words.text_start[self.text]
        self.count = np.bincount(self.text, minlength=len(raw))
        self.offset = np.concatenate([[0], np.cumsum(self.count)])
        self.size = np.concatenate([[0], np.cumsum(np.where(
            words.ends - words.starts < 2 * WORD_BYTES, 1, (words.ends - words.starts) // WORD_BYTES))])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First sentence, sentence after the last, and hash of the shortest runs from and up to every sentence."""
        index, first, last = np.arange(len(self.first)), self.size[self.first], self.size[self.last]
        end = np.maximum(index + RUN_SENTENCES, np.searchsorted(last, first + RUN_WORDS) + 1)
        fits = end <= self.offset[self.text + 1]
        begin = np.minimum(index + 1 - RUN_SENTENCES, np.searchsorted(first, last - RUN_WORDS, side="right") - 1)
        holds = begin >= self.offset[self.text]
        begin, end = np.unique(np.stack([np.concatenate([index[fits], begin[holds]]),
                                         np.concatenate([end[fits], index[holds] + 1])]), axis=1)
        return begin, end, range_hashes(self.words.hashes, self.first[begin], self.last[end - 1])


def _run_rows(raw: list[bytes]) -> dict:
    """Per text, its runs as first and end sentences and hashes."""
    found = Sentences(raw)
    begin, end, hashes = found.runs()
    cuts = np.searchsorted(begin, found.offset)
    shift = found.offset[found.text[begin]]
    parts = [np.split(x, cuts[1:-1]) for x in (begin - shift, end - shift, hashes.view(np.int64))]
    return dict(zip(("begin", "end", "hash"), parts))


def without_sentences(raw: bytes, gone: np.ndarray) -> tuple[bytes, list[str]]:
    """A text without the sentences ``gone``, and those sentences, joined where they follow each other."""
    borders = np.append(Sentences([raw]).begin, len(raw))
    kept, removed, place = [], [], 0
    breaks = np.flatnonzero(np.diff(gone) > 1) + 1
    for part in np.split(gone, breaks):
        begin, end = borders[part[0]], borders[part[-1] + 1]
        kept.append(raw[place:begin])
        removed.append(raw[begin:end].decode("utf-8", "surrogatepass"))
        place = end
    return b"".join([*kept, raw[place:]]), removed


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """All texts, without the passages that they repeat from another text or from their own.

    ``docs`` has doc_id (integer) and text; other columns are ignored. A
    passage stays where it comes first: in the row with the smallest id (a null
    id is smallest; rows with one id go by a hash of their text), at its first
    place. Returns doc_id, text (what is left), removed (the passages taken out,
    in order) and n_removed (sentences, and clauses of long ones; 0 if the text
    is as it was).
    Rows that are equal in id and text count as one. Null, empty and very short
    texts have no runs and are never changed.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    # The runs take about as much space as the texts, and go once the repeated sentences are known.
    stored = RoundStore(spark, "repeated-sentences")
    runs, _ = stored.write(map_texts(docs, _run_rows, {
        "begin": "array<bigint>", "end": "array<bigint>", "hash": "array<bigint>"}))
    every = runs.select("doc_id", "row", F.explode(F.arrays_zip("begin", "end", "hash")).alias("run")).select(
        "doc_id", "row", F.col("run.begin").alias("begin"), F.col("run.end").alias("end"), F.col("run.hash").alias("hash"))
    place = F.struct("doc_id", "row", "begin")
    groups = (every.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                        F.count(F.lit(1)).alias("n")).filter("first <> last").drop("last"))
    groups = materialize(spark, groups, "repeated-runs")
    places = groups.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(groups.filter(F.col("n") * FREQUENT > places).drop("n"))
    others = groups.filter(F.col("n") * FREQUENT <= places).drop("n")
    found = every.join(frequent, "hash").unionByName(
        every.join(frequent.select("hash"), "hash", "left_anti").join(others, "hash"))
    repeated = (found.filter(place != F.col("first"))
                .groupBy("row").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set(
                    F.sequence("begin", F.col("end") - 1))))).alias("gone")))
    repeated, _ = stored.write(repeated)
    texts = docs.join(repeated, "row", "left").dropDuplicates(["row"]).select("doc_id", "gone", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, gone = batch.column("text").to_pylist(), [[]] * len(batch), batch.column("gone").to_pylist()
            for i, sentences in enumerate(gone):
                if sentences:
                    left, removed[i] = without_sentences(utf8(texts[i]), np.array(sentences))
                    texts[i] = left.decode("utf-8", "surrogatepass")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.string())),
                 pa.array([len(g or []) for g in gone], pa.int64())],
                names=["doc_id", "text", "removed", "n_removed"])

    return texts.mapInArrow(cut, "doc_id bigint, text string, removed array<string>, n_removed bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that they repeat; see :func:`remove_repeated_passages`."""
    return remove_repeated_passages(spark.read.parquet(path_join(data_dir, "documents.parquet")))
