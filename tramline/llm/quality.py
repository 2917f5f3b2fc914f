"""A text-quality classifier over random-indexing word vectors.

Every word form falls in one of a fixed number of slots, and each slot has a
sparse random index vector. A slot's word vector is the sum of the index
vectors of its neighbours over the whole corpus, so forms used alike get alike
vectors. A text is described by the mean and the spread of its words' vectors,
by how alike neighbouring words are, and by its length.
A two-layer network turns that into a score, and a temperature fitted on
labelled rows that the network has not seen makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.gather import bounded_sample, summed_over_tasks
from tramline.llm.per_text import map_texts
from tramline.llm.text_arrays import SPACED_WORDS, blocks, words_of
from tramline.session import path_join

SLOTS = 1 << 13
DIMENSIONS = 32
FEATURES = 2 * DIMENSIONS + 3
#: Neighbours up to so many words away count.
REACH = 2
#: At most so many labelled texts are learned from.
TRAINING_TEXTS = 20_000
THRESHOLD = 0.3


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each slot, the dimension that is +1 and the one that is -1."""
    rng = np.random.default_rng(11)
    plus = rng.integers(0, DIMENSIONS, SLOTS)
    return plus, (plus + rng.integers(1, DIMENSIONS, SLOTS)) % DIMENSIONS


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit-length word vectors (slots, dimensions) from the neighbours of every word of every text."""
    plus, minus = _index_vectors()
    cells = SLOTS * DIMENSIONS

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(cells)
        for batch in batches:
            for _, raw in blocks(batch["text"].tolist()):
                words = words_of(raw, SPACED_WORDS, lower=False)
                slot, text = _slots(words.hashes), words.text_of_word()
                for away in range(1, REACH + 1):
                    same = text[away:] == text[:-away]
                    left, right = slot[:-away][same], slot[away:][same]
                    for word, other in ((left, right), (right, left)):
                        total += np.bincount(word * DIMENSIONS + plus[other], minlength=cells)
                        total -= np.bincount(word * DIMENSIONS + minus[other], minlength=cells)
        return total

    vectors = summed_over_tasks(texts.select("text"), cells, count).reshape(SLOTS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(raw: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """The features of each text; zeros for a text without words.

    They are the mean and standard deviation of its word vectors, the mean
    likeness of neighbours, the share of neighbours in one slot, and the
    logarithm of the number of words.
    """
    words = words_of(raw, SPACED_WORDS, lower=False)
    number = np.diff(words.first)
    full = number > 0
    result = np.zeros((len(raw), FEATURES))
    if full.any():
        slot, text = _slots(words.hashes), words.text_of_word()
        held = vectors[slot]
        begin, n = words.first[:-1][full], number[full, None]
        mean = np.add.reduceat(held, begin, axis=0) / n
        square = np.add.reduceat(held * held, begin, axis=0) / n
        same = text[1:] == text[:-1]
        alike = [np.bincount(text[1:], x * same, minlength=len(raw))[full, None] / n
                 for x in (np.einsum("ij,ij->i", held[1:], held[:-1]), slot[1:] == slot[:-1])]
        result[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), *alike, np.log(n)])
    return result


@dataclass
class Network:
    """Two layers with a tanh between; ``temperature`` divides the output before the sigmoid."""

    shift: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(_with_one((x - self.shift) / self.scale) @ self.inner)
        return _with_one(hidden) @ self.outer

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 24, passes: int = 60) -> Network:
    """Train by Adam on four fifths of the rows and set the temperature on the others."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(x))
    late, early = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[early].mean(axis=0), x[early].std(axis=0) + 1e-6,
                  rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, hidden)), np.zeros(hidden + 1))
    scaled = _with_one((x - net.shift) / net.scale)
    weights = [net.inner, net.outer]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(early), max(1, len(early) // 128)):
            step += 1
            inside = np.tanh(scaled[rows] @ weights[0])
            error = (_sigmoid(_with_one(inside) @ weights[1]) - y[rows]) / len(rows)
            slopes = [scaled[rows].T @ (np.outer(error, weights[1][:-1]) * (1 - inside ** 2)) + 1e-4 * weights[0],
                      _with_one(inside).T @ error + 1e-4 * weights[1]]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                weights[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if len(late):
        logits = net.logits(x[late])

        def loss(temperature: float) -> float:
            p = np.clip(_sigmoid(logits / temperature), 1e-6, 1 - 1e-6)
            return -(y[late] * np.log(p) + (1 - y[late]) * np.log(1 - p)).mean()
        net.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return net


def _learned_from() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


def score_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """Quality scores of every text, a row for each row of ``docs`` (doc_id, text).

    Learns from at most ``most`` rows of ``labels`` (doc_id, quality 0 or 1)
    whose crc32(doc_id) modulo 5 is not 0, taken by ascending hash of their
    id; the others are held out. Returns doc_id, held_out, score (the chance
    of label 1) and predicted, which is 1 from a score of 0.3. Null texts count
    as empty, null labels are ignored, the lowest of several labels counts, a null id counts as held out, and
    without labels every score is 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    vectors = word_vectors(docs)
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).filter(
        F.col("quality").isNotNull() & _learned_from())
    known = F.broadcast(bounded_sample(known.groupBy("doc_id").agg(F.min("quality").alias("quality")), most))
    columns = {f"x{k}": "double" for k in range(FEATURES)}
    rows = map_texts(docs.join(known, "doc_id").select("doc_id", "quality", "text"),
                     lambda raw: dict(zip(columns, pooled(raw, vectors).T)), columns).toPandas()
    rows = rows.sort_values(["doc_id", *columns])
    net = fit(rows[list(columns)].to_numpy(), rows["quality"].to_numpy()) if len(rows) else None

    def score(raw: list[bytes]) -> dict:
        value = net.score(pooled(raw, vectors)) if net else np.full(len(raw), 0.5)
        return {"score": value, "predicted": (value >= THRESHOLD).astype(np.int32)}

    held_out = F.coalesce(~_learned_from(), F.lit(True)).alias("held_out")
    return map_texts(docs.select("doc_id", held_out, "text"), score, {"score": "double", "predicted": "int"})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    return score_quality(spark.read.parquet(path_join(data_dir, "documents.parquet")),
                         spark.read.parquet(path_join(data_dir, "labels.parquet")))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows whose text is not judged to be of low quality; all columns stay.

    Rows that share an id go together when one of them is rejected. Rows with
    a null id can't be told apart and stay.
    """
    rejected = score_quality(docs, labels).filter("predicted = 0").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(rejected, F.col("doc_id") == F.col("__gone"), "left_anti")
