"""Token-id files: documents as compressed token ids in ascending order of their id.

A file set is a folder of Parquet files written by Spark, so it lies in any
store that Spark reaches and survives lost executors. A row holds whole
documents: their ids and token counts, and the blocks of
:mod:`tramline.llm.range_coder` with all their tokens. Rows follow each other
by (shard, part).
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.llm import range_coder
from tramline.session import new_output_dir, path_join

#: A row takes documents until it has so many tokens.
ROW_TOKENS = 1 << 22
#: Distinct words whose tokens a task remembers.
_KNOWN_WORDS = 1 << 20
_SCHEMA = ("shard int, part int, n_tokens bigint, doc_ids array<bigint>, counts array<bigint>, "
           "blocks array<binary>, checksums array<bigint>")


class Encoder:
    """Encodes texts with a tokenizers file, each distinct word once.

    Byte-level tokenizers never join characters across a space that follows a
    non-space, so the words between such spaces can be encoded on their own.
    Texts with other white space next to a space, and other tokenizers, are
    encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not parts.get("normalizer")
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                                    for t in parts.get("added_tokens", [])))
        self.known: dict[str, list[int]] = {}

    def _encoded(self, texts: list[str]) -> Iterator[list[int]]:
        return (e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def __call__(self, text: str) -> list[int]:
        words = text.split(" ")
        if not self.by_word or any(w[:1].isspace() or not w for w in words[1:]):
            return next(self._encoded([text]))
        words[1:] = [" " + w for w in words[1:]]
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            if len(known) + len(new) > _KNOWN_WORDS:
                known.clear()
                new = list(dict.fromkeys(words))
            known.update(zip(new, self._encoded(new)))
        ids: list[int] = []
        for word in words:
            ids += known[word]
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the tokens of every text to the new folder ``path``.

    ``docs`` has doc_id (integer) and text; ``tokenizer`` is the path of a
    tokenizers JSON file. ``end_id`` ends each document. Null texts count as
    empty; a null id comes first; rows that repeat an id follow each other by
    text. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(definition)
        shard = TaskContext.get().partitionId()
        part, doc_ids, held = 0, [], []

        def row() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            blocks = range_coder.encode(tokens)
            values = [shard, part, len(tokens), doc_ids, [len(x) for x in held], [b for b, _ in blocks],
                      [c for _, c in blocks]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.binary()), pa.list_(pa.int64())]
            names = ["shard", "part", "n_tokens", "doc_ids", "counts", "blocks", "checksums"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encoder(text or ""), end_id], dtype=np.uint32)
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= ROW_TOKENS:
                    yield row()
                    part, doc_ids, held, size = part + 1, [], [], 0
        if held:
            yield row()

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, _SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, columns: dict[str, pa.DataType],
                     make: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Decode every document: doc_id, start, n_tokens, and the ``columns`` that ``make`` gives for its ids.

    ``start`` counts the tokens of all documents before it. A damaged block
    raises :class:`~tramline.llm.range_coder.CorruptBlock`.
    """
    from pyspark.sql.pandas.types import from_arrow_type

    rows = spark.read.schema(_SCHEMA).parquet(path)
    kinds = {"doc_id": pa.int64(), "shard": pa.int32(), "part": pa.int32(), "within": pa.int64(),
             "n_tokens": pa.int64(), **columns}
    schema = ", ".join(f"`{name}` {from_arrow_type(kind).simpleString()}" for name, kind in kinds.items())

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = range_coder.decode(row["blocks"], row["checksums"], row["n_tokens"])
                counts = np.array(row["counts"])
                ends = np.cumsum(counts)
                made = list(zip(*(make(ids[end - n:end]) for end, n in zip(ends, counts))))
                n = len(counts)
                values = [row["doc_ids"], [row["shard"]] * n, [row["part"]] * n, ends - counts, counts, *made]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds.values())],
                                                 names=list(kinds))

    # Offsets of rows: within a shard, and of the shards, of which there is one for each writing task.
    sizes = rows.select("shard", "part", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("part")) - F.col("n_tokens")
    offsets = (sizes.join(shards.select("shard", before.alias("before")), "shard")
               .select("shard", "part", (F.col("before") + within).alias("offset")))
    return (rows.mapInArrow(unpack, schema).join(offsets, ["shard", "part"])
            .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", *columns))


def token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The token ids of every document of a file set: doc_id, start, n_tokens, ids."""
    return read_token_files(spark, path, {"ids": pa.list_(pa.int64())}, lambda ids: (ids.astype(np.int64),))


def token_digests(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the tokens of ``docs`` to a new file set, read it back, and sum up each document.

    Returns doc_id, start, n_tokens and ids_crc32, the checksum of the ids as
    little-endian 32-bit integers. The tokenizer defaults to the byte-level
    one in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_output_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer, end_id)
    return read_token_files(spark, path, {"ids_crc32": pa.int64()}, lambda ids: (zlib.crc32(ids),))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the documents table, summed up by document; see :func:`token_digests`."""
    return token_digests(spark.read.parquet(path_join(data_dir, "documents.parquet")))
