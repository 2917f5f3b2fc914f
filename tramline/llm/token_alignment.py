"""Which tokens of two tokenizers stand for the same bytes of a text.

Models with different vocabularies can be compared, distilled or mixed once
their tokens are aligned. Each tokenizer gives a matrix of ones, with a row for
every token and a column for every byte that it stands for, held as compressed
sparse rows. Row by row, the product of one matrix and the other's transpose
tells how many bytes two tokens share. Places where tokens of both end cut the
text into groups; the same product over token and group matrices links all
tokens of a group.

Tokenizers of the two kinds used here never join text across a space that
follows other text. Such pieces of text are aligned once in each task however
often they occur.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph.iterate import materialize
from tramline.llm.per_text import map_texts
from tramline.session import path_join

#: A task forgets the pieces of text that it has aligned once there are so many, or so many bytes of them.
KNOWN_PIECES = 1 << 19
KNOWN_BYTES = 1 << 24
#: Texts whose links are judged at a time.
_ROWS = 256
_CUT = re.compile(r"(?<=\S)(?= )")
_UNCUT = re.compile(r"\s ")
_COUNTS = ("n_a", "n_b", "n_groups", "n_overlaps", "n_shared")


@dataclass
class Ones:
    """A sparse matrix of ones by rows: row ``i`` has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Ones:
        order = np.argsort(self.columns, kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return Ones(starts, self.rows()[order], len(self.starts) - 1)


def row_products(a: Ones, b: Ones) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the entries of a·b: every row of ``a`` adds up the rows of ``b`` that it points to."""
    size = np.diff(b.starts)[a.columns]
    entry = np.arange(size.sum()) + np.repeat(b.starts[a.columns] - np.cumsum(size) + size, size)
    key, value = np.unique(np.repeat(a.rows(), size) * b.width + b.columns[entry], return_counts=True)
    return key // b.width, key % b.width, value


def _of_bytes(ends: np.ndarray) -> Ones:
    """The bytes of tokens that follow each other."""
    starts = np.append(0, ends)
    return Ones(starts, np.arange(starts[-1]), int(starts[-1]))


def _byte_level() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 itself, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns pieces of text, and remembers them."""

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_bpe)
        byte = _byte_level()
        size = self.a.get_vocab_size(with_added_tokens=True)
        names = (self.a.id_to_token(i) or "" for i in range(size))
        self.a_bytes = [bytes(byte[c] for c in name if c in byte) for name in names]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.blank = self.b.encode("x ")[len(self.b.encode("x")):]
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.kept = 0
        self.groups: list[str] = []
        self.counts = np.zeros((len(_COUNTS), 0), dtype=np.int64)
        self.valid = np.zeros(0, dtype=bool)
        self.link_starts = np.zeros(1, dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces, each of which begins with a space."""
        a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        b = [ids if piece != " " else self.blank for piece, ids in zip(pieces, self.b.encode([p[1:] for p in pieces], num_threads=1))]
        valid = np.zeros(len(pieces), dtype=bool)
        for i, piece in enumerate(pieces):
            raw = piece.encode()
            valid[i] = b"".join([self.a_bytes[t] for t in a[i]]) == raw == b"".join([self.b_bytes[t] for t in b[i]])
            if not valid[i]:
                a[i] = b[i] = []
        n_a, n_b = (np.array([len(x) for x in ids], dtype=np.int64) for ids in (a, b))
        a_ids, b_ids = (np.array([t for x in ids for t in x], dtype=np.int64) for ids in (a, b))
        a_ends = np.cumsum([len(self.a_bytes[t]) for t in a_ids], dtype=np.int64)
        b_ends = np.cumsum([len(self.b_bytes[t]) for t in b_ids], dtype=np.int64)
        row, column, _ = row_products(_of_bytes(a_ends), _of_bytes(b_ends).transposed())
        both = np.intersect1d(a_ends, b_ends)
        a_group, b_group = (Ones(np.arange(len(ends) + 1), np.searchsorted(both, ends), len(both)) for ends in (a_ends, b_ends))
        shared, _, _ = row_products(a_group, b_group.transposed())
        together = a_ends[row] == b_ends[column]
        piece = np.repeat(np.arange(len(pieces)), n_a)
        group_piece = piece[a_group.transposed().columns[a_group.transposed().starts[:-1]]]
        per_piece = [np.bincount(x, minlength=len(pieces)) for x in (group_piece, piece[row], piece[shared], piece[row[together]])]
        self._name_groups(a_ids, b_ids, a_group.columns, b_group.columns, per_piece[0])
        self.counts = np.hstack([self.counts, np.stack([n_a, n_b, *per_piece[:3]])])
        self.valid = np.append(self.valid, valid)
        self.link_starts = np.append(self.link_starts, self.link_starts[-1] + np.cumsum(per_piece[3]))
        self.links = np.append(self.links, a_ids[row[together]] << 32 | b_ids[column[together]])
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces))))
        self.kept += sum(map(len, pieces))

    def _name_groups(self, a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                     per_piece: np.ndarray) -> None:
        """Write the groups of each piece as ``a,a|b``, with semicolons between them."""
        def joined(ids: np.ndarray, group: np.ndarray) -> list[str]:
            text = list(map(str, ids.tolist()))
            cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group)).tolist()
            return [text[x] if y == x + 1 else ",".join(text[x:y]) for x, y in zip(cuts, cuts[1:])]

        groups = [f"{a}|{b}" for a, b in zip(joined(a_ids, a_group), joined(b_ids, b_group))]
        cuts = np.append(0, np.cumsum(per_piece)).tolist()
        self.groups += [";".join(groups[x:y]) for x, y in zip(cuts, cuts[1:])]

    def __call__(self, raw: list[bytes]) -> dict:
        """The counts, groups and links of some texts."""
        if len(self.index) > KNOWN_PIECES or self.kept > KNOWN_BYTES:
            self.forget()
        texts = [" " + r.decode("utf-8", "replace") if r else "" for r in raw]
        parts = [_CUT.split(t) if _UNCUT.search(t) else [" " + w for w in t[1:].split(" ")] if t else [] for t in texts]
        new = [p for p in dict.fromkeys(p for part in parts for p in part) if p not in self.index]
        if new:
            self.learn(new)
        size = np.array([len(p) for p in parts])
        at = np.fromiter((self.index[p] for part in parts for p in part), dtype=np.int64, count=size.sum())
        bounds = np.append(0, np.cumsum(size))
        wrong = np.append(0, np.cumsum(~self.valid[at]))[bounds]
        good = np.diff(wrong) == 0
        made = {name: np.diff(np.append(0, np.cumsum(row[at]))[bounds]) * good for name, row in zip(_COUNTS, self.counts)}
        count = np.diff(self.link_starts)[at]
        links = self.links[np.arange(count.sum()) + np.repeat(self.link_starts[at] - np.cumsum(count) + count, count)]
        cuts = np.append(0, np.cumsum(count))[bounds].tolist()
        places, bounds = at.tolist(), bounds.tolist()
        made["groups"] = [";".join([self.groups[i] for i in places[x:y]]) if ok else "" for x, y, ok in zip(bounds, bounds[1:], good)]
        made["links"] = [zlib.compress(links[x:y] if ok else b"", 1) for x, y, ok in zip(cuts, cuts[1:], good)]
        return made


def aligned_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Align the tokens of every text in two tokenizers.

    ``docs`` has doc_id and text; other columns are ignored. ``byte_bpe`` is the
    path of a byte-level tokenizers file (A), ``piece_bpe`` of a sentencepiece
    model that puts a space before each text (B); A gets that space too.
    Special tokens in a text are plain text. Returns doc_id, n_a and n_b
    (tokens), n_groups, n_overlaps (pairs of tokens with a common byte),
    n_shared (pairs of tokens of one group), groups (the ids of each group, as
    in ``a1,a2|b1;a3|b2,b3``) and links (pairs of tokens that overlap and end
    together, as A's id times 2^32 plus B's id). Null and empty texts, and texts that a
    tokenizer does not give back byte by byte, have no tokens. Every row gives
    one row, also if ids repeat or are null.
    """
    with open(byte_bpe, encoding="utf-8") as a, open(piece_bpe, "rb") as b:
        files = a.read(), b.read()
    held: list[Aligner] = []

    def align(raw: list[bytes]) -> dict:
        if not held:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            held.append(Aligner(*files))
        return held[0](raw)

    return map_texts(docs.select("doc_id", "text"), align, {
        **dict.fromkeys(_COUNTS, "bigint"), "groups": "string", "links": "binary"})


def links_of(packed: list[bytes]) -> list[np.ndarray]:
    """Unpack the links of some texts: A's id times 2^32 plus B's id, for each link in order."""
    return [np.frombuffer(zlib.decompress(x), dtype=np.int64) for x in packed]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: link, n.

    The shorter token of a link is the end of the longer one, so there are at
    most as many pairs as the two vocabularies have bytes, however large the
    corpus is. Each task counts its own pairs first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            found, more = np.unique(np.concatenate(links_of(batch.column(0).to_pylist())), return_counts=True)
            both = np.union1d(known, found)
            total = np.zeros(len(both), dtype=np.int64)
            total[np.searchsorted(both, known)] += n
            total[np.searchsorted(both, found)] += more
            known, n = both, total
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n)], names=["link", "n"])

    return aligned.select("links").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def with_usual_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by n_links, n_best (links to the A id that their B id is linked with most often in the
    corpus, ties included) and count_sum (the sum of the links' counts)."""
    spark = aligned.sparkSession
    counts = link_counts(aligned).toPandas().sort_values("link")
    link, n = counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    most = counts["n"].groupby(link & 0xFFFFFFFF).transform("max").to_numpy(np.int64)
    table = spark.sparkContext.broadcast((link, n, n == most))
    others = [c for c in aligned.columns if c != "links"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = table.value
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            links = links_of(batch.column("links").to_pylist())
            at = np.searchsorted(link, np.concatenate(links))
            bounds = np.append(0, np.cumsum([len(x) for x in links]))
            made = [np.diff(bounds), *(np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[bounds]) for x in (best, n))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *(pa.array(x, pa.int64()) for x in made)],
                                             names=[*others, "n_links", "n_best", "count_sum"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema.fields if f.name != "links")
    return aligned.mapInArrow(judge, f"{kinds}, n_links bigint, n_best bigint, count_sum bigint")


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the documents table in two public vocabularies, summed up by document.

    ``tokenizers`` is the folder of the vocabulary files (TOKENIZER_DIR by
    default). See :func:`aligned_tokens` and :func:`with_usual_links`.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(path_join(data_dir, "documents.parquet"))
    aligned = aligned_tokens(docs, path_join(folder, "byte_bpe_50k.json"), path_join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(spark, aligned.withColumn("groups_sha256", digest).drop("groups"), "token-links")
    return with_usual_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256", "n_overlaps", "n_shared")
