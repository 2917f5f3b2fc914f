"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces,
which a forward pass over its bytes adds up without listing them. A text's
score adds the logarithms of its words' sums. Distinct words of a block are
scored once, all side by side.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.gather import bounded_sample, summed_over_tasks
from tramline.llm.per_text import map_texts
from tramline.llm.text_arrays import blocks, byte_table, mix, words_of
from tramline.session import path_join

#: Words are runs of letters; characters outside ASCII count as letters here.
LETTERS = byte_table([*range(0x00, 0x61), *range(0x7B, 0x80)])
#: Pieces are at most so many bytes long. Longer words are scored in stretches of WORD_BYTES.
PIECE_BYTES = 7
WORD_BYTES = 48
#: At most so many texts with a known language are learned from.
TRAINING_TEXTS = 20_000
_BLOCK = 1 << 21
_STEP = 0x9E3779B97F4A7C15


def vocabulary_pieces(path: str) -> list[bytes]:
    """The pieces of a sentencepiece model that fit a lower-case word, as bytes; a space begins a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    single = {bytes([b]) for b in range(256)}
    return sorted(single | {p for p in pieces if 0 < len(p) <= PIECE_BYTES})


def _piece_keys(pieces: list[bytes]) -> np.ndarray:
    keys = []
    for piece in pieces:
        key = 0
        for byte in piece:
            key = (key * _STEP + byte + 1) % (1 << 64)
        keys.append(key)
    return mix(np.array(keys, dtype=np.uint64))


class PieceTable:
    """Looks up pieces by hash and passes over the distinct words of a block of texts."""

    def __init__(self, pieces: list[bytes]):
        keys = _piece_keys(pieces)
        self.size = len(pieces)
        self.bits = np.uint64(64 - 18)
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], np.uint64(0xFFFFFFFFFFFFFFFF))
        # Where the keys with each leading 18 bits begin: one or two steps find a piece.
        self.begin = np.searchsorted(self.keys, np.arange(1 << 18, dtype=np.uint64) << self.bits)
        self.steps = int(np.diff(self.begin).max())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key, or -1."""
        at = self.begin[keys >> self.bits]
        found = np.full(len(keys), -1)
        for _ in range(self.steps):
            hit = self.keys[at] == keys
            found[hit] = self.order[at[hit]]
            at = np.minimum(at + 1, self.size)
        return found

    def words(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct stretches of words as a byte matrix by falling length, and where each stands.

        Returns the matrix (a leading space each), the lengths, and for every
        stretch of the texts its row in the matrix and its text.
        """
        lowered = [r.lower() if r.isascii() else r.decode("utf-8", "surrogatepass").lower().encode(
            "utf-8", "surrogatepass") for r in raw]
        words = words_of(lowered, LETTERS, lower=False)
        texts, starts, ends, hashes = words.text_of_word(), words.starts, words.ends, words.hashes
        long = np.flatnonzero(ends - starts > WORD_BYTES)
        if len(long):
            cuts = [(texts[i], s, min(s + WORD_BYTES, ends[i])) for i in long
                    for s in range(starts[i], ends[i], WORD_BYTES)]
            rest = np.ones(len(starts), dtype=bool)
            rest[long] = False
            more = np.array(cuts)
            texts = np.concatenate([texts[rest], more[:, 0]])
            starts = np.concatenate([starts[rest], more[:, 1]])
            ends = np.concatenate([ends[rest], more[:, 2]])
            cut = np.array([hash(words.data[s:e].tobytes()) for _, s, e in cuts], dtype=np.int64)
            hashes = np.concatenate([hashes[rest], mix(cut.view(np.uint64))])
        _, one, row = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = (ends - starts)[one]
        fall = np.argsort(-sizes, kind="stable")
        place = np.empty(len(fall), dtype=np.int64)
        place[fall] = np.arange(len(fall))
        width = int(sizes.max(initial=0))
        padded = np.concatenate([words.data, np.zeros(WORD_BYTES, dtype=np.uint8)])
        matrix = np.full((len(one), width + 1), 0x20, dtype=np.uint8)
        if width:
            matrix[:, 1:] = np.lib.stride_tricks.sliding_window_view(padded, width)[starts[one[fall]]]
        return matrix, sizes[fall] + 1, place[row], texts

    def matches(self, matrix: np.ndarray, sizes: np.ndarray):
        """For each end: the lengths of pieces that stop there, with the rows and pieces of each."""
        units = np.array([pow(_STEP, k, 1 << 64) for k in range(PIECE_BYTES)], dtype=np.uint64)
        for end in range(1, matrix.shape[1] + 1):
            rows = int(np.searchsorted(-sizes, -end, side="right"))
            key, found = np.zeros(rows, dtype=np.uint64), []
            for size in range(1, min(PIECE_BYTES, end) + 1):
                key = key + (matrix[:rows, end - size].astype(np.uint64) + np.uint64(1)) * units[size - 1]
                pieces = self.find(mix(key))
                hit = np.flatnonzero(pieces >= 0)
                found.append((size, hit, pieces[hit]))
            yield end, found

    def forward(self, matrix: np.ndarray, sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability in each language, over all segmentations."""
        slots = PIECE_BYTES + 1
        sums = np.zeros((slots, len(matrix), chances.shape[1]))
        sums[0] = 1
        result = np.zeros((len(matrix), chances.shape[1]))
        for end, found in self.matches(matrix, sizes):
            now = sums[end % slots]
            now[:] = 0
            for size, rows, pieces in found:
                now[rows] += sums[(end - size) % slots][rows] * chances[pieces]
            done = sizes == end
            result[done] = now[done]
        return np.log(np.maximum(result, 1e-300))


def learn_pieces(texts: DataFrame, languages: list[str], table: PieceTable) -> np.ndarray:
    """Piece probabilities for each language from (lang, text) rows: a (pieces, languages) array."""
    def count(batches) -> np.ndarray:
        total = np.zeros((len(languages), table.size))
        for batch in batches:
            tongue = np.array([languages.index(x) for x in batch["lang"]])
            for begin, raw in blocks(batch["text"].tolist(), _BLOCK):
                matrix, sizes, row, text = table.words(raw)
                times = np.bincount(tongue[begin + text] * len(matrix) + row,
                                    minlength=len(languages) * len(matrix)).reshape(len(languages), -1)
                for _, found in table.matches(matrix, sizes):
                    for _, rows, pieces in found:
                        for k in range(len(languages)):
                            np.add.at(total[k], pieces, times[k, rows])
        return total.ravel()

    total = summed_over_tasks(texts, len(languages) * table.size, count).reshape(len(languages), -1) + 0.1
    return (total / total.sum(axis=1, keepdims=True)).T


def _learned_from() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1


def predict_languages(docs: DataFrame, vocabulary: str, most: int = TRAINING_TEXTS) -> DataFrame:
    """The language of every text, a row for each row of ``docs`` (doc_id, text, lang).

    Learns piece probabilities from at most ``most`` texts with a known
    language whose crc32(doc_id) modulo 3 is not 1, taken by ascending hash of
    their id; the others are held out. ``vocabulary`` is the path of a
    sentencepiece model. Returns doc_id, held_out, lang_pred and score, the
    share of the predicted language in a softmax over the mean word scores.
    Null texts and texts without a letter, and all texts when no language is
    known, are ``und`` with score 0. A null id counts as held out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string"), "text")
    known = docs.filter(F.col("lang").isNotNull() & _learned_from())
    chosen = F.broadcast(bounded_sample(known.select("doc_id"), most).distinct())
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    table = PieceTable(vocabulary_pieces(vocabulary))
    chances = learn_pieces(known.join(chosen, "doc_id").select("lang", "text"), languages, table) \
        if languages else np.zeros((table.size, 0))

    def predict(raw: list[bytes]) -> dict:
        letters = [any(map(str.isalpha, r.decode("utf-8", "surrogatepass"))) for r in raw]
        if not languages:
            return {"lang_pred": ["und"] * len(raw), "score": np.zeros(len(raw))}
        matrix, sizes, row, text = table.words(raw)
        words = table.forward(matrix, sizes, chances) if len(matrix) else np.zeros((0, len(languages)))
        number = np.maximum(np.bincount(text, minlength=len(raw)), 1)
        mean = np.stack([np.bincount(text, words[row, k], minlength=len(raw)) / number
                         for k in range(len(languages))], axis=1)
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return {"lang_pred": [languages[k] if ok else "und" for k, ok in zip(best, letters)],
                "score": np.where(letters, share.max(axis=1), 0.0)}

    held_out = F.coalesce(~_learned_from(), F.lit(True)).alias("held_out")
    return map_texts(docs.select("doc_id", held_out, "text"), predict, {"lang_pred": "string", "score": "double"}, _BLOCK)


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Languages of the documents table; the vocabulary defaults to the 32k model in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return predict_languages(spark.read.parquet(path_join(data_dir, "documents.parquet")), vocabulary)
