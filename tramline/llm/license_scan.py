"""License statements in texts, by the rarest words of license notices.

Every license template is reduced to its rarest words by document frequency
in the corpus and to the places where they stand. A text's words are looked up
in this index; hits of one template that agree on where the template would
begin are counted together, and a template is reported when enough of its rare
words line up and its key phrase stands in the text. Plain phrases are
reported wherever their words stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.llm.gather import summed_over_tasks
from tramline.llm.per_text import map_texts
from tramline.llm.text_arrays import PLAIN_WORDS, Words, blocks, words_of
from tramline.session import path_join

#: Phrases that mark a license wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short public notices: label, text of the notice, and the phrase without which it is not reported.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     "creative commons attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "by nc"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     "source and binary forms"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "mozilla public license"),
]
#: So many of a notice's rarest words are looked up, and this share of them must line up.
RARE_WORDS = 5
SHARE = 0.6
#: Words may be missing or added between two rare words without breaking the line.
DRIFT = 2


def _sequence(text: str) -> np.ndarray:
    return words_of([text.encode()], PLAIN_WORDS).hashes


def phrase_starts(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Positions of words where ``phrase`` begins, within one text each."""
    last = len(words.hashes) - len(phrase) + 1
    at = np.flatnonzero(words.hashes[:max(0, last)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words.hashes[at + k] == phrase[k]]
    ends = words.first[np.searchsorted(words.first, at, side="right")]
    return at[at + len(phrase) <= ends]


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many texts each word of a sorted vocabulary stands."""
    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(len(vocabulary))
        for batch in batches:
            for _, raw in blocks(batch["text"].tolist()):
                words = words_of(raw, PLAIN_WORDS)
                place = np.searchsorted(vocabulary, words.hashes) % len(vocabulary)
                hit = vocabulary[place] == words.hashes
                seen = np.unique(words.text_of_word()[hit] * len(vocabulary) + place[hit])
                total += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
        return total
    return summed_over_tasks(docs.select("text"), len(vocabulary), count)


def _index(docs: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """For each notice: label, its rarest words, their places in it, and its key phrase."""
    notices = [(label, _sequence(text), _sequence(key)) for label, text, key in NOTICES]
    vocabulary = np.unique(np.concatenate([words for _, words, _ in notices]))
    found = _document_frequencies(docs, vocabulary)
    index = []
    for label, words, key in notices:
        frequency = found[np.searchsorted(vocabulary, words)]
        rare = np.sort(np.lexsort((np.arange(len(words)), frequency))[:RARE_WORDS])
        index.append((label, words[rare], rare, key))
    return index


def _aligned(words: Words, rare: np.ndarray, places: np.ndarray, key: np.ndarray) -> dict[int, float]:
    """Texts that hold a notice, with the share of its rare words that line up."""
    keyed = phrase_starts(words, key)
    if not len(keyed):
        return {}
    hits = np.flatnonzero(np.isin(words.hashes, rare))
    texts = np.searchsorted(words.first, hits, side="right") - 1
    share: dict[int, float] = {}
    for text in np.unique(np.searchsorted(words.first, keyed, side="right") - 1):
        mine = hits[texts == text]
        rows = [(at - place, k) for k, place in enumerate(places) for at in mine[words.hashes[mine] == rare[k]]]
        rows.sort()
        best, low = 0, 0
        held: dict[int, int] = {}
        for begin, k in rows:
            held[k] = held.get(k, 0) + 1
            while begin - rows[low][0] > DRIFT:
                gone = rows[low][1]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
                low += 1
            best = max(best, len(held))
        if best >= SHARE * len(rare):
            share[int(text)] = best / len(rare)
    return share


def license_labels(docs: DataFrame) -> DataFrame:
    """License statements of every text, a row for each row of ``docs`` (doc_id, text).

    Words are runs of a-z (A-Z folded), digits and characters outside ASCII.
    Returns doc_id; n_words; n_base, first_word, last_word: number and smallest
    and largest start of the plain phrases (null without any); base_labels and
    labels: distinct labels, sorted and comma-joined, of the phrases and of all
    findings; score: the share of rare words that line up for the best notice,
    at least 0.5 where a plain phrase stands, else 0. Null texts count as
    empty; other columns are ignored.
    """
    index = _index(docs)
    phrases = [(label, _sequence(phrase)) for phrase, label in PHRASES.items()]

    def scan(raw: list[bytes]) -> dict:
        words = words_of(raw, PLAIN_WORDS)
        starts: list[list[int]] = [[] for _ in raw]
        base: list[set[str]] = [set() for _ in raw]
        for label, phrase in phrases:
            for at in phrase_starts(words, phrase):
                text = int(np.searchsorted(words.first, at, side="right") - 1)
                starts[text].append(int(at - words.first[text]))
                base[text].add(label)
        labels = [set(x) for x in base]
        score = np.array([0.5 if x else 0.0 for x in base])
        for label, rare, places, key in index:
            for text, share in _aligned(words, rare, places, key).items():
                labels[text].add(label)
                score[text] = max(score[text], share)
        return {"n_words": np.diff(words.first), "n_base": [len(x) for x in starts],
                "first_word": [min(x, default=None) for x in starts],
                "last_word": [max(x, default=None) for x in starts],
                "base_labels": [",".join(sorted(x)) for x in base],
                "labels": [",".join(sorted(x)) for x in labels], "score": score}

    return map_texts(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), scan, {
        "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
        "base_labels": "string", "labels": "string", "score": "double"})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of the documents table; see :func:`license_labels`."""
    return license_labels(spark.read.parquet(path_join(data_dir, "documents.parquet")))
