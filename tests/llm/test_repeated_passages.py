"""Repeated passages against a search over all runs of sentences in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from tramline.llm import repeated_passages
from tramline.llm.repeated_passages import CLAUSE_WORDS, LONG_SENTENCE, RUN_SENTENCES, RUN_WORDS, remove_repeated_passages
from tramline.llm.text_arrays import PLAIN_WORDS, words_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def clauses(part):
    """A sentence, cut before the word with the smallest hash of any CLAUSE_WORDS in a row if it is long."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), part)
    places = [m.start() for m in re.finditer(WORD, lowered)]
    hashes = [int(h) for h in words_of([lowered.encode()], PLAIN_WORDS).hashes]
    cuts = {min(range(i, i + CLAUSE_WORDS), key=hashes.__getitem__) for i in range(len(hashes) - CLAUSE_WORDS + 1)
            if len(hashes) >= LONG_SENTENCE} - {0}
    borders = [0, *(places[c] for c in sorted(cuts)), len(part)]
    return [part[a:b] for a, b in zip(borders, borders[1:])]


def sentences(text):
    """Pieces of a text that begin with a word of each sentence, and their words."""
    parts = re.split(r"(?<=\n)|(?<=[.!?])(?=\s|$)|(?<=[.!?]\")(?=\s|$)", text)
    parts = [c for part in parts for c in clauses(part)]
    found = []
    for part in parts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), part))
        if words:
            lead = re.match(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", part)[0]
            found.append([part[len(lead):], tuple(words)])
            if len(found) > 1:
                found[-2][0] += lead
        elif found:
            found[-1][0] += part
    return found


def brute_force(rows):
    seen, gone = set(), {}
    for doc_id, text in sorted((r for r in rows if r[1]), key=lambda r: r[0]):
        parts = sentences(text)
        sizes = [len(w) for _, w in parts]
        long = {(i, e) for i in range(len(parts)) for e in range(i + RUN_SENTENCES, len(parts) + 1) if sum(sizes[i:e]) >= RUN_WORDS}
        shortest = {(i, e) for i, e in long if (i, e - 1) not in long or (i + 1, e) not in long}
        for i, end in sorted(shortest):
            run = tuple(w for _, words in parts[i:end] for w in words)
            if run in seen:
                gone.setdefault(doc_id, set()).update(range(i, end))
            seen.add(run)
    result = {doc_id: (text, 0) for doc_id, text in rows}
    for doc_id, text in rows:
        if doc_id in gone:
            parts = sentences(text)
            lead = text[:text.index(parts[0][0])]
            result[doc_id] = (lead + "".join(p for k, (p, _) in enumerate(parts) if k not in gone[doc_id]), len(gone[doc_id]))
    return result


@pytest.mark.parametrize("frequent", [repeated_passages.FREQUENT, 12, 1])
def test_equals_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    rng = random.Random(21)
    words = ["Ñandú", "the", "of", "Éa", "x1", "river", "3.5", "stone", "and", "blue", "ß", "tree-top"]

    def sentence():
        return " ".join(rng.choices(words, k=rng.randint(1, 14))) + rng.choice([".", "!", "?\t", ".\n", "\n", " ...", ".\""])

    shared = [" ".join(sentence() for _ in range(6)) for _ in range(4)]
    rows = []
    for i in range(70):
        parts = [sentence() for _ in range(rng.randrange(0, 9))]
        if rng.random() < 0.5:
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(shared))
        rows.append((i * 2 + 1, " ".join(parts)))
    rows += [(500, None), (501, ""), (502, "..."), (503, shared[0].upper()), (504, (shared[1] + " ") * 3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, removed int").repartition(4)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == brute_force(rows)


def test_null_and_repeated_ids(spark):
    text = "One two three four five six seven. Eight nine ten eleven twelve thirteen."
    docs = spark.createDataFrame([(None, text), (4, "Before it. " + text), (4, "Before it. " + text)], "doc_id long, text string")
    got = remove_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.text, r.removed) for r in got), key=lambda r: r[0] or 0) == [
        (None, text, []), (4, "Before it. ", [text])]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_short_last_sentence_goes_too(spark):
    text = " ".join(f"w{i}" for i in range(20)) + ". Three more words. And these four too."
    docs = spark.createDataFrame([(1, text + " One end."), (2, text + " Another end.")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_passages(docs).collect()) == [
        (1, text + " One end."), (2, "Another end.")]


def test_passages_without_two_whole_sentences(spark):
    rng = random.Random(3)

    def some(n):
        return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))

    plain = some(60)
    marked = f"{some(7)}.&& {some(7)}.)"
    chinese = "".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20)) + "。" for _ in range(4))
    texts = [f"{some(30)} {plain} {some(5)}", f"{some(4)} {plain} {some(40)}", f"A. {marked} {some(5)}", f"B. {marked} {some(6)}",
             f"前言。{chinese}", f"再见。{chinese}"]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()}
    assert set(got) == set(range(6)) and {i for i, r in got.items() if r.n_removed} == {1, 3, 5}
    assert all(got[i].text == texts[i] and got[i].removed == [] for i in (0, 2, 4))
    assert len(got[1].removed) == 1 and len(got[1].removed[0].split()) > 30 and got[1].removed[0].strip() in plain
    assert got[3].removed == [marked + " "] and got[5].removed == [chinese]
