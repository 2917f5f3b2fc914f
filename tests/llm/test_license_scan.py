"""License labels against plain regular expressions on small texts."""

from __future__ import annotations

import re

from tramline.llm.license_scan import PHRASES, license_labels

TEXTS = [
    None, "", "!!", "CC-BY, cc by", "cc-bya", "Cc\nBy é all rights reserved. All Rights  Reserved",
    "all rights", "reserved all rights reserve", "GNU general public license", "ccé by",
    "x " * 500 + "Licensed under the Apache License, Version 2.0. tail",
    "Licensed, as said, under the Apache License (Version 2.0)", "apache license", "the license version 2 0",
    "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
]


def expected(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in found})))


def test_phrases_and_notices(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "cc by", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)
    got = {r.doc_id: r for r in license_labels(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(got[i])[1:6] == expected(text), text
    assert got[None].n_base == 1
    assert got[10].labels == "apache-2.0" and got[10].score == 1
    assert got[11].labels == "apache-2.0"
    assert got[12].labels == got[13].labels == ""
    assert got[14].labels == "gpl" and got[15].labels == "cc-by,cc-by-nc"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert license_labels(docs.limit(0)).count() == 0
