"""Benchmark questions planted in made-up texts, as they are and with other values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tramline.llm import decontaminate
from tramline.llm.decontaminate import benchmark_hits, template, untestable_items, without_benchmark, words

QUESTION = ("Anna buys 12 apples at the market and gives 5 kg of them to Peter, who then sells every apple for "
            "3 dollars while Anna waits near the old bridge with 12 friends. How much does Peter earn?")
OTHER = ("Maria buys 40 apples at the market and gives 9 pounds of them to Lukas, who then sells every apple for "
         "7 euros while Maria waits near the old bridge with 40 friends. How much does Lukas earn?")
MIXED = ("Maria buys 40 apples at the market and gives 9 pounds of them to Lukas, who then sells every apple for "
         "7 euros while Petra waits near the old bridge with 31 friends. How much does Jan earn?")
#: A question without spaces is one long word.
UNSPACED = "谁在一八零八年写下了关于一位学者和魔鬼打赌的著名诗剧"


def test_templates_keep_words_in_place(spark):
    rows = spark.createDataFrame([("Ében Weiß ran 5km, 3.5 km x2 m\nm2 mm.",)], "text string")
    found = rows.select(words("text").alias("w")).select("w", template("w")).first()
    assert found[0] == ["", "Ében", "Weiß", "ran", "5km", "3", "5", "km", "x2", "m", "m2", "mm", ""]
    assert found[1] == ["", "A", "A", "ran", "0", "0", "0", "U", "x2", "U", "m2", "U", ""]


def test_exact_and_changed_questions(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]

    def filler(n):
        return " ".join(rng.choices(vocabulary, k=n))

    texts = {1: filler(50) + ". " + QUESTION + " " + filler(4000), 2: OTHER, 3: filler(90), 4: MIXED, 5: None, 6: "",
             7: "Anna buys 12 apples", 8: filler(9) + QUESTION[:140] + filler(9), 9: "A B C D E F G H I J K L M N O P"}
    rows = [(i, t, 0) for i, t in texts.items()] + [(1, texts[1], 0), (None, QUESTION, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int").repartition(3)
    items = spark.createDataFrame([(50, QUESTION, "x"), (50, QUESTION, "y"), (51, "Too short", "x"), (52, None, "x"),
                                   (None, filler(30), "x"), (53, "A B C D E F G H I J K L M", "x")],
                                  "item_id long, text string, doc_id string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_hits(docs, items).collect()}
    assert set(got) == {(1, 50), (2, 50), (8, 50), (9, 53), (None, 50)}
    assert got[1, 50].share == 1 and got[1, 50].n_changed == 0
    assert got[2, 50].share == 1 and got[2, 50].n_changed > 5
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7, None}
    assert benchmark_hits(docs.limit(0), items).count() == 0 == benchmark_hits(docs, items.limit(0)).count()
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    again = benchmark_hits(docs.withColumn("x", F.lit(1)), items).collect()
    assert {(r.doc_id, r.item_id) for r in again} == set(got)


def test_capitals_hide_nothing(spark):
    street = " Peter lives in the Große Straße behind the old mill."
    docs = spark.createDataFrame(enumerate([(QUESTION + street).upper(), (QUESTION + street).lower(), MIXED.upper()]),
                                 "doc_id long, text string")
    items = spark.createDataFrame([(50, QUESTION + street)], "item_id long, text string")
    got = {r.doc_id: (r.share, r.n_changed) for r in benchmark_hits(docs, items).collect()}
    assert got == {0: (1, 0), 1: (1, 0)}


def test_each_occurrence_counts_by_itself(spark):
    longer = OTHER.replace("who then", "who then, as always,")
    docs = spark.createDataFrame(enumerate([QUESTION + " " + OTHER, OTHER + " " + longer, MIXED + " " + MIXED]),
                                 "doc_id long, text string")
    items = spark.createDataFrame([(50, QUESTION)], "item_id long, text string")
    got = {r.doc_id: (r.share, r.n_changed > 0) for r in benchmark_hits(docs, items).collect()}
    assert got == {0: (1, False), 1: (1, True)}


def test_items_without_a_template_are_found_whole(spark):
    numbers = "Add 1 2 3 4 5 6 7 8 9 10 and 11"
    docs = spark.createDataFrame(enumerate([
        "So: who wrote FAUST? Nobody knows.", "Who wrote it, Faust?", f"Now {numbers}.", numbers.replace("9", "8"),
        "Add 1 2 3 4 5 6 7 8 9 or 4 5 6 7 8 9 10 and 11", "问：" + UNSPACED + "。"]), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, numbers), (3, "?"), (4, "knows"), (5, None), (6, "Nobody knows."),
                                   (7, UNSPACED)], "item_id long, text string")
    assert {r.item_id for r in untestable_items(items).collect()} == {3, 4, 5, 6}
    assert {(r.doc_id, r.item_id, r.share, r.n_changed) for r in benchmark_hits(docs, items).collect()} == {
        (0, 1, 1, 0), (2, 2, 1, 0), (5, 7, 1, 0)}
