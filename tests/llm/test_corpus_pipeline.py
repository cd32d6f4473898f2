"""Stages of the training corpus on documents with null and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import SCHEMA

#: Made-up prose: ordinary words, each text in an order of its own.
WORDS = """river stone morning garden letter window teacher bridge winter market doctor engine forest silver story island
paper music harbour village summer kitchen mountain question answer history picture student evening journey captain
library weather machine country friend dinner station number season theatre village museum animal village painter
science kitchen freedom courage holiday blanket candle pocket mirror ladder basket button carpet hammer needle""".split()


def prose(step: int) -> str:
    return " ".join(WORDS[k * step % len(WORDS)] for k in range(len(WORDS)))


def test_texts_without_ids_of_their_own_all_stay(spark, small_tables):
    good = [(None, prose(1)), (None, prose(5)), (7, prose(7)), (7, prose(11)), (8, prose(13))]
    bad = [(None, "too short"), (7, "too short")]
    rows = [(i, text, "en", "s", "n", 1, "t") for i, text in [*good, *bad, good[0], good[2]]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, small_tables)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter(good)


def test_all_stages_on_odd_and_on_no_documents(spark, small_tables):
    """Columns named like the stages' own, null, empty and very long texts, then an empty table."""
    long = " ".join(prose(step) + f" number{k}." for k in range(300) for step in (1, 5, 7, 11))
    rows = [(1, prose(3), "en", "a", "k", 1, [1]), (2, None, None, None, None, None, None), (3, "", "en", "a", "k", 1, [1]), (4, long, "en", "b", "k", 2, [2])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, copies int, removed array<int>")
    for docs in (table, table.limit(0)):
        columns, count = docs.columns, docs.count()
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_tables).checkpoint()
        assert set(docs.columns) == {*columns, "ids"}
        assert {(r["doc_id"], r["text"], r["key"]) for r in docs.collect()} <= {(1, rows[0][1], "k"), (4, long, "k")}
        assert (docs.count() > 0) == (count > 0)
