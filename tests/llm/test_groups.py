"""One document of each group stays, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripyard.llm import exact_dedup, shingle_join

ROWS = [(1, "a"), (5, "a"), (5, "only here"), (None, "a"), (None, "also only here"), (7, "x"), (7, "x")]


def test_no_text_is_lost_to_unclear_ids(spark, documents):
    docs = documents(ROWS).withColumn("_group", F.lit("own"))
    for drop in (exact_dedup.drop_copies, shingle_join.one_of_each):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "also only here"), (1, "a"), (5, "only here"), (7, "x")]


def test_near_copies_with_unclear_ids(spark, documents):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text), (4, text + " end"), (4, "another text of five words or more"), (None, None), (None, "")]
    kept = shingle_join.one_of_each(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, ""), (4, rows[2][1]), (4, rows[1][1])]


def test_clear_ids_keep_the_smallest(spark, documents):
    rows = [(3, "a  b"), (2, "a b"), (9, "c")]
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(documents(rows)).collect()) == [2, 9]
    assert exact_dedup.drop_copies(documents([])).count() == 0 == shingle_join.one_of_each(documents([])).count()
