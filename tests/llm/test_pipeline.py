"""The corpus pipeline from end to end on one small source folder."""

from __future__ import annotations

import pytest


def test_each_stage_takes_effect(spark, documents, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    passage = " ".join(f"item{k}" for k in range(40))
    prose = [" ".join(f"w{k}x{n}" for n in range(40)) for k in range(60)]
    # made-up words stand in for insults
    rows = [(k, f"zorg blat {t}" if k % 3 == 0 else t) for k, t in enumerate(prose)]
    rows += [(100, prose[1].replace(" ", "  ")), (101, prose[2] + " end"), (102, passage + " and a few more words"), (103, None), (104, "")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(60)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == ["doc_id", "n_tokens", "ids"]
    assert {r.doc_id for r in got.collect()} == {k for k in range(60) if k % 3} | {103}
