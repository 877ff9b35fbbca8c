"""Fingerprints against the shingle sets that they stand for."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripyard.llm import bottom_k


def _text(words):
    return " ".join(f"w{w}" for w in words)


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _jaccard(a, b):
    a, b = _shingles(a), _shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_estimates_follow_the_shingle_sets(spark, documents):
    a, b = _text(range(3000)), _text(range(1000, 5000))
    pairs = [(a, b), (a, a), (_text(range(60)), _text(range(10, 70))), ("one two", "ONE  two"), ("", ""), ("", a)]
    rows = bottom_k.fingerprint(documents([(k, t) for k, pair in enumerate(pairs) for t in pair]), ["doc_id"]).select("row.doc_id", "sketch").collect()
    sketch = [[r.sketch for r in rows if r.doc_id == k] for k in range(len(pairs))]
    found = spark.createDataFrame([(k, *s) for k, s in enumerate(sketch)], "k int, a array<long>, b array<long>")
    for r in found.select("k", bottom_k.estimates(F.col("a"), F.col("b")).alias("e")).collect():
        one, two = (_shingles(t) for t in pairs[r.k])
        exact = len(one | two) <= bottom_k.SIZE
        assert r.e.resemblance == pytest.approx(_jaccard(*pairs[r.k]), abs=0 if exact else 0.15)
        assert r.e.containment == pytest.approx(len(one & two) / len(one) if one else 1.0, abs=1e-9 if exact else 0.2)
        assert r.e.shingles == pytest.approx(len(one | two), rel=0 if exact else 0.3)


def test_merged_sketches_are_those_of_the_whole(spark):
    rng = random.Random(1)
    parts = [_text(rng.choices(range(500), k=300)) for _ in range(9)] + ["", None]
    docs = spark.createDataFrame([(k % 2, t) for k, t in enumerate(parts)] + [(7, "")], "side int, text string")
    got = bottom_k.merged(bottom_k.fingerprint(docs, ["side"]).select("row.side", "sketch"), ["side"]).collect()
    for r in got:
        own = [s for k, s in enumerate(bottom_k.sketches(pa.array(parts, pa.string()))) if k % 2 == r.side] if r.side < 2 else []
        assert r.sketch == sorted({int(h) for s in own for h in s})[: bottom_k.SIZE]
    assert {r.side for r in got} == {0, 1, 7}


def test_frequent_repeats_in_a_long_text():
    text = _text([k % 7 for k in range(5000)] + list(range(300)))
    assert len(bottom_k.sketches(pa.array([text]))[0]) == bottom_k.SIZE
    assert len(bottom_k.sketches(pa.array([_text([1] * 5000)]))[0]) == 1


def test_edited_texts_take_the_next_documents_beginning(spark, documents):
    rng = random.Random(2)
    texts = {k * 3: _text(rng.choices(range(90), k=rng.choice([0, 1, 4, 30, 200]))) + "é😀" * (k % 3) for k in range(80)}
    texts[6], texts[3] = None, texts[9]
    texts[241] = "long " * 60_000
    docs = documents(texts.items()).repartition(6).withColumn("range", F.lit(1))
    got = {r.doc_id: r for r in bottom_k.against_next(docs).collect()}
    falling = sorted(texts, reverse=True)
    assert sorted(got) == sorted(texts)
    for k, after in zip(falling, falling[1:] + falling[:1]):
        text, following = texts[k] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert got[k].n_chars == len(text)
        assert got[k].edited_sha256 == bottom_k.hashlib.sha256(edited.encode()).hexdigest()
        assert got[k].near_edited == pytest.approx(_jaccard(text, edited), abs=0.15)
        assert got[k].near_next == pytest.approx(_jaccard(text, following), abs=0.15)


def test_few_documents_null_and_repeated_ids(spark, documents):
    assert bottom_k.against_next(documents([])).count() == 0
    only = bottom_k.against_next(documents([(5, "a b")])).first()
    assert (only.doc_id, only.n_chars, only.near_next) == (5, 3, 1.0)
    got = bottom_k.against_next(documents([(None, "x"), (None, "x"), (2, "y"), (2, "y"), (9, "")])).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 1), (0, 1), (2, 1), (2, 1), (9, 0)]
