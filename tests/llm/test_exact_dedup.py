"""Recipes against direct comparison of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tripyard.llm import exact_dedup
from tripyard.llm.words import text_bytes


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def made_up_rows():
    rng = random.Random(3)
    passage = "".join(rng.choice("abc é\n") for _ in range(30_000))
    texts = [passage, passage.replace(" ", "\t \n"), passage + "x", "x" + passage, passage[:-1], "a" * 200_000, "a" * 200_000]
    texts += [None, "", " ", "\n\n", "b", " b", "b ", "b"] + ["".join(rng.choice("ab ") for _ in range(4)) for _ in range(60)]
    return [(k * 7 % 101, t) for k, t in enumerate(texts)]


def test_equals_direct_comparison(spark, documents):
    rows = made_up_rows()
    groups = defaultdict(list)
    for i, t in rows:
        groups[plain(t)].append(i)
    got = {r.doc_id: r for r in exact_dedup.copies(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        equal = groups[plain(t)]
        digest = hashlib.sha256(plain(t).encode()).hexdigest()
        assert tuple(got[i]) == (i, min(equal), len(equal), i == min(equal), digest)
    docs = documents(rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_identifiers_grow_until_no_chunks_share_one(spark, documents):
    docs = documents([(k, f"text number {k}") for k in range(600)])  # one byte can't tell these apart
    assert exact_dedup.verified_size(docs, 1) > 1


def test_equal_passages_are_cut_alike():
    rng = np.random.default_rng(1)
    passage = bytes(rng.integers(97, 120, 60_000, dtype=np.uint8)).decode()
    data, bounds = text_bytes(pa.array([passage, "some words before it " + passage]))
    ends = exact_dedup.cuts(data, bounds)
    first = ends[ends <= 60_000]
    second = ends[ends > 60_000] - bounds[1] - 21
    assert first.size > 5 and set(first[1:]) <= set(second)


def test_odd_tables(spark, documents):
    assert exact_dedup.copies(documents([])).count() == 0
    rows = exact_dedup.copies(documents([(None, "a"), (2, "a"), (2, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.group_size, r.kept) for r in rows if r.keep_id) == [(False, 2, 3, True), (False, 2, 3, True), (True, 2, 3, False)]
    assert [r.kept for r in rows if r.keep_id is None] == [True]
