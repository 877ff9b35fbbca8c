"""The word model against direct counts, and its gain on held-out documents."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from tripyard.llm import queries, sequence_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) + [None]


def test_counts_and_base_equal_direct_ones(spark, monkeypatch):
    monkeypatch.setattr(sequence_model, "RANGE_BYTES", 300_000)
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = queries.table(spark, source, "documents").select("doc_id", "text").collect()
    got = {r.doc_id: r for r in queries.text_likelihood(spark, source).collect()}
    assert len(got) == len(rows)
    held = {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 == 2}
    seen = Counter(t for r in rows if r.doc_id not in held for t in tokens(r.text))
    total, size = sum(seen.values()), len(seen)
    for r in rows:
        own, g = tokens(r.text), got[r.doc_id]
        assert (g.held_out, g.n_tokens, g.n_known, g.train_tokens) == (r.doc_id in held, len(own), sum(t in seen for t in own), total)
        assert math.isclose(g.base_score, sum(math.log10((seen[t] + 1) / (total + size + 1)) for t in own), rel_tol=1e-9)
    better = sum(g.score for g in got.values() if g.held_out) - sum(g.base_score for g in got.values() if g.held_out)
    assert better > 0


def test_seating_keeps_its_bounds():
    rng = np.random.default_rng(0)
    customers = np.array([0, 1, 2, 50, 100_000])
    tables = np.mean([sequence_model.seated(rng, customers, np.full(5, 0.5), 0.5) for _ in range(50)], axis=0)
    assert (tables <= customers).all() and (tables[:2] == customers[:2]).all() and (np.diff(tables) >= 0).all()


def test_empty_table(spark, documents):
    assert sequence_model.score(documents([])).count() == 0
    row = sequence_model.score(documents([(2, None)])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (1, 1, 1) and row.score < 0


def test_every_word_is_a_context_of_its_own(spark, documents, monkeypatch):
    monkeypatch.setattr(sequence_model, "RANGE_BYTES", 300_000)
    # made-up words, each always followed by the same one
    rows = [(k, f"before{k} after{k} " * 40) for k in range(3000)]
    mixed = [(3000 + k, f"before{k} after{(k + 1) % 3000} " * 40) for k in range(3000) if zlib.crc32(str(3000 + k).encode()) % 7 == 2]
    got = {r.doc_id: r for r in sequence_model.score(documents(rows + mixed)).collect()}
    assert all(got[k].perplexity < 2 for k, _ in rows if not got[k].held_out)
    assert all(got[k].perplexity > 20 for k, _ in mixed)


def test_scores_equal_the_formula_where_each_pair_is_seen_once(spark, documents):
    taught, held = (next(k for k in range(99) if (zlib.crc32(str(k).encode()) % 7 == 2) == h) for h in (False, True))
    got = {r.doc_id: r.score for r in sequence_model.score(documents([(taught, "a b c d"), (held, "a new")])).collect()}
    # five dishes, each with one customer in one restaurant and so one table everywhere
    fresh = (sequence_model.PARENT_CONCENTRATION + 5 * sequence_model.PARENT_DISCOUNT) / 6
    known, unknown = ((n + fresh) / (sequence_model.PARENT_CONCENTRATION + 5) for n in (1 - sequence_model.PARENT_DISCOUNT, 0))
    assert math.isclose(5 * known + unknown, 1)
    all_new = (sequence_model.CONCENTRATION + sequence_model.DISCOUNT) / (sequence_model.CONCENTRATION + 1)
    seen = (1 - sequence_model.DISCOUNT) / (sequence_model.CONCENTRATION + 1) + all_new * known
    assert math.isclose(got[taught], 5 * math.log10(seen), rel_tol=1e-6)
    assert math.isclose(got[held], math.log10(seen) + math.log10(all_new * unknown) + math.log10(known), rel_tol=1e-6)
