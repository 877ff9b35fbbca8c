"""Benchmark search against a direct comparison of word windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tripyard.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_list(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def direct(text, items):
    words, hit, found = word_list(text), set(), set()
    for key, item in items:
        own = word_list(item)
        windows = [own[k : k + 13] for k in range(len(own) - 12)] or ([own] if own else [])
        for window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(key))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_direct_search(spark, documents, monkeypatch):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice("Ab cd é7 ef gh".split()) + rng.choice(["", ",", "-x"]) for _ in range(n))
    items = [(k, prose(rng.choice([1, 4, 12, 13, 30]))) for k in range(12)] + [(12, None), (13, ""), (14, "--"), (3, "ab ab ab")]
    rows = [(k, prose(rng.choice([0, 3, 50, 400]))) for k in range(40)]
    rows += [(100 + k, f"{prose(30)} {items[k % 12][1].upper()} {prose(200)}") for k in range(20)]
    rows += [(200, None), (201, ""), (202, " \n"), (100, rows[40][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (decontaminate.BENCHMARK_BLOCK_BYTES, 200):  # one block of items, then several
        monkeypatch.setattr(decontaminate, "BENCHMARK_BLOCK_BYTES", size)
        got = decontaminate.contamination(documents(rows), benchmark, ["doc_id", "text"]).select("row.*", "n_words", "n_hit", "items", "contaminated").collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_words, r.n_hit, r["items"], r.contaminated) == direct(r.text, items), r


def test_clean_documents_stay_whole(spark, documents):
    benchmark = spark.createDataFrame([(1, " ".join(f"word{k}" for k in range(20)))], "item_id bigint, text string")
    docs = documents([(1, "a clean text"), (2, " ".join(f"word{k}" for k in range(3, 18))), (3, None)]).withColumn("n_hit", F.lit("own"))
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(docs.filter("doc_id != 2").collect())
    assert decontaminate.drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == 3
