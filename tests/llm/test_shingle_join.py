"""The shingle join against comparing all pairs."""

from __future__ import annotations

import random
import re

from tripyard.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def direct(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets}


def made_up_rows(rng):
    """Families of copies with a few changed words, around the threshold, and texts that share a passage."""
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.choice([1, 2, 5])))
    prose = lambda n: [word() for _ in range(n)]
    texts = [None, "", " \n", "one", "One", "a b c d", "A  b c\td", "a b c d e"]
    passage = prose(60)
    for _ in range(6):
        base = prose(rng.choice([20, 90, 300]))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(prose(rng.choice([3, 15, 100])) + passage) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_all_pairs_whole_or_split(spark, documents, monkeypatch):
    rows = made_up_rows(random.Random(8))
    want = direct(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 50
    for part_bytes in (shingle_join.PART_BYTES, 5_000):
        monkeypatch.setattr(shingle_join, "PART_BYTES", part_bytes)
        monkeypatch.setattr(shingle_join, "RANGE_BYTES", 20_000)
        monkeypatch.setattr(shingle_join, "VISITORS", 2)
        got = shingle_join.similar_documents(documents(rows).repartition(3, "doc_id")).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_one_document_of_each_group_stays(spark, documents):
    docs = documents([(4, "a b c d e f"), (2, "a b c d e f"), (9, None), (8, ""), (None, "a b c d e f"), (7, "x")]).withColumnRenamed("source", "label")
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 7, 8, 9}
    assert shingle_join.similar_documents(documents([])).count() == 0
