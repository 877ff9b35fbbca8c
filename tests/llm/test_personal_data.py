"""Positions of personal data against Python's own pattern matching.

All addresses and numbers here are made up for the test."""

from __future__ import annotations

import random
import re

from tripyard.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    return True


def direct(text):
    spans = [(m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if passes(kind, m[0])]
    return [(kind, first, last) for first, _, last, kind in sorted(spans)]


def test_certain_spans_equal_direct_matching(spark, documents):
    rng = random.Random(4)
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 256.1.1.1 00255.0.0.1", "𝕏 4111 1111-1111 1111, +1 (555) 010-9999.", "1" * 70_000, "+1 " * 30_000]
    texts += ["".join(rng.choice(["a", "@", ".", "é", "1", "4", "-", " ", "+", "(", "𝕏", "10.0.0.1", "4111111111111111", "+1 555 010 9999"]) for _ in range(40)) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "x@y.z")]
    docs = documents(rows)
    got = personal_data.find(docs, ["doc_id", "text"]).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(s.kind, s["first"], s["last"]) for s in r.certain] == direct(r.row.text), r.row.text
        spans = [(s.kind, s["first"], s["last"]) for s in r.spans]
        assert set(direct(r.row.text)) <= set(spans)
        assert all((r.row.text or "")[s["first"] : s["last"]] == s.found for s in r.spans)


def test_trees_add_numbers_that_look_alike(spark, documents):
    rows = [(k, f"call me: +1 (555) 010-{1000 + k} or so") for k in range(300)]
    rows += [(1000 + k, f"part {k % 7}.{1000000 + k}.{k} in stock") for k in range(300)] + [(5000, "call me: +1 (555) 010-12-12, not 7.1000300.5")]
    rows += [(6000, "call me: 1 (555) 010-7777 or so")]
    got = {r.row.doc_id: r for r in personal_data.find(documents(rows), ["doc_id"]).collect()}
    assert all(not got[1000 + k].spans for k in range(300))
    assert personal_data.find(documents([]), ["doc_id"]).count() == 0


def test_adds_national_numbers_and_spelled_out_addresses(spark, documents):
    # made-up numbers and addresses
    rows = [(k, f"call me: +1 (555) 010-{1000 + k} or write to {'abcdefg'[: k % 7 + 1]}{k % 3 or ''}@{'mail.' * (k % 2)}example.org now") for k in range(300)]
    rows += [(1000 + k, f"part {k % 7}.{1000000 + k}.{k} in stock, look (at) shelf {k}, host 10.20.{k % 200}.130") for k in range(300)]
    added = ["1 (555) 010-7777", "555) 010-7778", "ann (at) example.org", "bob.b[at]mail.example.org"]
    rows += [(2000 + 10 * n + k, f"so reach us: {'(' * (k == 1)}{text}.") for n in range(40) for k, text in enumerate(added)]
    got = {r.row.doc_id: [s.found for s in r.spans] for r in personal_data.find(documents(rows), ["doc_id"]).collect()}
    assert all(got[2000 + 10 * n + k] == [text] for n in range(40) for k, text in enumerate(added))
    assert all(got[1000 + k] == [f"10.20.{k % 200}.130"] for k in range(300))


def test_trees_learn_from_every_example(spark, documents, monkeypatch):
    # made-up addresses and numbers
    rows = [(k, " ".join(f"u{n}@example.org" for n in range(1000)) + f" part {k % 7}.{1000000 + k}.{k}") for k in range(30)]
    taught = []

    class Recorded(personal_data.GBTClassifier):
        def fit(self, examples):
            taught.append(sum(r.n for r in examples.select("n").collect()))
            return super().fit(examples)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorded)
    personal_data.find(documents(rows), ["doc_id"]).count()
    assert taught[0] > 23_000  # four in five of 30,030
