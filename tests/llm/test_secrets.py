"""The trigram index and its candidates against Python's own pattern matching.

All keys and passwords here are made up for the test."""

from __future__ import annotations

import random
import re

from tripyard.llm import secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def direct(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.KINDS[k], a, b) for a, k, b in sorted(spans)]


def test_equals_direct_matching(spark, documents):
    rng = random.Random(6)
    pieces = ["Password", "token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "abc", "ABC123", "AKIA", "0123456789abcdef", "é", "𝕏", "\n", "-", "K"]
    texts = [None, "", "secret=token:abcdef", "AKIA" * 9, "token =" + " " * 50_000 + "x", "f" * 100_000, "pass word=abcdefgh"]
    texts += ["".join(rng.choice(pieces) for _ in range(14)) for _ in range(500)]
    rows = [*enumerate(texts), (2, texts[2]), (None, "passwd: abcdef"), (None, None)]
    got = secrets.find(documents(rows), ["doc_id", "text"]).collect()
    assert len(got) == len(rows) and any(r.spans for r in got)
    for r in got:
        assert [(s.kind, s["first"], s["last"]) for s in r.spans if s.kind in secrets.KINDS[:3]] == direct(r.row.text), r.row.text
    assert secrets.find(documents([]), ["doc_id"]).count() == 0


def test_added_rules(spark, documents):
    rows = [(1, "x ghp_" + "Z9" * 18), (2, "-----BEGIN RSA PRIVATE KEY-----"), (3, "xoxb-1234567890-abc"), (4, "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + "." + "c" * 12)]
    got = {r.row.doc_id: [s.kind for s in r.spans] for r in secrets.find(documents(rows), ["doc_id"]).collect()}
    assert got == {1: ["code_host"], 2: ["private_key"], 3: ["chat_bot"], 4: ["web_token"]}


def test_queries_of_patterns():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    query = secrets.trigram_query("(?:token|key)s?x*")
    assert len(query) == 1 and set(query[0]) == {frozenset({"key"}), frozenset({"tok", "oke", "ken"})}
