"""Tree concatenation against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tripyard.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(11)
    texts = ["", " ", "a", "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "a" * 700, "'" * 90 + "s", " " * 333 + "b", "\n \n" * 50]
    for alphabet in ("ab", "aB1 '", "'sdtmrevl ", "é漢🙂a ", "\t\n  x", "0123456789", "the cat in!?'s <|endoftext|>"):
        texts += ["".join(rng.choice(alphabet) for _ in range(rng.choice([5, 70, 900]))) for _ in range(40)]
    white = "\t\n\x0b\x0c\r\x1c\x1f \x85\xa0\u1680\u2000\u2009\u200a\u200b\u2028\u2029\u202f\u205f\u3000"
    texts += ["".join(rng.choice(white + " 's1a") for _ in range(rng.choice([6, 40, 300]))) for _ in range(300)]
    texts += [c * 90 + "x" + c for c in white]
    return texts


def test_long_texts_at_the_default_size(path):
    rng = random.Random(12)
    tokenizer, plain = byte_pairs.load_tokenizer(path), Tokenizer.from_file(path)
    parts = ["word", " word", "\x85", " \x85", " \u202f", "\u2009!", " ", "\n", "'s", "''", "12", "é"]
    texts = ["".join(rng.choices(parts, weights=[rng.random() ** 4 for _ in parts], k=25_000)) for _ in range(30)]
    texts += ["ab" * 40_000, "\u202f" * 50_000 + "x", " " * 70_000, "'" * 60_000 + "s", "x" * 16_384 + " y", "漢字" * 20_000]
    for text, encoding in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert byte_pairs.encode_text(tokenizer, text) == encoding.ids


def test_any_split_gives_the_same_ids(path, monkeypatch):
    tokenizer, plain = byte_pairs.load_tokenizer(path), Tokenizer.from_file(path)
    texts = made_up_texts()
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    for leaf in (1, 7, 64, byte_pairs.LEAF_CHARS):
        monkeypatch.setattr(byte_pairs, "LEAF_CHARS", leaf)
        for text, ids in zip(texts, want):
            assert byte_pairs.encode_text(tokenizer, text) == ids, (leaf, text)
    broken = [[200], [447], [447, 50256, 225], [13, 250, 251]]
    for ids in want + broken:
        assert byte_pairs.decode_ids(tokenizer, ids) == plain.decode(ids, skip_special_tokens=False)


def test_round_trip_of_a_table(spark, documents, path):
    tokenizer = byte_pairs.load_tokenizer(path)
    rows = list(enumerate([*made_up_texts(), None])) + [(None, "no id"), (1, " ")]
    docs = documents(rows)
    encoded = byte_pairs.encode(docs, tokenizer, docs.columns)
    back = byte_pairs.decode(encoded, tokenizer).collect()
    assert len(back) == len(rows) and all(r.text == (r.row.text or "") for r in back)
    assert byte_pairs.encode(documents([]), tokenizer, ["doc_id"]).count() == 0
    digests = byte_pairs.fingerprints(docs, tokenizer, ["doc_id"])
    assert {r.row.doc_id: r.n_tokens for r in encoded.collect()} == {r.row.doc_id: r.n_tokens for r in digests.collect()}
