"""Encode texts as byte-pair tokens and decode them again.

Reads a byte-level BPE tokenizer in the JSON format of the tokenizers library
and gives the same ids. Texts are encoded inside Spark tasks, batch by batch.
Before merging, the tokenizer splits a text at a pattern, and tokens never cross
such a split. A long text is therefore cut where a word ends and a space follows,
which is a split whatever stands around it. What can't be cut so is split by the
pattern itself, and a piece that is still long is encoded by tree concatenation: its
halves are encoded on their own (the smallest parts in parallel), and around each
join a growing window of tokens is encoded again until its outer tokens are those
that both sides already had. Byte pairs merge alike on either side of a token that
stays, so from there on both sides are what encoding the whole piece gives.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.words import blocks, row_and_text

#: How byte-level BPE of this family splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for the regex library, whose own white space has a few more controls.
_PIECES = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
#: Characters that are encoded at once (bytes of a long piece), and threads that encode the parts of a long piece.
LEAF_CHARS = 1 << 14
THREADS = 2


def _byte_of_sign() -> dict[str, int]:
    """The format writes printable Latin-1 bytes as themselves and the others as signs from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer in a JSON file; it can be shipped to tasks, so only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    model, added = stated["model"], stated.get("added_tokens", [])
    if model["type"] != "BPE" or stated.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    signs, special = _byte_of_sign(), {t["content"]: t["id"] for t in added}
    ranks = {bytes(signs[c] for c in token): k for token, k in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} numbers its tokens in another order than its merges")
    return tiktoken.Encoding(path.rsplit("/", 1)[-1], pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _joined(tokenizer: tiktoken.Encoding, left: list[int], right: list[int]) -> list[int]:
    """Encoding of a piece from those of its two parts."""
    size = 4
    while True:
        a, b = max(len(left) - size, 0), min(size, len(right))
        window = tokenizer._encode_single_piece(tokenizer.decode_bytes(left[a:] + right[:b]))
        if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
            return left[:a] + window + right[b:]
        size *= 2


def _encode_piece(tokenizer: tiktoken.Encoding, piece: bytes) -> list[int]:
    """Encoding of bytes that the pattern leaves whole."""
    if len(piece) <= LEAF_CHARS:
        return tokenizer._encode_single_piece(piece)
    count = 1 << (-(-len(piece) // LEAF_CHARS) - 1).bit_length()
    edges = [len(piece) * k // count for k in range(count + 1)]
    with ThreadPoolExecutor(THREADS) as pool:
        parts = list(pool.map(tokenizer._encode_single_piece, [piece[a:b] for a, b in zip(edges, edges[1:]) if a < b]))
    while len(parts) > 1:
        parts = [_joined(tokenizer, *pair) if len(pair) == 2 else pair[0] for pair in (parts[k : k + 2] for k in range(0, len(parts), 2))]
    return parts[0]


def _cut(text: str) -> Iterator[str]:
    """A text in parts of at most LEAF_CHARS, cut where a space follows a word; longer only where there is no such place."""
    start = 0
    while len(text) - start > LEAF_CHARS:
        place = text.rfind(" ", start + 1, start + LEAF_CHARS + 1)
        while place > start and text[place - 1].isspace():
            place = text.rfind(" ", start + 1, place)
        if place <= start:
            place = text.find(" ", start + LEAF_CHARS + 1)
            while place > 0 and text[place - 1].isspace():
                place = text.find(" ", place + 1)
            place = len(text) if place < 0 else place
        yield text[start:place]
        start = place
    yield text[start:]


def _encode_plain(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    ids: list[int] = []
    for part in _cut(text):
        if len(part) <= LEAF_CHARS:
            ids += tokenizer.encode_ordinary(part)
        else:
            for piece in _PIECES.findall(part):
                ids += _encode_piece(tokenizer, piece.encode())
    return ids


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text; the strings of special tokens become those tokens."""
    for token in tokenizer.special_tokens_set:
        if token in text:
            before, _, after = text.partition(token)
            own = [tokenizer.encode_single_token(token)]
            parts = after.split(token)
            ids = encode_text(tokenizer, before)
            for part in parts:
                ids = ids + own + encode_text(tokenizer, part)
            return ids
    return _encode_plain(tokenizer, text)


def encode(docs: DataFrame, tokenizer: tiktoken.Encoding, carried: list[str]) -> DataFrame:
    """One row per document: row (the carried columns), n_tokens and ids (array of int); null counts as empty."""
    docs = row_and_text(docs, carried)
    schema = docs.select("row", F.lit(0).cast("long").alias("n_tokens"), F.lit(None).cast("array<int>").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids = [np.array(encode_text(tokenizer, t or ""), np.int32) for t in batch.column("text").to_pylist()]
            sizes = [i.size for i in ids]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes, pa.int64()), lists], names=["row", "n_tokens", "ids"])

    return docs.mapInArrow(run, schema)


def decode_ids(tokenizer: tiktoken.Encoding, ids: list[int]) -> str:
    """The text of token ids, special tokens as their strings; bytes that form no character become U+FFFD."""
    return tokenizer.decode_bytes(ids).decode("utf-8", errors="replace")


def decode(encoded: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """row and text of every row of (row, ids); null ids give an empty text."""
    encoded = encoded.select("row", "ids")
    schema = encoded.select("row", F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(tokenizer, i or []) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return encoded.mapInArrow(run, schema)


def fingerprints(docs: DataFrame, tokenizer: tiktoken.Encoding, carried: list[str]) -> DataFrame:
    """Encode and decode every document and keep only digests of both.

    One row per document: row, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).
    Ids never leave the task that makes them."""
    docs = row_and_text(docs, carried)
    schema = docs.select(
        "row", F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256")
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            counts, of_ids, of_texts = [], [], []
            for text in batch.column("text").to_pylist():
                ids = encode_text(tokenizer, text or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
                of_texts.append(hashlib.sha256(decode_ids(tokenizer, ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                names=schema.names,
            )

    return docs.mapInArrow(run, schema)
