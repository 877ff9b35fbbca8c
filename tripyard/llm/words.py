"""Words of many texts at once, as 64-bit fingerprints.

The operators that compare or model words work inside Spark tasks on Arrow
batches. A batch's text is one byte buffer; these helpers find and fingerprint
its words with array operations, a bounded piece of the buffer at a time, so a
task's memory follows the piece size and the number of words, not the number
of documents.

A word is a run of bytes that an alphabet keeps. The alphabets only look at
ASCII bytes: every byte of a longer UTF-8 sequence belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 18
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 15


def _alphabet(separator) -> np.ndarray:
    """Byte -> lower-cased byte + 1 for word bytes, 0 for separators."""
    table = np.zeros(256, np.int64)
    for byte in range(256):
        lower = byte + 32 if 65 <= byte <= 90 else byte
        table[byte] = 0 if separator(lower) else lower + 1
    return table


#: Words between white space (space and the controls 9 to 13).
SPACED = _alphabet(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = _alphabet(lambda b: b < 0x80 and not (48 <= b <= 57 or 97 <= b <= 122))

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 2**63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MODULUS = 1 << 64
_BASE = 0x9E3779B97F4A7C17
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(PIECE, _BASE, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(PIECE, pow(_BASE, -1, _MODULUS), np.uint64)])
#: Multipliers for the places of an n-gram.
PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def row_and_text(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The text beside a struct of the columns to carry along, so that no result's name can clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col("text").cast("string").alias("text"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text (or one text) and BLOCK_ROWS rows."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows, start + BLOCK_ROWS)
            yield batch.slice(start, end - start)
            start = end


def _long_word(data: np.ndarray, alphabet: np.ndarray, start: int, limit: int, head: int | None) -> tuple[int, int]:
    """End and raw fingerprint of a word that may span many pieces."""
    total, shift, at = 0, 1, start
    while at < limit:
        codes = alphabet[data[at : min(at + PIECE, limit)]]
        stops = np.flatnonzero(codes == 0)
        length = int(stops[0]) if stops.size else codes.size
        counted = length if head is None else max(0, min(length, head - (at - start)))
        part = (_BYTE_VALUES[codes[:counted]] * _POWERS[:counted]).sum(dtype=np.uint64)
        total = (total + int(part) * shift) % _MODULUS
        shift = shift * pow(_BASE, length, _MODULUS) % _MODULUS
        at += length
        if stops.size:
            break
    return at, total


def words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray, head: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and for each text where its words start (one more entry ends the last).

    With ``head``, only so many bytes from a word's start count."""
    prints, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, limit = int(offsets[0]), int(offsets[-1])
    while at < limit:
        end = min(at + PIECE, limit)
        codes = alphabet[data[at:end]]
        inside = codes != 0
        fresh = np.zeros(end - at + 1, bool)
        low, high = np.searchsorted(offsets, (at, end))
        fresh[offsets[low:high] - at] = True
        if end < limit:  # cut at the last place where no word goes on
            cuts = np.flatnonzero(~inside | fresh[:-1])
            cut = int(cuts[-1]) if cuts.size else 0
            if cut == 0:
                if not inside[0]:
                    cut = 1
                else:
                    stop = int(offsets[np.searchsorted(offsets, at, "right")])
                    stop, raw = _long_word(data, alphabet, at, stop, head)
                    prints.append(np.array([raw], np.uint64))
                    starts.append(np.array([at]))
                    at = stop
                    continue
            end, codes, inside, fresh = at + cut, codes[:cut], inside[:cut], fresh[: cut + 1]
        fresh[-1] = True
        before = np.r_[False, inside[:-1]]
        after = np.r_[inside[1:], False]
        first = np.flatnonzero(inside & (~before | fresh[:-1]))
        last = np.flatnonzero(inside & (~after | fresh[1:])) + 1
        if head is not None:
            last = np.minimum(last, first + head)
        sums = np.zeros(codes.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * _POWERS[: codes.size], out=sums[1:])
        prints.append((sums[last] - sums[first]) * _INVERSES[first])
        starts.append(first + at)
        at = end
    return mixed(np.concatenate(prints)), np.searchsorted(np.concatenate(starts), offsets)


def ngrams(prints: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words within one text, and where each text's runs start.

    A text with fewer words, but not none, has its whole sequence as one run."""
    counts = np.diff(bounds)
    total = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_bounds = np.r_[0, np.cumsum(total)]
    owner = np.repeat(np.arange(counts.size), total)
    first = bounds[:-1][owner] + np.arange(out_bounds[-1]) - out_bounds[:-1][owner]
    length = np.minimum(counts[owner], size)
    out = length.astype(np.uint64) * PLACES[-1]
    padded = np.r_[prints, np.zeros(size, np.uint64)]
    for place in range(size):
        out += np.where(place < length, padded[first + place] * PLACES[place], np.uint64(0))
    return mixed(out), out_bounds
