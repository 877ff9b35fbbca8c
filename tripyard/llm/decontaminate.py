"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

A benchmark item gives one pattern for each run of 13 consecutive words; a
shorter item is one pattern as a whole. The search works on word fingerprints:
a shift table over pairs of words says how far a window may move on before any
pattern can end there, so most words of a document are never looked at. Where
the shift is zero, the patterns whose last words hash alike are compared with
the document word by word.

The benchmark may be of any size: it is taken in blocks of bounded size, and
the documents pass the tables of each block in turn within the same tasks. No
shuffle is needed and no document is cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.llm.words import ALPHANUMERIC, PLACES, blocks, ngrams, row_and_text, text_bytes, words

WINDOW = 13
#: Text of benchmark items whose tables a task holds at a time.
BENCHMARK_BLOCK_BYTES = 4 << 20
#: A document is contaminated when at least one word in so many is hit.
HIT_SHARE = 20
_SHIFT_BITS = 18
#: Window ends that one cursor of the search covers.
_STRETCH = 96


class Patterns(NamedTuple):
    """Patterns of one length: tables of the search and the items each belongs to."""

    length: int
    shifts: np.ndarray
    tails: np.ndarray  # fingerprint of each pattern's last words, ascending
    starts: np.ndarray  # where each pattern begins in the items' words
    item_bounds: np.ndarray
    items: np.ndarray


def _tail_prints(prints: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of the ``size`` words that end at each position."""
    out = prints[ends] * PLACES[0]
    return out + prints[ends - 1] * PLACES[1] if size == 2 else out


def _tables(prints: np.ndarray, starts: np.ndarray, items: np.ndarray, keys: np.ndarray, length: int) -> Patterns:
    """The search tables of the windows of one length; equal windows (equal keys) become one pattern."""
    size = min(2, length)
    _, first, of = np.unique(keys, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([of, items]), axis=1)
    starts = starts[first]
    shifts = np.full(1 << _SHIFT_BITS, length - size + 1, np.int16)
    for end in range(size - 1, length):  # later ends, with smaller shifts, overwrite
        slots = _tail_prints(prints, starts + end, size) >> np.uint64(64 - _SHIFT_BITS)
        shifts[slots] = length - 1 - end
    tails = _tail_prints(prints, starts + length - 1, size)
    order = np.argsort(tails, kind="stable")
    counts = np.bincount(pairs[0], minlength=starts.size)
    bounds = np.r_[0, np.cumsum(counts)]
    members = [pairs[1][bounds[k] : bounds[k + 1]] for k in order]
    return Patterns(length, shifts, tails[order], starts[order], np.r_[0, np.cumsum(counts[order])], np.concatenate(members))


def compile_patterns(texts: list[str | None]) -> tuple[np.ndarray, list[Patterns]]:
    """Word fingerprints of benchmark items and their search tables, one per pattern length."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    prints, bounds = words(data, offsets, ALPHANUMERIC)
    keys, key_bounds = ngrams(prints, bounds, WINDOW)
    counts = np.diff(key_bounds)
    items = np.repeat(np.arange(counts.size), counts)
    starts = bounds[:-1][items] + np.arange(keys.size) - key_bounds[:-1][items]
    lengths = np.minimum(np.diff(bounds)[items], WINDOW)
    return prints, [
        _tables(prints, starts[chosen], items[chosen], keys[chosen], int(length))
        for length in np.unique(lengths)
        for chosen in [lengths == length]
    ]


def occurrences(prints: np.ndarray, bounds: np.ndarray, item_prints: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(last word, pattern) of every occurrence of one length's patterns within the texts."""
    length, size = patterns.length, min(2, patterns.length)
    ends = np.maximum(np.diff(bounds) - length + 1, 0)
    stretches = -(-ends // _STRETCH)
    owner = np.repeat(np.arange(ends.size), stretches)
    nth = np.arange(owner.size) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    at = bounds[:-1][owner] + length - 1 + nth * _STRETCH
    stop = np.minimum(at + _STRETCH, bounds[1:][owner])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while at.size:
        tails = _tail_prints(prints, at, size)
        shift = patterns.shifts[tails >> np.uint64(64 - _SHIFT_BITS)]
        hit = np.flatnonzero(shift == 0)
        low = np.searchsorted(patterns.tails, tails[hit], "left")
        many = np.searchsorted(patterns.tails, tails[hit], "right") - low
        where = np.repeat(at[hit], many)
        which = np.repeat(low - np.cumsum(many) + many, many) + np.arange(where.size)
        for place in range(length):
            same = prints[where - length + 1 + place] == item_prints[patterns.starts[which] + place]
            where, which = where[same], which[same]
        found.append((where, which))
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return np.concatenate([w for w, _ in found]), np.concatenate([p for _, p in found])


def _search(batch: pa.RecordBatch, ids: list[str | None], item_prints: np.ndarray, tables: list[Patterns]) -> pa.RecordBatch:
    """Add one benchmark block's hits to a batch of (row, text, n_words, n_hit, hits, items)."""
    data, offsets = text_bytes(batch.column("text"))
    prints, bounds = words(data, offsets, ALPHANUMERIC)
    marks = np.zeros(prints.size + 1, np.int64)
    pairs = []
    for table in tables:
        where, which = occurrences(prints, bounds, item_prints, table)
        np.add.at(marks, where - table.length + 1, 1)
        np.add.at(marks, where + 1, -1)
        docs = np.searchsorted(bounds, where, "right") - 1
        many = np.diff(table.item_bounds)[which]
        first = table.item_bounds[which] - np.cumsum(many) + many
        pairs.append(np.stack([np.repeat(docs, many), table.items[np.repeat(first, many) + np.arange(many.sum())]]))
    hit = np.cumsum(marks[:-1]) > 0
    found = [set(x or ()) for x in batch.column("items").to_pylist()]
    for doc, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T if pairs else ():
        if ids[item] is not None:
            found[doc].add(ids[item])
    maps = []
    for k, before in enumerate(batch.column("hits").to_pylist()):
        own = np.packbits(hit[bounds[k] : bounds[k + 1]])
        maps.append(own | np.frombuffer(before, np.uint8) if before else own)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("row"),
            batch.column("text"),
            pa.array(np.diff(bounds), pa.int64()),
            pa.array([int(np.unpackbits(m).sum()) for m in maps], pa.int64()),
            pa.array([m.tobytes() for m in maps], pa.binary()),
            pa.array([sorted(x) for x in found], pa.list_(pa.string())),
        ],
        names=batch.schema.names,
    )


def benchmark_blocks(benchmark: DataFrame) -> Iterable[list]:
    """The benchmark's rows in blocks of bounded size, each small enough for the driver and a task."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / BENCHMARK_BLOCK_BYTES))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for k in range(count):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()


def contamination(docs: DataFrame, benchmark: DataFrame, carried: list[str]) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover.

    ``docs`` needs a column text, ``benchmark`` item_id and text. Returns one row
    per document: row (a struct of the ``carried`` columns), n_words, n_hit, items
    (sorted ids of the items found) and contaminated. Null and empty texts have no
    words and no hits; an item without an id still hits words but is not listed;
    repeated items and repeated documents each keep their own result."""
    scanned = row_and_text(docs, carried).select(
        "row",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast("binary").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in scanned.schema])
    for rows in benchmark_blocks(benchmark):
        ids = [r.item_id for r in rows]
        item_prints, tables = compile_patterns([r.text for r in rows])

        def scan(batches: Iterator[pa.RecordBatch], ids=ids, item_prints=item_prints, tables=tables) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                yield _search(batch, ids, item_prints, tables)

        scanned = scanned.mapInArrow(scan, schema)
    return scanned.select(
        "row",
        "n_words",
        "n_hit",
        F.array_sort("items").alias("items"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, without the contaminated ones."""
    return contamination(docs, benchmark, docs.columns).filter("NOT contaminated").select("row.*")
