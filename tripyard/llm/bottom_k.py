"""Fingerprint texts by the smallest hashes of their word shingles.

A text's sketch holds the ``SIZE`` smallest hashes of its five-word shingles, each
once. Since every text keeps the smallest, the smallest of two sketches together
are the sketch of both texts together: sketches of parts merge into that of the
whole. From two sketches follow how much the texts share (resemblance), how much of
one lies in the other (containment) and how many different shingles they have.
Texts with no more than ``SIZE`` shingles are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.words import SPACED, blocks, ngrams, row_and_text, text_bytes, words

SIZE = 128
WORDS = 5
#: Hashes lie from 0 to here.
_RANGE = 1 << 63


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sketch of each text, hashes rising; empty for texts without words.

    A text with fewer than five words has its whole sequence as one shingle."""
    hashes, bounds = ngrams(*words(*text_bytes(texts), SPACED), WORDS)
    hashes = (hashes >> np.uint64(1)).astype(np.int64)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = hashes[start:end]
        if own.size > 4 * SIZE:  # most large hashes can't be among the smallest, however often they repeat
            least = np.unique(own[own <= _RANGE // own.size * 4 * SIZE])
            if least.size >= SIZE:
                out.append(least[:SIZE])
                continue
        out.append(np.unique(own)[:SIZE])
    return out


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of two texts' shingles that both have; 1 for two texts without any."""
    together = np.union1d(a, b)[:SIZE]
    return float(np.isin(together, a).__and__(np.isin(together, b)).mean()) if together.size else 1.0


def estimates(a: Column, b: Column) -> Column:
    """resemblance, containment of the first text in the second, and the number of different shingles in both together."""
    together = F.slice(F.array_sort(F.array_union(a, b)), 1, SIZE)
    size = F.size(together)
    shared = F.size(F.array_intersect(F.array_intersect(together, a), b))
    alike = F.when(size == 0, 1.0).otherwise(F.try_divide(shared, size))
    union = _count(together)
    return F.struct(
        alike.alias("resemblance"),
        F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), F.try_divide(alike * union, _count(a)))).alias("containment"),
        union.alias("shingles"),
    )


def _count(sketch: Column) -> Column:
    """How many different shingles a sketch stands for: counted while it isn't full, then judged by how dense they lie."""
    return F.when(F.size(sketch) < SIZE, F.size(sketch).cast("double")).otherwise((SIZE - 1) / (F.try_element_at(sketch, F.lit(SIZE)) / float(_RANGE)))


def fingerprint(docs: DataFrame, carried: list[str]) -> DataFrame:
    """row (the carried columns) and sketch of every document; null texts count as empty."""
    docs = row_and_text(docs, carried)
    schema = docs.select("row", F.lit(None).cast("array<long>").alias("sketch")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("row"), _lists(sketches(batch.column("text")))], ["row", "sketch"])

    return docs.mapInArrow(run, schema)


def merged(found: DataFrame, by: list[str]) -> DataFrame:
    """One sketch for all texts of each group, from the sketches of its parts.

    ``found`` has the ``by`` columns and ``sketch``. Each task passes on no more than
    one sketch of a group, however many texts the group has."""
    hashes = found.select(*by, F.explode_outer("sketch").alias("hash")).distinct()
    least = hashes.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy(F.asc_nulls_last("hash")))).where(F.col("place") <= SIZE)
    return least.groupBy(*by).agg(F.array_sort(F.collect_list("hash")).alias("sketch"))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.r_[0, np.cumsum([a.size for a in arrays])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _in_ranges(docs: DataFrame) -> DataFrame:
    """The documents in ranges of falling doc_id, each range followed by the first document of the next.

    Columns doc_id, text, range and guest; a guest belongs to another range. After the
    last range comes the first document of all."""
    ranges = max(1, docs.rdd.getNumPartitions())
    heads = docs.select("doc_id").repartitionByRange(ranges, F.desc("doc_id")).groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("head"))
    rising = np.sort(heads.toPandas()["head"].to_numpy(np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(rising, ids)
        first = rising[own] == ids
        return pd.Series([[o, (o + 1) % rising.size] if f else [o] for o, f in zip(own.tolist(), first)])

    docs = docs.select("*", F.posexplode(places("doc_id")).alias("guest", "range"))
    return docs.repartition(ranges, "range").sortWithinPartitions("range", "guest", F.desc("doc_id"))


def against_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and see what becomes of it when its second half is replaced.

    The edited text ends with the beginning of the next document by falling doc_id
    (after the last comes the first) in place of its own last half, in code points. One
    row per document: doc_id, n_chars, edited_sha256, sketch, edited_sketch, near_edited and
    near_next (resemblance to the edited text and to the next document).

    Null texts count as empty, a null doc_id as the smallest. Documents that share a
    doc_id follow each other in any order."""
    smallest = F.lit(-(1 << 63)).cast("long")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the latest document waits for the one after it
        for batch in blocks(batches):
            now = list(zip(batch.column("doc_id").to_pylist(), batch.column("guest").to_pylist(), batch.column("text").to_pylist(), sketches(batch.column("text"))))
            rows = ([last] if last else []) + now
            last = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
            if not pairs:
                continue
            edited = [a[2][: len(a[2]) - len(a[2]) // 2] + b[2][: len(a[2]) // 2] for a, b in pairs]
            of_edited = sketches(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[0] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
                    _lists([a[3] for a, _ in pairs]),
                    _lists(of_edited),
                    pa.array([resemblance(a[3], e) for (a, _), e in zip(pairs, of_edited)], pa.float64()),
                    pa.array([resemblance(a[3], b[3]) for a, b in pairs], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "sketch", "edited_sketch", "near_edited", "near_next"],
            )

    found = _in_ranges(docs).select("doc_id", "guest", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, sketch array<long>, edited_sketch array<long>, near_edited double, near_next double"
    )
    return found.withColumn("doc_id", F.when(F.col("doc_id") != smallest, F.col("doc_id")))
