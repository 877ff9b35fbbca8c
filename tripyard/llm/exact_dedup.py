"""Exact deduplication by recipes of content-defined chunks.

Texts count as equal when they are identical after every run of white space is
replaced by one space. Each normalised text is cut where a rolling hash of its
last bytes has a given form, so equal passages are cut alike wherever they
stand. A chunk is known by a short identifier; before any identifier is
trusted, the distinct chunks of the whole corpus are brought together once and
compared byte by byte, and the identifiers are lengthened until no two
different chunks share one. A document is then its recipe, the ordered list of
its chunks' identifiers, and only recipes are grouped and joined: no text moves
again, and a group of copies that holds a large part of all rows is counted
before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.groups import one_of_each_group
from tripyard.llm.words import SPACED, blocks, row_and_text, text_bytes
from tripyard.session import new_lake

#: Bytes that the rolling hash sees; no cut falls nearer to a text's start.
_SEEN = 32
#: One place in so many is a cut, and no chunk is longer than MAX_CHUNK.
_MEAN_CHUNK = 1 << 12
MAX_CHUNK = 1 << 16
IDENTIFIER_BYTES = 8
_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, 256, dtype=np.uint32)


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of white space replaced by one space."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    space = SPACED[data] == 0
    repeat = np.r_[False, space[:-1]] & space if data.size else space
    starts = offsets[:-1][offsets[:-1] < data.size]
    repeat[starts] = False
    bounds = offsets - np.r_[0, np.cumsum(repeat)][offsets]
    return np.where(space, np.uint8(0x20), data)[~repeat], bounds


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks end, over all texts, each text's end included."""
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    found = np.flatnonzero((rolling >> np.uint32(8)) % np.uint32(_MEAN_CHUNK) == 0) + 1
    start = bounds[np.searchsorted(bounds, found, "left") - 1]
    ends = np.unique(np.r_[found[found - start >= _SEEN], bounds[1:]])
    lengths = np.diff(np.r_[bounds[0], ends])
    if lengths.size and lengths.max() > MAX_CHUNK:
        extra = [np.arange(e - n + MAX_CHUNK, e, MAX_CHUNK) for e, n in zip(ends, lengths) if n > MAX_CHUNK]
        ends = np.union1d(ends, np.concatenate(extra))
    return ends


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """(row, chunk) of a batch's normalised texts in order; an empty text has none."""
    data, bounds = normalised(*text_bytes(batch.column("text")))
    whole, start = data.tobytes(), 0
    ends = cuts(data, bounds)
    rows = np.searchsorted(bounds, ends, "left") - 1
    for row, end in zip(rows.tolist(), ends.tolist()):
        if end > start:
            yield row, whole[start:end]
        start = end


def identifier(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def distinct_chunks(docs: DataFrame, size: int) -> DataFrame:
    """(identifier, chunk) of every different chunk in the corpus."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = list({chunk for _, chunk in _chunks(batch)})
            yield pa.RecordBatch.from_pydict(
                {
                    "identifier": pa.array([identifier(c, size) for c in found], pa.binary()),
                    "chunk": pa.array(found, pa.binary()),
                }
            )

    return docs.select("text").mapInArrow(cut, "identifier binary, chunk binary").distinct()


def verified_size(docs: DataFrame, size: int = IDENTIFIER_BYTES) -> int:
    """The identifier length at which no two different chunks of the corpus share one."""
    while size < 64:
        shared = distinct_chunks(docs, size).groupBy("identifier").count().filter("count > 1")
        if shared.isEmpty():
            return size
        size = min(2 * size, 64)
    return size


def recipes(docs: DataFrame, size: int, carried: list[str]) -> DataFrame:
    """One row per document: row (the carried columns), recipe and text_sha256 of the normalised text."""
    docs = row_and_text(docs, carried)
    schema = docs.select("row", F.lit(b"").alias("recipe"), F.lit("").alias("text_sha256")).schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            parts: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            digests = [hashlib.sha256() for _ in range(batch.num_rows)]
            for row, chunk in _chunks(batch):
                parts[row].append(identifier(chunk, size))
                digests[row].update(chunk)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array([b"".join(p) for p in parts], pa.binary()),
                    pa.array([d.hexdigest() for d in digests], pa.string()),
                ],
                names=["row", "recipe", "text_sha256"],
            )

    return docs.mapInArrow(write, schema)


def copies(docs: DataFrame) -> DataFrame:
    """Which document stays for each, how many are equal to it, and whether it is the one.

    ``docs`` needs doc_id and text. Returns one row per document: doc_id, keep_id
    (the smallest doc_id of its equals), group_size, kept and text_sha256. A null
    text counts as empty, and all empty texts are equal. Rows that repeat a doc_id
    with equal texts are one group and all of them are kept; a null doc_id only
    stays when none of its equals has one."""
    spark = docs.sparkSession
    written = new_lake(spark, "recipes")
    size = verified_size(docs)
    recipes(docs, size, ["doc_id"]).select("row.doc_id", "recipe", "text_sha256").write.parquet(written)
    rows = spark.read.parquet(written)
    groups = rows.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, with one of those whose texts are equal: the one with the smallest doc_id.

    Rows are told apart even where their ids are null or repeated."""
    return one_of_each_group(docs, lambda rows: copies(rows).select("doc_id", "keep_id"))
