"""Join documents whose sets of five-word shingles are alike (Jaccard).

The join is exact and never lists the pairs of a group of copies:

1. Blocks of documents send their shingles' fingerprints, packed and sorted, to
   ranges of fingerprint values. Each range counts in how many sets a shingle
   occurs and answers with those that occur in several. A document can only
   have a partner if enough of its shingles came back, so most are done here.
2. The rest fall into families: documents that share one of their rarest
   shingles, which partners always do.
3. Within a family, documents with the same least shingle form groups, and a
   token-group matrix keeps each group's union of shingles. A document's overlap
   with that union bounds its overlap with any member, so it opens only groups
   that can hold a partner, and in these only members not yet in its component.
4. A family too large for one task is split into parts. A few documents of the
   first part visit every other part, which joins what most copies belong to;
   then all documents outside a family's largest component visit every part.
   Each pair that could still link two components meets that way.

Fingerprints have 48 bits. Two different shingles of one document share one
with a chance of about 1e-9 for a text of 700 words.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import components
from tripyard.llm.groups import one_of_each_group
from tripyard.llm.words import SPACED, blocks, ngrams, text_bytes, words
from tripyard.session import new_lake

SHINGLE = 5
#: Documents link at this many hundredths of shared shingles.
PERCENT = 75
#: Text whose shingles meet in one range.
RANGE_BYTES = 16 << 20
#: Fingerprints of one part of a family, in bytes.
PART_BYTES = 16 << 20
#: Documents of a large family's first part that visit the other parts first.
VISITORS = 64

_DOC_BITS = np.uint64(16)
_DOC_MASK = np.uint64((1 << 16) - 1)


def _pack(values: np.ndarray) -> bytes:
    """Ascending values as differences, by byte place, so that compression removes the high bytes."""
    steps = np.diff(values, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def needed(size):
    """Shingles that a set of this size shares with any partner, at least."""
    return -(-PERCENT * size // 100)


def shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text, ascending, and where each text's begin."""
    prints, bounds = words(*text_bytes(batch.column("text")), SPACED)
    grams, bounds = ngrams(prints, bounds, SHINGLE)
    owner = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(bounds))
    both = np.unique((owner << np.uint64(48)) | (grams >> np.uint64(16)))
    return both & np.uint64((1 << 48) - 1), np.searchsorted(both, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(48))


_SENT = "range int, block string, entries binary, counts binary, docs array<struct<doc_id bigint, n_shingles bigint, set_key binary>>"


def _send(ranges: int):
    edges = np.array([-(-(k << 48) // ranges) for k in range(ranges + 1)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(blocks(batches)):
            name = f"{TaskContext.get().partitionId()}-{nth}"
            tokens, bounds = shingle_sets(batch)
            whole, sizes = tokens.tobytes(), np.diff(bounds)
            keys = [hashlib.blake2b(whole[8 * a : 8 * b], digest_size=16).digest() if b > a else None for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            first = np.zeros(len(keys), bool)
            first[list({k: n for n, k in reversed(list(enumerate(keys)))}.values())] = True
            chosen = np.repeat(first, sizes)
            owner = np.repeat(np.arange(sizes.size, dtype=np.uint64), sizes)
            entries = np.sort((tokens[chosen] << _DOC_BITS) | owner[chosen])
            at = np.searchsorted(entries >> _DOC_BITS, edges)
            own = [k for k in range(ranges) if at[k + 1] > at[k]]
            docs = pa.StructArray.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())],
                names=["doc_id", "n_shingles", "set_key"],
            )
            lists = pa.ListArray.from_arrays(pa.array([0] * (len(own) + 1) + [len(docs)], pa.int32()), docs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*own, hash((TaskContext.get().partitionId(), nth)) % ranges], pa.int32()),
                    pa.array([name] * (len(own) + 1), pa.string()),
                    pa.array([*(_pack(entries[at[k] : at[k + 1]]) for k in own), None], pa.binary()),
                    pa.nulls(len(own) + 1, pa.binary()),
                    lists,
                ],
                names=["range", "block", "entries", "counts", "docs"],
            )

    return run


def _count(table: pa.Table) -> pa.Table:
    """Answer each block with those of its shingles in this range that several sets have, and in how many."""
    sent = [None if e is None else _unpack(e) for e in table.column("entries").to_pylist()]
    tokens = np.sort(np.concatenate([np.zeros(0, np.uint64), *(e >> _DOC_BITS for e in sent if e is not None)]))
    shared, counts = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
    entries, answers = [], []
    for own in sent:
        if own is None or not shared.size:
            entries.append(None), answers.append(None)
            continue
        at = np.minimum(np.searchsorted(shared, own >> _DOC_BITS), shared.size - 1)
        found = shared[at] == own >> _DOC_BITS
        entries.append(own[found].tobytes())
        answers.append((counts[at[found]] + 1).astype(np.uint32).tobytes())
    for name, values in (("entries", entries), ("counts", answers)):
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.binary()))
    return table


def _gather(table: pa.Table) -> pa.Table:
    """The documents of a block, with the shared shingles of those that may have a partner."""
    docs = table.column("docs").combine_chunks().flatten()
    known = [k for k in table.column("entries").to_pylist()]
    entries = np.frombuffer(b"".join(k for k in known if k), np.uint64)
    counts = np.frombuffer(b"".join(k for k in table.column("counts").to_pylist() if k), np.uint32)
    owner = (entries & _DOC_MASK).astype(np.int64)
    tokens = (entries >> _DOC_BITS).astype(np.int64)
    order = np.lexsort((tokens, counts, owner))
    tokens, bounds = tokens[order], np.searchsorted(owner[order], np.arange(len(docs) + 1))
    sizes = docs.field("n_shingles").to_numpy()
    kept, rare = [], []
    for k, size in enumerate(sizes.tolist()):
        own = tokens[bounds[k] : bounds[k + 1]]
        if size and own.size >= needed(size):
            kept.append(own.tobytes())
            # the size - needed + 1 rarest shingles, of which those in no other set did not come back
            rare.append(own[: own.size - needed(size) + 1])
        else:
            kept.append(None), rare.append(None)
    return pa.table(
        {name: docs.field(name) for name in ("doc_id", "n_shingles", "set_key")}
        | {"tokens": pa.array(kept, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64()))}
    )


class TokenGroupMatrix:
    """Sets in groups by their least token, with the union of each group's tokens."""

    def __init__(self, sizes: np.ndarray, tokens: list[np.ndarray]):
        self.sizes = sizes
        lengths = np.array([t.size for t in tokens])
        self.bounds = np.r_[0, np.cumsum(lengths)]
        self.known, self.tokens = np.unique(np.concatenate(tokens), return_inverse=True)
        least = np.minimum.reduceat(self.tokens, self.bounds[:-1])
        _, self.group = np.unique(least, return_inverse=True)
        self.groups = int(self.group.max()) + 1
        pairs = np.unique(self.tokens * self.groups + np.repeat(self.group, lengths))
        self.union = pairs % self.groups
        self.union_bounds = np.searchsorted(pairs, np.arange(self.known.size + 1) * self.groups)
        self.flags = np.zeros(self.known.size, np.int64)

    def partners(self, size: int, tokens: np.ndarray, open_to: np.ndarray) -> np.ndarray:
        """Members among ``open_to`` (a mask) that are alike to a set of known tokens."""
        first, many = self.union_bounds[tokens], np.diff(self.union_bounds)[tokens]
        columns = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        overlap = np.bincount(self.union[columns], minlength=self.groups)
        members = np.flatnonzero(open_to & (overlap >= needed(size))[self.group])
        if not members.size:
            return members
        lengths = np.diff(self.bounds)[members]
        ends = np.cumsum(lengths)
        places = np.repeat(self.bounds[members] - ends + lengths, lengths) + np.arange(ends[-1])
        self.flags[tokens] = 1
        common = np.add.reduceat(self.flags[self.tokens[places]], ends - lengths)
        self.flags[tokens] = 0
        return members[100 * common >= PERCENT * (size + self.sizes[members] - common)]


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(t, np.int64) for t in column.to_pylist()]


def _solve(table: pa.Table) -> pa.Table:
    """The components of one part of a family, named by their least set."""
    table = table.sort_by("set_key")
    matrix = TokenGroupMatrix(table.column("n_shingles").to_numpy(), _arrays(table.column("tokens")))
    label, later = np.arange(table.num_rows), np.ones(table.num_rows, bool)
    for k in range(table.num_rows):
        later[k] = False
        own = matrix.tokens[matrix.bounds[k] : matrix.bounds[k + 1]]
        found = np.unique(label[matrix.partners(int(matrix.sizes[k]), own, later & (label != label[k]))])
        if found.size:
            merged = np.r_[found, label[k]]
            label[np.isin(label, merged)] = merged.min()
    return table.select(["family", "part", "parts", "set_key", "n_shingles", "tokens"]).append_column("label", table.column("set_key").take(pa.array(label)))


def _visit(visitors: pa.Table, members: pa.Table) -> pa.Table:
    """Links between the components of visiting sets and of a part's members."""
    links = set()
    if visitors.num_rows and members.num_rows:
        matrix = TokenGroupMatrix(members.column("n_shingles").to_numpy(), _arrays(members.column("tokens")))
        names, label = np.unique(np.array(members.column("label").to_pylist(), object), return_inverse=True)
        for size, tokens, own in zip(visitors.column("n_shingles").to_pylist(), _arrays(visitors.column("tokens")), visitors.column("label").to_pylist()):
            at = np.minimum(np.searchsorted(matrix.known, tokens), matrix.known.size - 1)
            found = matrix.partners(size, at[matrix.known[at] == tokens], names[label] != own)
            links |= {(own, names[k]) for k in np.unique(label[found])}
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _visits(visitors: DataFrame, members: DataFrame) -> DataFrame:
    """Let sets visit all parts of their family; many visitors of one part come in several turns."""
    turns = visitors.groupBy("family").agg(F.ceil(F.sum(F.length("tokens")) / PART_BYTES).cast("int").alias("turns"))
    to = (
        visitors.join(turns, "family")
        .withColumn("turn", F.pmod(F.xxhash64("set_key"), F.col("turns")).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    at = members.join(turns, "family").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    to, at = to.toDF(*to.columns), at.toDF(*at.columns)  # both sides may come from the same rows
    keys = ["family", "part", "turn"]
    return to.groupBy(*keys).cogroup(at.groupBy(*keys)).applyInArrow(_visit, "a binary, b binary")


def _relabelled(members: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).withColumnRenamed("node", "label")
    return members.join(found, "label", "left").withColumn("label", F.coalesce("component", "label")).drop("component")


def _set_components(sets: DataFrame) -> DataFrame:
    """(set_key, label) of distinct sets that may have partners; label is the component's least set."""
    spark = sets.sparkSession
    tokens = sets.select("set_key", F.explode("rare").alias("token"))
    least = tokens.groupBy("token").agg(F.min("set_key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    families = components(tokens.join(least, "token").select("set_key", "first"))
    members = sets.join(families.toDF("set_key", "family"), "set_key").drop("rare")
    parts = members.groupBy("family").agg(F.ceil(F.sum(F.length("tokens")) / PART_BYTES).cast("int").alias("parts"))
    members = members.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
    schema = "family binary, part int, parts int, set_key binary, n_shingles bigint, tokens binary, label binary"
    written = new_lake(spark, "families")
    members.groupBy("family", "part").applyInArrow(_solve, schema).write.parquet(written)
    members = spark.read.parquet(written)
    split = members.filter("parts > 1")
    if split.isEmpty():
        return members.select("set_key", "label")
    order = Window.partitionBy("family").orderBy("set_key")
    first = split.filter("part = 0").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= VISITORS).drop("nth")
    split = _relabelled(split, _visits(first, split))
    sizes = split.groupBy("family", "label").count()
    largest = sizes.groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    rest = split.join(largest, "family").filter("label != largest").drop("largest")
    split = _relabelled(split, _visits(rest, split))
    return members.filter("parts = 1").select("set_key", "label").unionByName(split.select("set_key", "label"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """The component of alike documents that each document belongs to.

    ``docs`` needs doc_id and text. Returns one row per document: doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to, itself
    included. A text of fewer than five words is one shingle; null, empty and
    blank texts have none and link with nothing. Repeated rows each stay; a null
    doc_id never names a component that has another."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / RANGE_BYTES))
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_send(ranges), _SENT)
    written = new_lake(spark, "shingles")
    sent.groupBy("range").applyInArrow(_count, _SENT).groupBy("block").applyInArrow(
        _gather, "doc_id bigint, n_shingles bigint, set_key binary, tokens binary, rare array<bigint>"
    ).write.parquet(written)
    rows = spark.read.parquet(written)
    sets = rows.filter("tokens IS NOT NULL").select("set_key", "n_shingles", "tokens", "rare").dropDuplicates(["set_key"])
    labels = _set_components(sets)
    named = rows.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    named = named.join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    found = named.join(least, "label").select("set_key", "component_id")
    return rows.join(found, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, with only the smallest doc_id of each component.

    Rows are told apart even where their ids are null or repeated."""
    return one_of_each_group(docs, lambda rows: similar_documents(rows).select("doc_id", "component_id"))
