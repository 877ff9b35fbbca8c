"""Score texts with a hierarchical Pitman-Yor model of words.

Every word is a customer in the restaurant of its context, the word before it, and
eats its word as a dish. All restaurants share one parent, whose customers are the
tables of the contexts and whose own parent is the uniform distribution over the
known words and one for all unknown ones. Gibbs sweeps take the customers of each
dish from their tables and seat them again; the probabilities of several seatings
are averaged.

The model is never in one place. Blocks of documents send their words to ranges of
context fingerprints, so each range holds whole restaurants. It seats them by its own
view of the parent and sends the tables of each dish to ranges of dishes. These seat
the parent and answer with what it knows of each dish, by which the contexts are
seated again and every document's log-probabilities are summed. The words are
shuffled once and read for both steps, and nothing passes the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.words import PLACES, SPACED, blocks, mixed, text_bytes, words

#: Discount and concentration of the contexts' restaurants and of their parent.
DISCOUNT, CONCENTRATION = 0.8, 10.0
PARENT_DISCOUNT, PARENT_CONCENTRATION = 0.6, 10.0
#: Sweeps before tables are counted, and seatings whose probabilities are averaged.
SWEEPS, SEATINGS = 3, 4
#: Text whose words meet in one range, and text that sends its words together.
RANGE_BYTES, SENT_BYTES = 20 << 20, 16 << 20
#: One in so many documents, by id, is held out.
FOLDS, HELD_OUT = 7, 2
_END = mixed(PLACES[:1])[0]
_HELD = 1 << 15

_IDS = "ids array<struct<doc_id bigint, held_out boolean, n_tokens bigint>>"
_SENT = f"range int, block string, contexts binary, sizes binary, dishes binary, places binary, docs binary, {_IDS}"


def _with_ends(prints: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens (each text's words and one end), the context of each, and each token's text."""
    texts = np.arange(bounds.size - 1)
    tokens = np.insert(prints, bounds[1:], _END)
    owner = np.insert(np.repeat(texts, np.diff(bounds)), bounds[1:], texts)
    return tokens, np.r_[_END, tokens[:-1]], owner  # a text begins after the end of another


def _cuts(prints: np.ndarray, ranges: int) -> list[int]:
    """Where each range of fingerprints starts among sorted ones, and the end of the last."""
    edges = np.array([-(-(k << 64) // ranges) for k in range(1, ranges)], np.uint64)
    return [0, *np.searchsorted(prints, edges).tolist(), prints.size]


def _send(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(blocks(batches, size=SENT_BYTES)):
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            tokens, contexts, owner = _with_ends(*words(*text_bytes(batch.column("text")), SPACED))
            sizes = np.bincount(owner, minlength=held.size)
            docs = (owner + _HELD * held[owner]).astype(np.uint16)
            order = np.argsort(contexts, kind="stable")
            tokens, contexts, docs = tokens[order], contexts[order], docs[order]
            at = _cuts(contexts, ranges)
            rows = []
            for k, (a, b) in enumerate(zip(at, at[1:])):
                if b > a:
                    known, counts = np.unique(contexts[a:b], return_counts=True)
                    dishes, places = np.unique(tokens[a:b], return_inverse=True)
                    places = places.astype(np.uint16 if dishes.size <= 1 << 16 else np.uint32)
                    rows.append([k, known.tobytes(), counts.astype(np.uint32).tobytes(), dishes.tobytes(), places.tobytes(), docs[a:b].tobytes(), None])
            ids = [{"doc_id": i, "held_out": bool(h), "n_tokens": n} for i, h, n in zip(batch.column("doc_id").to_pylist(), held, sizes.tolist())]
            rows.append([nth % ranges, None, None, None, None, None, ids])
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64())]))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5, kind])]
            columns.insert(1, pa.array([f"{TaskContext.get().partitionId()}-{nth}"] * len(rows), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["range", "block", "contexts", "sizes", "dishes", "places", "docs", "ids"])

    return run


def seated(rng: np.random.Generator, customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    """Tables that the customers of each dish take, one after another.

    A customer opens a table with weight ``fresh`` against the customers seated
    before, less the discount for each of their tables. Once many are seated the
    odds hardly move, so the next few hundredths of a dish's customers draw together."""
    tables = np.minimum(customers, 1).astype(np.float64)
    active = np.flatnonzero(customers > 1)
    done = 1
    while active.size:
        together = max(1, done // 32)
        many = np.minimum(customers[active] - done, together)
        odds = fresh[active] / (done - discount * tables[active] + fresh[active])
        tables[active] += rng.binomial(many, odds) if together > 1 else rng.random(active.size) < odds
        done += together
        active = active[customers[active] > done]
    return tables


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


class _Range:
    """The restaurants of a range of contexts: its dishes, and dish, context and text of each customer."""

    def __init__(self, table: pa.Table):
        table = table.filter(table.column("contexts").is_valid())
        self.blocks = table.column("block")
        self.docs = [np.frombuffer(d, np.uint16) for d in table.column("docs").to_pylist()]
        contexts, context = np.unique(_joined(table, "contexts", np.uint64), return_inverse=True)
        self.context = np.repeat(context.astype(np.int32), _joined(table, "sizes", np.uint32))
        self.dishes, own = np.unique(_joined(table, "dishes", np.uint64), return_inverse=True)
        own, start, dish = own.astype(np.int32), 0, [np.zeros(0, np.int32)]
        for known, places, docs in zip(table.column("dishes").to_pylist(), table.column("places").to_pylist(), self.docs):
            size = len(known) // 8
            dish.append(own[start : start + size][np.frombuffer(places, np.uint16 if len(places) == 2 * docs.size else np.uint32)])
            start += size
        self.dish, self.contexts = np.concatenate(dish), contexts.size
        taught = np.concatenate([np.zeros(0, np.uint16), *self.docs]) < _HELD
        self.pairs, self.counts = np.unique(self.keys()[taught], return_counts=True)
        self.of, self.where = self.pairs % max(1, self.dishes.size), self.pairs // max(1, self.dishes.size)

    def keys(self) -> np.ndarray:
        """A number for context and dish of each customer."""
        return self.context * np.int64(self.dishes.size) + self.dish

    def seat(self, rng: np.random.Generator, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Tables of each pair of context and dish after one more sweep, given the parent's chance of each dish."""
        fresh = (CONCENTRATION + DISCOUNT * np.bincount(self.where, tables, self.contexts))[self.where] * parent[self.of]
        return seated(rng, self.counts, fresh, DISCOUNT)


def _tables(ranges: int):
    def run(table: pa.Table) -> pa.Table:
        """Training tokens and tables of each dish in a range of contexts, for the ranges of dishes."""
        nth = table.column("range")[0].as_py()
        own, rng = _Range(table), np.random.default_rng(nth)
        tables, size = np.ones(own.pairs.size), own.dishes.size
        for _ in range(SWEEPS):  # contexts are dealt by hash, so a range's tables show the shares of all
            tables = own.seat(rng, tables, np.bincount(own.of, tables, size) / max(1, tables.sum()))
        counts, above = (np.bincount(own.of, n, size).astype(np.int64) for n in (own.counts, tables))
        at = _cuts(own.dishes, ranges)
        parts = [[a[i:j].tobytes() for i, j in zip(at, at[1:])] for a in (own.dishes, counts, above)]
        columns = [pa.array(range(ranges), pa.int32()), pa.array([nth] * ranges, pa.int32()), *[pa.array(p, pa.binary()) for p in parts]]
        return pa.table(columns, names=["range", "sender", "dishes", "counts", "tables"])

    return run


def _parent(table: pa.Table, ranges: int) -> pa.Table:
    """Seats the parent's customers of a range of dishes; tells each sender its dishes' tokens and weights in their order.

    The totals are the range's known dishes, training tokens, customers and tables."""
    rng = np.random.default_rng(table.column("range")[0].as_py())
    dishes, place = np.unique(_joined(table, "dishes", np.uint64), return_inverse=True)
    counts, above = (np.bincount(place, _joined(table, n, np.int64), dishes.size).astype(np.int64) for n in ("counts", "tables"))
    known, tables = np.count_nonzero(counts), (above > 0).astype(np.float64)
    weights, seats = np.zeros(dishes.size), 0.0
    for _ in range(SEATINGS):  # dishes are dealt by hash, so a range estimates the others from itself
        fresh = (PARENT_CONCENTRATION + PARENT_DISCOUNT * ranges * tables.sum()) / (ranges * known + 1)
        tables = seated(rng, above, np.full(dishes.size, fresh), PARENT_DISCOUNT)
        weights += (above - PARENT_DISCOUNT * tables) / SEATINGS
        seats += tables.sum() / SEATINGS
    totals = np.array([known, counts.sum(), above.sum(), seats], np.float64).tobytes()
    ends = np.cumsum([len(d) // 8 for d in table.column("dishes").to_pylist()])[:-1]
    answers = [[a.tobytes() for a in np.split(values[place], ends)] for values in (counts, weights.astype(np.float32))]
    columns = [table.column("sender"), table.column("range"), *[pa.array(a, pa.binary()) for a in answers], pa.array([totals] * table.num_rows, pa.binary())]
    return pa.table(columns, names=["range", "part", "counts", "weights", "totals"])


def _scores(table: pa.Table, parent: pa.Table) -> pa.Table:
    """For each block, its documents' known tokens and sums of log-probabilities over a range's contexts."""
    rng = np.random.default_rng(table.column("range")[0].as_py())
    parent = parent.sort_by("part")
    totals = _joined(parent, "totals", np.float64).reshape(-1, 4).sum(axis=0)
    ids = table.filter(table.column("ids").is_valid()).select(["block", "ids"])
    ids = ids.append_column("totals", pa.array([totals.tobytes()] * ids.num_rows, pa.binary()))
    own, sums = _Range(table), []
    if own.docs:
        known, tokens, customers, seats = totals
        in_training = _joined(parent, "counts", np.int64)
        fresh = (PARENT_CONCENTRATION + PARENT_DISCOUNT * seats) / (known + 1)
        chances = (_joined(parent, "weights", np.float32) + fresh) / (PARENT_CONCENTRATION + customers)
        everyone = CONCENTRATION + np.bincount(own.where, own.counts, own.contexts)
        tables = own.seat(rng, np.ones(own.pairs.size), chances)
        seen, new = np.zeros(own.pairs.size), np.zeros(own.contexts)
        for _ in range(SEATINGS):
            tables = own.seat(rng, tables, chances)
            seen += (own.counts - DISCOUNT * tables) / everyone[own.where] / SEATINGS
            new += (CONCENTRATION + DISCOUNT * np.bincount(own.where, tables, own.contexts)) / everyone / SEATINGS
        start, logs = 0, np.log10(in_training + 1)
        keys = own.keys()
        for docs in own.docs:
            part = slice(start, start + docs.size)
            start += docs.size
            dish, key, doc = own.dish[part], keys[part], docs & (_HELD - 1)
            chance = new[own.context[part]] * chances[dish]
            if own.pairs.size:
                at = np.minimum(np.searchsorted(own.pairs, key), own.pairs.size - 1)
                chance += np.where(own.pairs[at] == key, seen[at], 0)
            sums.append(np.stack([np.bincount(doc, v) for v in (in_training[dish] > 0, logs[dish], np.log10(chance))]).tobytes())
    return pa.concat_tables([pa.table({"block": own.blocks, "sums": pa.array(sums, pa.binary())}), ids], promote_options="default")


def _gather(table: pa.Table) -> pa.Table:
    """One row per document of a block, with its sums over all ranges."""
    ids = table.column("ids").combine_chunks().flatten()
    known, tokens = _joined(table.filter(table.column("totals").is_valid()), "totals", np.float64)[:2]
    sums = np.zeros((3, len(ids)))
    for data in table.column("sums").to_pylist():
        if data:
            part = np.frombuffer(data, np.float64).reshape(3, -1)
            sums[:, : part.shape[1]] += part
    columns = {n: ids.field(n) for n in ("doc_id", "held_out", "n_tokens")}
    base = sums[1] - ids.field("n_tokens").to_numpy() * math.log10(tokens + known + 1)
    trained = pa.array(np.full(len(ids), int(tokens)))
    return pa.table(columns | {"n_known": pa.array(sums[0].astype(np.int64)), "train_tokens": trained, "base_score": pa.array(base), "score": pa.array(sums[2])})


def score(docs: DataFrame) -> DataFrame:
    """How likely each text is, learning from the documents that are not held out.

    ``docs`` needs doc_id and text. Returns one row per document: doc_id, held_out,
    n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (with add-one counts), score (of the model, both log10) and
    perplexity. Null and empty texts are one end; rows without a doc_id teach."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held.alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / RANGE_BYTES))
    # both readers ask for the same partitioning, so Spark shuffles the words once
    sent = docs.mapInArrow(_send(ranges), _SENT).repartition("range")
    tables = sent.groupBy("range").applyInArrow(_tables(ranges), "range int, sender int, dishes binary, counts binary, tables binary")
    parent = tables.groupBy("range").applyInArrow(lambda t: _parent(t, ranges), "range int, part int, counts binary, weights binary, totals binary")
    scored = sent.groupBy("range").cogroup(parent.groupBy("range")).applyInArrow(_scores, f"block string, sums binary, {_IDS}, totals binary")
    rows = scored.groupBy("block").applyInArrow(
        _gather, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
    return rows.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
