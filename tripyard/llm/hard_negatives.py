"""Mine hard negatives: rows of another label that are nearly as close as a positive.

All rows hang in a multiway hyperplane tree. Each node has a few split points, and
a row goes to the side of the nearest one. The node keeps, for each split point and
each side, how near and how far the rows of that side are from the point. A search
asks for rows whose score lies in a window; around the anchor these fill an
annulus. By the triangle inequality the annulus allows only certain distances from
a split point, and sides whose range holds none of them are left out. The rows of
every leaf that stays are compared exactly, so no result is missed.

The tree is drawn from a bounded sample. Every row is then put into it and counts in
the ranges. Leaves are cut into cells of bounded size, so many equal vectors fill
many cells, and each cell is packed into one row of a table. A search sends anchors,
not rows: a task holds one cell and a bounded block of anchors. Before the full
search each anchor looks through its own cell, which narrows the window from below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.vectors import matrix, of_one_length
from tripyard.session import new_lake

#: Rows that the split points are drawn from, about.
SAMPLE = 4096
#: Sides of a node.
WAYS = 8
#: Rows of a cell, about, and anchors compared with it in one task.
CELL_ROWS = 8192
BLOCK = 16384
_AT_ONCE = 256
#: Allowance for rounding, as a share of the lengths at hand.
_SLACK = 1e-7
_MAX = 2**62
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Tree:
    """Nodes as (split points with the origin last, what lies below each side): another node, or -1 - leaf."""

    nodes: list[tuple[np.ndarray, list[int]]]
    leaves: int
    near: np.ndarray | None = None  #: node x point x side: the least distance of a row on that side
    far: np.ndarray | None = None  #: and the largest

    @staticmethod
    def grow(sample: np.ndarray, leaves: int) -> Tree:
        """A tree of about so many leaves over sampled vectors, larger shares of the sample cut further."""
        tree = Tree([], 0)

        def below(x: np.ndarray, wanted: float) -> int:
            ways, points = min(WAYS, round(wanted)), x[:1]
            while 0 < len(points) < ways:  # the next point is the one farthest from those before
                away = _distances(x, points).min(1)
                if away.max() == 0:
                    break
                points = np.vstack([points, x[away.argmax()]])
            if len(points) < 2:
                tree.leaves += 1
                return -tree.leaves
            at = len(tree.nodes)
            tree.nodes.append((np.vstack([points, np.zeros(x.shape[1])]), []))
            side = _distances(x, points).argmin(1)
            tree.nodes[at][1].extend([below(x[side == s], wanted * (side == s).mean()) for s in range(len(points))])
            return at

        below(sample, leaves)
        return tree

    def descend(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Of each node that rows reach: its number, the rows, their distances to its points and the side they take."""
        waiting = [(0, np.arange(len(x)))] if self.nodes else []
        while waiting:
            node, rows = waiting.pop()
            points, below = self.nodes[node]
            distances = _distances(x[rows], points)
            side = distances[:, :-1].argmin(1)
            yield node, rows, distances, side
            waiting += [(b, rows[side == s]) for s, b in enumerate(below) if b >= 0 and (side == s).any()]

    def leaf(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), np.int64)
        for node, rows, _, side in self.descend(x):
            out[rows] = -1 - np.array(self.nodes[node][1])[side]
        return out

    def reached(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold rows whose product with x lies between low and high, each with the rows of x it concerns."""
        if not self.nodes:
            yield 0, np.arange(len(x))
        waiting = [(0, np.arange(len(x)))] if self.nodes else []
        while waiting:
            node, rows = waiting.pop()
            points, below = self.nodes[node]
            near, far = self.near[node, : len(points), : len(below)], self.far[node, : len(points), : len(below)]
            distances = _distances(x[rows], points)
            # |x - y|^2 = |x|^2 + |y|^2 - 2xy, and the distance to the origin bounds |y| on each side
            own = distances[:, -1:] ** 2
            outer = own + far[-1] ** 2 - 2 * low[rows, None]
            reach = np.sqrt(np.maximum(outer, 0))[:, None]
            hole = np.sqrt(np.maximum(own + near[-1] ** 2 - 2 * high[rows, None], 0))[:, None]
            slack = _SLACK * (distances[:, -1:, None] + np.where(np.isfinite(far[-1]), far[-1], 0) + 1)
            distances = distances[:, :, None]
            opened = (near <= distances + reach + slack) & (far >= np.maximum(distances - reach, hole - distances) - slack)
            opened = opened.all(1)
            for s, b in enumerate(below):
                found = rows[opened[:, s]]
                if found.size and b < 0:
                    yield -1 - b, found
                elif found.size:
                    waiting.append((b, found))


def _measure(rows: DataFrame, tree: Tree) -> np.ndarray:
    """Set the tree's ranges from all rows; return how many rows each leaf has."""
    shape = (len(tree.nodes), WAYS + 1, WAYS)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far, counts = np.full(shape, np.inf), np.full(shape, -np.inf), np.zeros(tree.leaves, np.int64)
        for batch in batches:
            x = matrix(batch.column("vector")).astype(float)
            for node, _, distances, side in tree.descend(x):
                for s in np.unique(side):
                    here = distances[side == s]
                    part = near[node, : here.shape[1], s], far[node, : here.shape[1], s]
                    np.minimum(part[0], here.min(0), out=part[0])
                    np.maximum(part[1], here.max(0), out=part[1])
            counts += np.bincount(tree.leaf(x), minlength=tree.leaves)
        met = np.flatnonzero(np.isfinite(near.ravel()))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.r_[met, -1 - held]),
                pa.array(np.r_[near.ravel()[met], np.zeros(held.size)]),
                pa.array(np.r_[far.ravel()[met], np.zeros(held.size)]),
                pa.array(np.r_[np.zeros(met.size, np.int64), counts[held]]),
            ],
            ["place", "near", "far", "n"],
        )

    found = rows.select("vector").mapInArrow(ranges, "place long, near double, far double, n long")
    found = found.groupBy("place").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.sum("n").alias("n")).toPandas()
    place = found["place"].to_numpy(np.int64)
    near, far, counts = np.full(shape, np.inf), np.full(shape, -np.inf), np.zeros(tree.leaves, np.int64)
    near.reshape(-1)[place[place >= 0]] = found["near"][place >= 0]
    far.reshape(-1)[place[place >= 0]] = found["far"][place >= 0]
    counts[-1 - place[place < 0]] = found["n"][place < 0]
    tree.near, tree.far = near, far
    return counts


def _placed(rows: DataFrame, tree: Tree, cells: np.ndarray) -> DataFrame:
    """The rows with their cells. Those of a leaf are numbered from cells[leaf] up to cells[leaf + 1]."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf(matrix(batch.column("vector")).astype(float))
                cell = cells[leaf] + batch.column("spread").to_numpy() % (cells[leaf + 1] - cells[leaf])
                yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns[1:]], ["cell", "id", "label", "vector"])

    rows = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 40)).alias("spread"), "id", "label", "vector")
    return rows.mapInArrow(place, "cell long, id long, label int, vector array<int>")


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = new_lake(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _pack(placed: DataFrame) -> DataFrame:
    """One row per cell: its rows' ids, labels and vectors, written to the shared folder."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        values = _column(table, "id"), _column(table, "label"), _column(table, "vector").flatten()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
        return pa.table([pa.array([key[0].as_py()]), *lists], ["cell", "ids", "labels", "vectors"])

    return _written(placed.groupBy("cell").applyInArrow(pack, "cell long, ids array<long>, labels array<int>, vectors array<int>"), "cells")


def _best(ids: np.ndarray, scores: np.ndarray, rows: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first ``keep`` of each row, higher scores and then smaller ids first."""
    order = np.lexsort((ids, -scores, rows))
    sorted_rows = rows[order]
    return order[np.arange(order.size) - np.searchsorted(sorted_rows, sorted_rows) < keep]


def _compare(key: tuple, cell: pa.Table, anchors: pa.Table, keep: int, same: bool) -> pa.Table:
    """The first ``keep`` rows of a cell in each of the anchors' windows, of the anchor's label or of the others."""
    found = [[np.zeros(0, np.int64)] * 4]
    if cell.num_rows and anchors.num_rows:
        ids, labels, vectors = (_column(cell, c).flatten().to_numpy() for c in ("ids", "labels", "vectors"))
        vectors = vectors.reshape(ids.size, -1)
        largest = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
        for start in range(0, anchors.num_rows, _AT_ONCE):
            part = anchors.slice(start, _AT_ONCE)
            own, x = _column(part, "id").to_numpy(), matrix(_column(part, "vector"))
            exact = float if max(largest, float(np.abs(x).max()) ** 2 * x.shape[1]) < 2**53 else np.int64
            scores = x.astype(exact) @ vectors.T.astype(exact)
            low, high = (matrix(_column(part, c)) for c in ("low", "high"))
            fits = (labels == _column(part, "label").to_numpy()[:, None]) == same
            row, column = np.nonzero(fits & (scores >= low.min(1)[:, None]) & (scores <= high.max(1)[:, None]) & (ids != own[:, None]))
            score = scores[row, column].astype(np.int64)
            for window in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[row, window]) & (score <= high[row, window]))
                inside = inside[_best(ids[column[inside]], score[inside], row[inside], keep)]
                found.append([own[row[inside]], np.full(inside.size, window), ids[column[inside]], score[inside]])
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "window", "found", "score"])


def _search(cells: DataFrame, anchors: DataFrame, blocks: int, keep: int, same: bool) -> DataFrame:
    """id, window, found, score and rank of the first rows in each window of every anchor, over the anchors' cells."""
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    packed = cells.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = packed.groupBy("cell", "block").cogroup(anchors.groupBy("cell", "block")).applyInArrow(
        lambda key, cell, part: _compare(key, cell, part, keep, same), "id long, window long, found long, score long"
    )
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _open(anchors: DataFrame, tree: Tree, cells: np.ndarray, own: bool) -> DataFrame:
    """A row for each cell that an anchor has to look through: only the one it lies in, or all that its windows reach."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(start, _AT_ONCE)
                low, high = (matrix(part.column(c)) for c in ("low", "high"))
                x = matrix(part.column("vector")).astype(float)
                for leaf, rows in tree.reached(x, low.min(1).astype(float), high.max(1).astype(float)):
                    for cell in range(cells[leaf], cells[leaf + 1]):
                        some = part.take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.size, cell)), *some.columns[1:]], batch.schema.names)

    anchors = anchors.select("cell", "id", "label", "vector", "low", "high")
    return anchors if own else anchors.mapInArrow(send, anchors.schema)


def _narrowed(anchors: DataFrame, found: DataFrame, keep: int) -> DataFrame:
    """The anchors with each window's low end raised to the last of ``keep`` rows already found in it."""
    floors = found.where(F.col("rank") == keep).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floors"))
    low = F.transform("low", lambda l, w: F.greatest(l, F.try_element_at("floors", w.cast("long"))))
    return anchors.join(floors, "id", "left").withColumn("low", low).drop("floors")


def mine(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, key: str = "id",
    label: str = "label", vector: str = "vector",
) -> DataFrame:
    """Hard negatives of every anchor and positive, exactly.

    ``rows`` has an integer id, a label and a vector of whole numbers. A score is a
    product with the anchor. An anchor's positives are the rows of its label with the
    highest scores; a positive's negatives are those of other labels that score from
    ``least`` to ``most`` percent of what the positive does. Ties go to the smaller id.

    One row per negative: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Rows with a null id, label or vector, or with a vector of another
    length than most, take no part. Rows that share an anchor's id are never its
    positives or negatives; of several anchors with one id the first by label and
    vector counts. Other rows that repeat an id each take a place."""
    rows = rows.select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("int").alias("label"),
        F.col(f"`{vector}`").cast("array<int>").alias("vector"), anchor.alias("anchor"),
    )
    rows, n, length = of_one_length(rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"), "vector")
    if not n:
        return rows.sparkSession.createDataFrame([], _MINED)
    # every so manieth row by hash: a sample whose size is bounded, and the same in every run
    sample = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(n // SAMPLE + 1)) == 0).select("vector").toPandas()["vector"]
    tree = Tree.grow(np.array(sample.tolist(), float).reshape(len(sample), length), min(n // CELL_ROWS + 1, SAMPLE // WAYS))
    cells = np.r_[0, np.cumsum(_measure(rows, tree) // CELL_ROWS + 1)]
    packed = _pack(_placed(rows, tree, cells))
    anchors = _placed(rows.where("anchor"), tree, cells).groupBy("id").agg(F.min(F.struct("label", "vector", "cell")).alias("a")).select("id", "a.*")
    anchors = _written(anchors, "anchors")
    blocks = anchors.count() // BLOCK + 1

    def first(windows: DataFrame, keep: int, same: bool) -> DataFrame:
        near = _search(packed, _open(windows, tree, cells, own=True), blocks, keep, same)
        return _search(packed, _open(_narrowed(windows, near, keep), tree, cells, own=False), blocks, keep, same)

    everything = anchors.withColumn("low", F.array(F.lit(-_MAX))).withColumn("high", F.array(F.lit(_MAX)))
    near = _written(first(everything, positives, True).select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")), "positives")

    # a positive below zero leaves no window: the given share of it is above the larger share
    scores = near.where("positive_score >= 0").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("s"))
    ends = {"low": (f"({least} * s[{{0}}] + 99) div 100", _MAX), "high": (f"{most} * s[{{0}}] div 100", -_MAX)}
    windows = anchors.join(scores, "id").select("*", *[
        F.array(*[F.expr(f"if(map_contains_key(s, {p}), {end.format(p)}, {none})") for p in range(1, positives + 1)]).alias(name)
        for name, (end, none) in ends.items()
    ])
    far = first(windows, negatives, False).select("id", (F.col("window") + 1).alias("place"), "rank", F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["id", "place"]).select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
