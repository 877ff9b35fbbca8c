"""Whiten embeddings: turn them so that their dimensions are uncorrelated and vary alike.

The covariance comes from variances alone. For two dimensions a and b, the
variance of a + b less those of a and of b is twice their covariance, so one pass
adds up the squares of every dimension and of the sum of every two. The vectors
are whole numbers and are centred before they are squared, so these sums are
exact, however far from zero the vectors lie and however Spark deals the rows. Only
sums reach the driver; their number is set by the dimensions, not by the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.vectors import matrix, of_one_length

#: Directions with less than this share of the largest variance count as flat.
FLAT = 1e-10
_PIECE = 2048


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns; components are numbered by falling variance."""

    n: int  #: vectors
    sums: list[int]  #: their sum in each dimension
    directions: np.ndarray  #: a unit vector per component, as columns
    variances: np.ndarray  #: of the vectors along each
    explained: np.ndarray  #: each variance as a share of the total
    identity_error: float  #: largest deviation of the whitened vectors' covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; the whole part of the mean goes first, where nothing is rounded."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - sum) ** 2, exactly; None where a long can't hold it."""
        fits = (self.centred(x) ** 2).sum(1) * float(self.n) ** 2 < 2.0**62
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        exact = ((np.where(fits[:, None], x - whole, 0) * self.n - rest) ** 2).sum(1)
        return [int(e) if f else None for e, f in zip(exact, fits)]


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all rows of what ``measure`` adds up over the rows of a matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = matrix(batch.column(0))
            for start in range(0, len(x), _PIECE):
                part = measure(x[start : start + _PIECE])
                total = total + (part if kind == "double" else part.astype(object))
        if isinstance(total, np.ndarray):
            values = pa.array(total) if kind == "double" else pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), values], ["place", "total"])

    found = rows.mapInArrow(partial, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [r.total for r in found.orderBy("place").collect()]


def _squares(x: np.ndarray) -> np.ndarray:
    """Sums of each dimension, of its square, and of the squared sum of every two dimensions."""
    pairs = [((x[:, i : i + 1] + x[:, i + 1 :]) ** 2).sum(0) for i in range(x.shape[1] - 1)]
    return np.concatenate([x.sum(0), (x * x).sum(0), *pairs])


def covariance(n: int, length: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix from the sums of ``_squares`` over n vectors; exact but for one rounding of each entry."""
    first, squares, pairs = sums[:length], sums[length : 2 * length], iter(sums[2 * length :])
    spread = [n * q - s * s for s, q in zip(first, squares)]
    out = np.zeros((length, length))
    for i in range(length):
        out[i, i] = spread[i] / (n * n)
        for j in range(i + 1, length):
            both = n * next(pairs) - (first[i] + first[j]) ** 2
            out[i, j] = out[j, i] = (both - spread[i] - spread[j]) / (2 * n * n)
    return out


def fit(rows: DataFrame, vector: str = "vector", components: int = 32) -> Whitening | None:
    """Learn the whitening of all vectors, given as arrays of whole numbers; None if there are none.

    Vectors of another length than most are left out. At most ``components``
    directions are kept, and none along which the vectors don't vary."""
    rows, n, length = of_one_length(rows.select(F.col(f"`{vector}`").alias("vector")), "vector")
    if not n:
        return None
    exact = "decimal(38,0)"
    sums = [int(s) for s in _summed(rows, lambda x: x.sum(0), exact)]
    middle = np.array([s // n for s in sums], np.int64)
    spread = covariance(n, length, [int(s) for s in _summed(rows, lambda x: _squares(x - middle), exact)])
    variances, directions = np.linalg.eigh(spread)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * variances.max()]
    model = Whitening(n, sums, directions[:, order], variances[order], variances[order] / np.trace(spread) if order.size else variances[order], 0.0)
    if not order.size:
        return model

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whitened(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    measured = np.array(_summed(rows, products, "double")) / n
    mean, products_mean = measured[: order.size], measured[order.size :].reshape(order.size, -1)
    error = np.abs(products_mean - np.outer(mean, mean) - np.eye(order.size)).max()
    return Whitening(n, sums, model.directions, model.variances, model.explained, float(error))


def whiten(rows: DataFrame, model: Whitening | None, carried: list[str], vector: str = "vector") -> DataFrame:
    """Per vector: row (the carried columns), deviation and the whitened vector.

    ``deviation`` is n squared times the squared distance from the mean, exact, or
    null where a long can't hold it. Null vectors and those of another length
    than the model's have no row."""
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col(f"`{vector}`").alias("vector"))
    rows = rows.where(F.size("vector") == len(model.sums)) if model else rows.where(F.lit(False))
    schema = rows.select("row", F.lit(None).cast("long").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("vector"))
                white = model.whitened(x)
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
                columns = [batch.column("row"), pa.array(model.deviations(x), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "deviation", "whitened"])

    return rows.mapInArrow(apply, schema)
