"""Embedding vectors as whole numbers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of this size or more count as not finite; embeddings never come near it.
LIMIT = 65536.0


def finite(vector: Column) -> Column:
    """Whether a vector is there and has finite entries only."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False))), F.lit(False))


def on_grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """Each entry as the number of whole steps of 1/``steps`` below it, plus an offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset)


def of_one_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int, int]:
    """The rows whose vector has the commonest length (of several, the longest), how many they are, and that length.

    Without any vector the length is 0."""
    length = F.size(vector)
    common = rows.where(length > 0).groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, count = (common["length"], common["count"]) if common else (0, 0)
    return rows.where(F.size(vector) == length) if count else rows.where(F.lit(False)), count, length


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
