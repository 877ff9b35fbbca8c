"""How many tasks a job over trips needs, so that none of them holds too many rows at once.

Sorting and grouping keep rows in memory, and rows are what counts there: files that
compress well hold many times the trips of others of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts or groups; as many trips take about half a gigabyte.
ROWS_PER_TASK = 1_000_000


def row_tasks(df: DataFrame, rows_per_task: int | None = None) -> int:
    """Number of tasks for the rows of ``df``; for unfiltered files, Spark counts them from the footers."""
    return df.count() // (rows_per_task or ROWS_PER_TASK) + 1


def in_ranges(df: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """The rows in ranges of the columns, those that agree in them spread by a hash of the row."""
    return df.repartitionByRange(tasks, *columns, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))


def equal_rows_together(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """The rows dealt so that equal ones share a task and no task has to group too many.

    Floating-point columns have no say in it, because 0.0 equals -0.0."""
    tasks = row_tasks(df, rows_per_task)
    exact = [F.col(f"`{name}`") for name, kind in df.dtypes if kind not in ("float", "double")]
    return df.repartition(tasks, *exact) if tasks > 1 and exact else df
