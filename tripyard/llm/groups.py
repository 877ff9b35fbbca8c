"""Keep one document of each group that an operator finds."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import new_lake


def one_of_each_group(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents, all columns unchanged, with only the smallest doc_id of each group.

    ``find`` takes doc_id and text, and returns each doc_id with its group's smallest. Where
    ids are missing or repeated they don't tell rows apart, so the rows are numbered first, in
    a written copy that fixes the numbers. Then too one row of each group stays: null ids come
    last, and of rows that share the smallest id one stays."""
    unclear = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        dropped = find(docs).toDF("_dropped", "_kept").filter("_dropped != _kept").select("_dropped")
        return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    number, path = f"_number_{uuid4().hex}", new_lake(docs.sparkSession, "numbered")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    found = find(numbered.select(F.col(number).alias("doc_id"), "text")).toDF(number, "_group")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    kept = found.join(numbered.select(number, "doc_id"), number).groupBy("_group").agg(F.min_by(number, order).alias(number)).select(number)
    return numbered.join(kept, number, "left_semi").select(*docs.columns)
