"""What Parquet files declare: their columns and types, read from the footers in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.sources.files import file_system

#: Footers read by one task.
FILES_PER_TASK = 16


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs
    from pyspark.sql.pandas.types import from_arrow_schema

    for batch in batches:
        for path in batch["path"]:
            system, place = file_system(path)
            if system.get_file_info(place).type == pafs.FileType.Directory:  # a table's folder declares what its first file does
                inside = (f.path for f in system.get_file_info(pafs.FileSelector(place, recursive=True)) if f.path.endswith(".parquet"))
                place = min(inside)
            with system.open_input_file(place) as handle:
                fields = from_arrow_schema(pq.read_schema(handle), prefer_timestamp_ntz=True).fields
            yield pd.DataFrame(
                {"path": path, "position": range(len(fields)), "column_name": [f.name for f in fields], "column_type": [f.dataType.simpleString() for f in fields]}
            )


def declared_columns(spark: SparkSession, paths: list[str]) -> DataFrame:
    """path, position, column_name and column_type of each column that each file declares, spelled as in the file."""
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths) // FILES_PER_TASK + 1)
    return files.mapInPandas(_read_footers, "path string, position int, column_name string, column_type string")


def files_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files in groups that declare the same columns in the same order; one Spark job for any number of files."""
    column = F.struct("position", "column_name", "column_type")
    schemas = declared_columns(spark, paths).groupBy("path").agg(F.array_sort(F.collect_list(column)).alias("columns"))
    groups = schemas.groupBy("columns").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    return sorted(r.paths for r in groups.select("paths").collect())


def schema_history(columns: DataFrame) -> DataFrame:
    """How declared columns change from month to month.

    ``columns`` has taxi_type, file_month ('YYYY-MM'), column_name and column_type, a row per file
    and column. One row per fleet, column as spelled and type: files, first_month and last_month."""
    return columns.groupBy("taxi_type", "column_name", "column_type").agg(
        F.count(F.lit(1)).alias("files"), F.min("file_month").alias("first_month"), F.max("file_month").alias("last_month")
    )
