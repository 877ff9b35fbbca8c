"""Incremental loading of raw trip files into a trusted table, exactly once.

A source file is one distinct ``source_file`` value. Each run loads every file
of which the table has no rows yet and appends its standardised rows into the
partitions of their pickup month; rows already in the table are never touched,
so a late row in a later file cannot erase its month. Since the table itself
tells what it holds, full builds and compactions need no record of their own.
Rows that name no file count as one file and are loaded once, as a batch of their own.

Protocol for one batch ``b`` (safe to stop at any point and rerun):

1. write the batch's rows to ``_staging/b/``; an interrupted write is never
   recorded and the batch is simply redone under a new number;
2. record the batch's files in ``_ledger/b/`` -- from here on it will arrive;
3. move each staged data file into the table's current version (a rename per
   file). The next run or rebuild first finishes what a stopped run left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS, Fleet
from tripyard.plans import batches
from tripyard.plans import publish as snapshots
from tripyard.plans.trusted import PARTITION_COLUMNS, trusted_root
from tripyard.session import new_lake
from tripyard.sources.trips import raw_trips, standardized_fleet


#: Stands in the ledger for the rows that name no file.
NO_FILE = "_no_source_file"


def loaded_files(spark: SparkSession, table_root: str) -> DataFrame:
    """Files whose rows the table's current version holds, one row per file."""
    version = snapshots.current_version(spark, table_root)
    if version is None:
        return spark.createDataFrame([], "source_file string")
    return snapshots.read_version(spark, table_root, version).select("source_file").distinct()


def load_new_files(spark: SparkSession, raw: DataFrame, fleet: Fleet, table_root: str) -> int:
    """Load the files of ``raw`` not loaded before; return how many were new.

    Rows that name no file are loaded while the table has none of their kind."""
    batches.settle(spark, table_root)
    files, loaded = raw.select("source_file").distinct(), loaded_files(spark, table_root)
    # Files are monthly, so their names are few; as a literal filter they are pushed
    # into the Parquet scan, which skips row groups of files already loaded.
    new = [r.source_file for r in files.join(loaded, files["source_file"].eqNullSafe(loaded["source_file"]), "left_anti").collect()]
    names = [n for n in new if n is not None]
    if names:
        _load_batch(spark, raw.where(F.col("source_file").isin(names)), names, fleet, table_root)
    if None in new:
        _load_batch(spark, raw.where("source_file IS NULL"), [NO_FILE], fleet, table_root)
    return len(new)


def _load_batch(spark: SparkSession, raw: DataFrame, names: list[str], fleet: Fleet, table_root: str) -> None:
    batch = batches.next_batch(spark, table_root)
    rows = standardized_fleet(raw, fleet)
    rows.write.option("compression", "snappy").partitionBy(*PARTITION_COLUMNS).parquet(f"{table_root}/_staging/b{batch:06d}")
    spark.createDataFrame([(n,) for n in names], "source_file string").coalesce(1).write.parquet(f"{table_root}/_ledger/b{batch:06d}")
    batches.move_staged(spark, table_root, batch)


def partition_summary(table: DataFrame, label: str) -> DataFrame:
    return table.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("source_file").alias("source_files")
    ).select(F.lit(label).alias("taxi_type"), "year", "month", "trips", "source_files")


def incremental_trusted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both fleets' raw files incrementally (the second run finds nothing
    new) and summarise each partition of the resulting trusted tables."""
    lake = new_lake(spark, "incremental")
    parts = []
    for fleet in FLEETS:
        root = trusted_root(lake, fleet)
        raw = raw_trips(spark, source_dir, fleet)
        load_new_files(spark, raw, fleet, root)
        load_new_files(spark, raw, fleet, root)
        parts.append(partition_summary(snapshots.read_version(spark, root), fleet.label))
    return parts[0].unionByName(parts[1])


INCREMENTAL_TRUSTED_LOAD_SQL = """
WITH t AS (
  SELECT 'Green' AS taxi_type, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(lpep_pickup_datetime) AS INTEGER) AS month, source_file FROM green_trip_records
  UNION ALL
  SELECT 'Yellow', CAST(year(tpep_pickup_datetime) AS INTEGER),
         CAST(month(tpep_pickup_datetime) AS INTEGER), source_file FROM yellow_trip_records
)
SELECT taxi_type, year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(DISTINCT source_file) AS BIGINT) AS source_files
FROM t GROUP BY 1, 2, 3
"""
