"""Trusted tables: standardised trips partitioned by pickup year and month, and
the parsed zone lookup partitioned by load date.

Tables are versioned (see ``tripyard.plans.publish``): a rebuild publishes a
new complete version, so readers keep the old one until the new one is done,
and append mode adds files to the current version without touching existing
ones.

Write sizing follows the input. A task sorts its rows by partition in memory,
so one task takes up to 32 MiB of input bytes and a million rows, whichever is less.
A larger input is dealt in ranges of month and row hash: a task then holds one month or a few, writes few files, and
a busy month spans several tasks.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS, GREEN, YELLOW, Fleet
from tripyard.functions import file_year
from tripyard.plans import batches
from tripyard.plans import publish as snapshots
from tripyard.plans.sizing import ROWS_PER_TASK, in_ranges, row_tasks
from tripyard.session import new_lake, total_bytes
from tripyard.sources.trips import new_columns, raw_trips, read_raw_files, read_table, standardized_fleet
from tripyard.sources.sql import ZONES_SQL
from tripyard.sources.zones import parse_zone_lines, zone_attributes

# Input bytes of one write task in size reports.
BYTES_PER_WRITE_TASK = 250 * 1024 * 1024
# Input bytes whose rows one task sorts by partition; in memory they take about twenty times as much.
BYTES_PER_SORT = 32 * 1024 * 1024

PARTITION_COLUMNS = ("year", "month")


def write_tasks(input_bytes: int, bytes_per_task: int = BYTES_PER_WRITE_TASK) -> int:
    """Number of write tasks for an input of ``input_bytes``."""
    if input_bytes < 0:
        raise ValueError("input size cannot be negative")
    return input_bytes // bytes_per_task + 1


def sized_for_writing(df: DataFrame, input_bytes: int, bytes_per_task: int = BYTES_PER_SORT) -> DataFrame:
    """The rows in as many tasks as their sort by partition needs, those of a month together."""
    tasks = max(write_tasks(input_bytes, bytes_per_task), row_tasks(df))
    if tasks == 1:
        return df.coalesce(1)
    return in_ranges(df, tasks, *PARTITION_COLUMNS)


def write_trusted(
    df: DataFrame,
    table_root: str,
    input_bytes: int,
    mode: str = "overwrite",
    compression: str = "snappy",
    max_records_per_file: int | None = None,
) -> int:
    """Write standardised trips; return the version written or appended to.

    ``overwrite`` publishes a new version holding exactly ``df``; ``append``
    adds ``df`` to the current version (creating version 1 if none exists).
    ``max_records_per_file`` optionally splits a task's output for a
    partition into several files.
    """
    spark = df.sparkSession
    sized = sized_for_writing(df, input_bytes)
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    batches.settle(spark, table_root)
    version = snapshots.current_version(spark, table_root) if mode == "append" else None
    if version is None:
        return snapshots.publish(
            sized, table_root, PARTITION_COLUMNS, compression, max_records_per_file=max_records_per_file
        )
    writer = sized.write.mode("append").option("compression", compression).partitionBy(*PARTITION_COLUMNS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(snapshots.version_path(table_root, version))
    return version


def build_fleet(
    spark: SparkSession,
    source_dir: str,
    fleet: Fleet,
    lake_root: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Standardise all raw rows of a fleet into its trusted table and read it back."""
    raw = raw_trips(spark, source_dir, fleet)
    table_root = trusted_root(lake_root, fleet)
    input_bytes = total_bytes(spark, [fleet.raw_path(source_dir)])
    rows = standardized_fleet(raw, fleet, new_columns(raw, fleet))
    version = write_trusted(rows, table_root, input_bytes, mode)
    return snapshots.read_version(spark, table_root, version)


def load_files(spark: SparkSession, paths: list[str], fleet: Fleet, lake_root: str, mode: str = "append") -> DataFrame:
    """Standardise landed files into the fleet's trusted table and read it back.

    Files may carry columns that others lack; rows of those have null there."""
    rows = read_raw_files(spark, paths, fleet)
    write_trusted(rows, trusted_root(lake_root, fleet), total_bytes(spark, paths), mode)
    return read_trusted(spark, lake_root, fleet)


def trusted_root(lake_root: str, fleet: Fleet) -> str:
    return f"{lake_root.rstrip('/')}/trusted/{fleet.contract}"


def zones_root(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/trusted/zone_lookup_taxi"


def read_trusted(spark: SparkSession, lake_root: str, fleet: Fleet) -> DataFrame:
    """The fleet's current trusted table with every column any of its loads brought."""
    return snapshots.read_version(spark, trusted_root(lake_root, fleet), merge_schema=True)


def build_trusted_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise all raw green trips into the trusted green table and read it back."""
    return build_fleet(spark, source_dir, GREEN, new_lake(spark, "trusted"))


def build_trusted_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardise all raw yellow trips into the trusted yellow table and read it back."""
    return build_fleet(spark, source_dir, YELLOW, new_lake(spark, "trusted"))


# --- zones -----------------------------------------------------------------

def load_zones(spark: SparkSession, lines: DataFrame, lake_root: str, as_of: date) -> DataFrame:
    """Parse the lookup text, stamp it with ``as_of`` and publish it.

    The new version keeps every earlier load-date partition and replaces only
    the one of ``as_of``; the lookup is a small dimension, so it is rewritten
    whole rather than mutated in place.
    """
    stamped = parse_zone_lines(lines).select(
        "location_id",
        "borough",
        "zone",
        "service_zone",
        F.lit(as_of.year).alias("year"),
        F.lit(as_of.month).alias("month"),
    )
    return _publish_load(spark, stamped, zones_root(lake_root), as_of)


def _publish_load(spark: SparkSession, stamped: DataFrame, root: str, as_of: date) -> DataFrame:
    current = snapshots.current_version(spark, root)
    if current is not None:
        kept = snapshots.read_version(spark, root, current).where(
            ~((F.col("year") == as_of.year) & (F.col("month") == as_of.month))
        )
        stamped = kept.select(*stamped.columns).unionByName(stamped)
    version = snapshots.publish(stamped.coalesce(1), root, PARTITION_COLUMNS)
    return snapshots.read_version(spark, root, version)


def load_zone_names(spark: SparkSession, parsed: DataFrame, lake_root: str, as_of: date) -> DataFrame:
    """Keep what the parsed lookup calls each location id as of a load date, beside the names of all earlier loads."""
    named = zone_attributes(parsed).withColumns({"year": F.lit(as_of.year), "month": F.lit(as_of.month)})
    return _publish_load(spark, named, f"{lake_root.rstrip('/')}/trusted/zone_names", as_of)


def build_trusted_zones(spark: SparkSession, source_dir: str, as_of: date | None = None) -> DataFrame:
    """Parse the zone lookup CSV into the trusted zone table, stamped with the load date."""
    as_of = as_of or date.today()
    lines = read_table(spark, source_dir, "zone_lookup_csv")
    return load_zones(spark, lines, new_lake(spark, "trusted"), as_of)


# --- compaction ------------------------------------------------------------

# Target size of a compacted file.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def partition_sizes(spark: SparkSession, table_root: str, version: int) -> DataFrame:
    """year, month, bytes per partition folder of a version.

    The data files are listed as a binary-file source without their content,
    so the listing is distributed and the sizes are summed by Spark."""
    parts = [
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("basePath", base).load(paths)
        .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "length")
        for base, paths in snapshots.locations(spark, table_root, version).items()
    ]
    files = reduce(DataFrame.unionAll, parts)
    return files.groupBy("year", "month").agg(F.sum("length").alias("bytes"))


def compact_table(spark: SparkSession, table_root: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite the current version as a new one with few, large files per partition.

    Each partition of B bytes gets k = ceil(B / target) slots, or one for every
    million rows if those are more; rows are spread over (year, month, slot) by a
    hash of the row, so a hot month is split over k tasks and no partition receives
    more than k files. Tasks take ranges of slots with about equally many rows. The rewrite is a new
    version, so readers switch over only once it is complete.
    """
    batches.settle(spark, table_root)
    current = snapshots.current_version(spark, table_root)
    if current is None:
        raise FileNotFoundError(f"no complete version under {table_root}")
    table = snapshots.read_version(spark, table_root, current, merge_schema=True)
    by_bytes = partition_sizes(spark, table_root, current).withColumn("slots", F.ceil(F.col("bytes") / F.lit(target_bytes)))
    by_rows = table.groupBy(*[F.col(c).cast("int").alias(c) for c in PARTITION_COLUMNS]).agg(F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_TASK)).alias("slots"))
    slots = (
        by_bytes.select(*PARTITION_COLUMNS, "slots").union(by_rows)
        .groupBy(*PARTITION_COLUMNS).agg(F.greatest(F.max("slots"), F.lit(1)).cast("int").alias("slots"))
        .persist()
    )
    tasks = slots.agg(F.sum("slots")).first()[0] or 1
    row_hash = F.xxhash64(*[F.col(c) for c in table.columns])
    # One row per partition folder: bounded by the calendar, so it is broadcast.
    spread = (
        table.join(F.broadcast(slots), table.year.eqNullSafe(slots.year) & table.month.eqNullSafe(slots.month), "left")
        .drop(slots.year)
        .drop(slots.month)
        .withColumn("_slot", F.pmod(row_hash, F.coalesce(F.col("slots"), F.lit(1))))
    )
    rewritten = spread.repartitionByRange(tasks, "year", "month", "_slot").drop("slots", "_slot")
    version = snapshots.publish(rewritten.select(*table.columns), table_root, PARTITION_COLUMNS)
    slots.unpersist()
    return version


def partition_counts(df: DataFrame, label: str) -> DataFrame:
    return (
        df.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.lit(label).alias("taxi_type"), "year", "month", "trips")
    )


def compact_trusted_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both trusted trip tables by one append per file year, compact
    them, and count the rows of every partition of the compacted tables."""
    lake = new_lake(spark, "compact")
    results = []
    for fleet in FLEETS:
        raw = raw_trips(spark, source_dir, fleet)
        root = trusted_root(lake, fleet)
        size = total_bytes(spark, [fleet.raw_path(source_dir)])
        raw = raw.withColumn("_file_year", file_year("source_file"))
        years = sorted(r[0] for r in raw.select("_file_year").distinct().collect() if r[0] is not None)
        by_year = [raw.where(F.col("_file_year") == y) for y in years]
        by_year.append(raw.where(F.col("_file_year").isNull()))
        for batch in by_year:
            write_trusted(standardized_fleet(batch.drop("_file_year"), fleet), root, size, "append")
        compact_table(spark, root)
        results.append(partition_counts(snapshots.read_version(spark, root), fleet.label))
    return results[0].unionByName(results[1])


def _standardized_sql(fleet: Fleet) -> str:
    columns = []
    for raw_name, raw_type in fleet.raw_columns:
        if raw_name in fleet.drops:
            continue
        target = fleet.renames.get(raw_name, raw_name)
        if raw_name == "payment_type":
            value = "TRY_CAST(trunc(payment_type) AS INTEGER)" if raw_type == "double" else "TRY_CAST(payment_type AS INTEGER)"
        else:
            value = raw_name
        columns.append(f"{value} AS {target}")
    columns.append(f"CAST(year({fleet.pickup}) AS INTEGER) AS year")
    columns.append(f"CAST(month({fleet.pickup}) AS INTEGER) AS month")
    return "SELECT " + ", ".join(columns) + f" FROM {fleet.raw_table}"


BUILD_TRUSTED_GREEN_SQL = _standardized_sql(GREEN)
BUILD_TRUSTED_YELLOW_SQL = _standardized_sql(YELLOW)

BUILD_TRUSTED_ZONES_SQL = "WITH " + ZONES_SQL + """
SELECT location_id, borough, zone, service_zone,
       CAST(year(current_date) AS INTEGER) AS year, CAST(month(current_date) AS INTEGER) AS month
FROM zones_parsed
"""

COMPACT_TRUSTED_PARTITIONS_SQL = """
WITH t AS (
  SELECT 'Green' AS taxi_type, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(lpep_pickup_datetime) AS INTEGER) AS month FROM green_trip_records
  UNION ALL
  SELECT 'Yellow', CAST(year(tpep_pickup_datetime) AS INTEGER),
         CAST(month(tpep_pickup_datetime) AS INTEGER) FROM yellow_trip_records
)
SELECT taxi_type, year, month, CAST(count(*) AS BIGINT) AS trips FROM t GROUP BY 1, 2, 3
"""
