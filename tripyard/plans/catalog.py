"""Expose the lake's tables by name for ad hoc SQL.

Trusted tables are registered partitioned by year and month with every
partition recovered from the folders; refined tables are registered over
their current version. Tables are external: dropping a registration never
touches data, so registering again is harmless.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS
from tripyard.plans import publish as snapshots
from tripyard.plans.reports import REFINED_TABLES, refresh_from_facts
from tripyard.plans.trusted import build_fleet, compact_table, load_zones, trusted_root, zones_root
from tripyard.session import new_lake
from tripyard.sources.trips import facts_of, read_table


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(
    spark: SparkSession, database: str, table: str, location: str, partitioned: bool
) -> None:
    """Point an external table at a location; a managed table of that name is never dropped, as its data would go too."""
    name = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{database}.{table} is a managed table; drop it before registering another location")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    schema = spark.read.option("basePath", location).parquet(location).schema
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    partitions = "PARTITIONED BY (year, month)" if partitioned else ""
    # Paths are passed as SQL string literals.
    location_literal = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitions} LOCATION '{location_literal}'")
    if partitioned:
        spark.catalog.recoverPartitions(f"{database}.{table}")


def register_lake(
    spark: SparkSession, lake_root: str, trusted_db: str = "trusted", refined_db: str = "refined"
) -> list[tuple[str, str]]:
    """Register the lake's current table versions; return (database, table) pairs."""
    for db in (trusted_db, refined_db):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{lake_root}/catalog/{db}.db'"
        )
    registered = []
    trusted = {f.contract: trusted_root(lake_root, f) for f in FLEETS}
    trusted["zone_lookup_taxi"] = zones_root(lake_root)
    for table, root in trusted.items():
        version = snapshots.current_version(spark, root)
        if list(snapshots.locations(spark, root, version)) != [snapshots.version_path(root, version)]:
            version = compact_table(spark, root)  # a catalog table has one folder, so bring replaced partitions together
        location = snapshots.version_path(root, version)
        register_table(spark, trusted_db, table, location, partitioned=True)
        registered.append((trusted_db, table))
    for table in REFINED_TABLES:
        root = f"{lake_root}/refined/{table}"
        location = snapshots.version_path(root, snapshots.current_version(spark, root))
        register_table(spark, refined_db, table, location, partitioned=False)
        registered.append((refined_db, table))
    return registered


TRUSTED_VIEWS = ("green_taxi", "yellow_taxi", "zone_lookup_taxi")


def register_views(spark: SparkSession, lake_root: str, prefix: str = "", suffix: str = "") -> dict[str, str]:
    """Name the current versions of the three trusted tables as temporary views
    for SQL in this session; returns view name to table folder."""
    views = {}
    trusted = {f.contract: trusted_root(lake_root, f) for f in FLEETS}
    trusted["zone_lookup_taxi"] = zones_root(lake_root)
    for table, root in trusted.items():
        snapshots.read_version(spark, root).createOrReplaceTempView(f"{prefix}{table}{suffix}")
        views[f"{prefix}{table}{suffix}"] = root
    return views


def row_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """Rows of each registered table, counted by SQL over its name."""
    parts = [
        spark.sql(f"SELECT count(*) AS row_count FROM {_quote(db)}.{_quote(t)}").select(
            F.lit(db).alias("database"), F.lit(t).alias("table_name"), "row_count"
        )
        for db, t in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_lake(spark: SparkSession, source_dir: str, lake_root: str, as_of: date) -> DataFrame:
    """Trusted trip and zone tables plus the refined reports; returns the refresh summary."""
    trusted = {f.label: build_fleet(spark, source_dir, f, lake_root) for f in FLEETS}
    load_zones(spark, read_table(spark, source_dir, "zone_lookup_csv"), lake_root, as_of)
    return refresh_from_facts(spark, facts_of(trusted), f"{lake_root}/refined")


def register_catalog(
    spark: SparkSession,
    source_dir: str,
    trusted_db: str = "trusted",
    refined_db: str = "refined",
    as_of: date | None = None,
) -> DataFrame:
    """Build the lake, register its seven tables in two databases and count them by SQL."""
    lake = new_lake(spark, "catalog")
    build_lake(spark, source_dir, lake, as_of or date.today())
    return row_counts(spark, register_lake(spark, lake, trusted_db, refined_db))


REGISTER_CATALOG_SQL = """
WITH lines AS (SELECT count(*) AS n FROM zone_lookup_csv WHERE line_no <> 1 AND trim(line, ' ') <> ''),
t AS (
  SELECT 'Green' AS taxi_type, lpep_pickup_datetime AS p,
         TRY_CAST(trunc(payment_type) AS INTEGER) AS code FROM green_trip_records
  UNION ALL
  SELECT 'Yellow', tpep_pickup_datetime, TRY_CAST(payment_type AS INTEGER) FROM yellow_trip_records
),
y AS (SELECT *, hour(p) AS h, month(p) AS m FROM t WHERE year(p) IN (2019, 2020))
SELECT 'trusted' AS database, 'green_taxi' AS table_name, (SELECT count(*) FROM green_trip_records) AS row_count
UNION ALL SELECT 'trusted', 'yellow_taxi', (SELECT count(*) FROM yellow_trip_records)
UNION ALL SELECT 'trusted', 'zone_lookup_taxi', (SELECT n FROM lines)
UNION ALL SELECT 'refined', 'payment_method_type', (SELECT count(DISTINCT code) FROM y)
UNION ALL SELECT 'refined', 'passenger_taxi_type', 2
UNION ALL SELECT 'refined', 'pickup_time_span_taxi_type', (SELECT count(DISTINCT (taxi_type, h - h % 3)) FROM y)
UNION ALL SELECT 'refined', 'trip_month_span_taxi_type', (SELECT count(DISTINCT (taxi_type, m)) FROM y)
"""
