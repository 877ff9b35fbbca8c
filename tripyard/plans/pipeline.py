"""The whole lakehouse run as one Spark application: land requested files,
build the trusted trip and zone tables, and publish the refined reports.

Steps run in order and the first failure stops the run with its error. Given
the source and the landing folder, the job copies the requested files and brings
the trusted tables up to date with what has landed. Without them it takes the raw
trip tables for what has landed and rebuilds the trusted tables as new versions.
Either way, running the job twice leaves every table's content unchanged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans import publish as snapshots
from tripyard.plans.catalog import build_lake
from tripyard.fleets import FLEETS
from tripyard.plans.ingest import ZONE_DEST_KEY, ZONE_SOURCE_KEY, landing_plan, zone_landing_plan
from tripyard.plans.landing import copy_landed, load_landed
from tripyard.session import new_lake
from tripyard.sources.trips import facts_of, read_table
from tripyard.plans.reports import REFRESH_REFINED_SQL, refresh_from_facts
from tripyard.plans.trusted import read_trusted


def land(
    spark: SparkSession,
    source_dir: str,
    lake_root: str,
    source_root: str | None = None,
    landing_root: str | None = None,
) -> None:
    """Plan the requested landings, copy the files when both bucket roots are given
    (file-system URIs or absolute paths), and record the plan once they are copied."""
    requests = read_table(spark, source_dir, "ingest_requests")
    listing = read_table(spark, source_dir, "bucket_objects")
    trips = landing_plan(requests, listing)
    zones = zone_landing_plan(requests, listing)
    if source_root and landing_root:
        lookup = zones.select("status", F.lit(ZONE_SOURCE_KEY).alias("source_key"), F.lit(ZONE_DEST_KEY).alias("dest_key"))
        copy_landed(spark, trips.select(*lookup.columns).union(lookup), source_root, landing_root)
    snapshots.publish(trips.coalesce(1), f"{lake_root}/landing/trip_batches")
    snapshots.publish(zones.coalesce(1), f"{lake_root}/landing/zone_lookup")


def run_lakehouse(
    spark: SparkSession,
    source_dir: str,
    lake_root: str,
    as_of: date,
    source_root: str | None = None,
    landing_root: str | None = None,
) -> DataFrame:
    land(spark, source_dir, lake_root, source_root, landing_root)
    if source_root and landing_root:
        load_landed(spark, landing_root, lake_root, as_of)
        return refresh_from_facts(spark, facts_of({f.label: read_trusted(spark, lake_root, f) for f in FLEETS}), f"{lake_root}/refined")
    return build_lake(spark, source_dir, lake_root, as_of)


def run_lakehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests to published reports in one job; returns what the refresh published."""
    return run_lakehouse(spark, source_dir, new_lake(spark, "lakehouse"), date.today())


RUN_LAKEHOUSE_END_TO_END_SQL = REFRESH_REFINED_SQL
