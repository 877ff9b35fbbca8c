"""Keep the refined reports up to date from counts stored per trip file.

Every report is a sum of trip counts. The counts of each file are kept, a few hundred
rows a file, so a delivery costs one scan of the delivered files: their counts
replace those stored under the same names, and the reports are summed up anew from
the stored counts. Counts are published before the reports. A refresh that stops in
between leaves complete reports of the delivery before, and running it again counts no
file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS
from tripyard.functions import hour_span
from tripyard.plans import publish as snapshots
from tripyard.plans.reports import REPORT_YEARS, count_cube, publish_reports

COUNTS = "trip_counts_by_file"


def add_files(spark: SparkSession, trips: DataFrame, refined_root: str, files: list[tuple[str, str]] | None = None) -> DataFrame:
    """Take in delivered files, publish the four reports and return what was published.

    ``trips`` are standardised trips of whole files with taxi_type and source_file; trips
    without a source_file count as one file of their fleet. ``files`` names (taxi_type,
    source_file) of delivered files that may have no trips left."""
    root = f"{refined_root.rstrip('/')}/{COUNTS}"
    fresh = count_cube(trips, "source_file").persist()
    try:
        counts = fresh
        if snapshots.current_version(spark, root) is not None:
            replaced = fresh.select("taxi_type", "source_file")
            if files:
                replaced = replaced.unionAll(spark.createDataFrame(files, "taxi_type string, source_file string"))
            stored, replaced = snapshots.read_version(spark, root), replaced.distinct()
            same = [stored[c].eqNullSafe(replaced[c]) for c in ("taxi_type", "source_file")]
            counts = stored.join(replaced, same, "left_anti").unionByName(fresh)
        snapshots.publish(counts, root)
    finally:
        fresh.unpersist()
    return publish_reports(spark, reported_counts(spark, refined_root), refined_root)


def reported_counts(spark: SparkSession, refined_root: str) -> DataFrame:
    """The stored counts of all files, over the years that the reports cover."""
    return snapshots.read_version(spark, f"{refined_root.rstrip('/')}/{COUNTS}").where(F.col("year").isin(list(REPORT_YEARS)))


def report_figures(counts: DataFrame) -> DataFrame:
    """Every figure of the four reports as table_name, taxi_type, item and trips; payment codes stand for their labels."""
    fleets = counts.sparkSession.createDataFrame([(f.label, "all", 0) for f in FLEETS], "taxi_type string, item string, trips long")
    items = {
        "payment_method_type": counts.select(F.lit(None).cast("string").alias("taxi_type"), F.col("payment_type").cast("string").alias("item"), "trips"),
        "passenger_taxi_type": counts.select("taxi_type", F.lit("all").alias("item"), "trips").unionAll(fleets),
        "pickup_time_span_taxi_type": counts.select("taxi_type", F.when(F.col("hour").isNotNull(), hour_span("hour")).alias("item"), "trips"),
        "trip_month_span_taxi_type": counts.select("taxi_type", F.col("month").cast("string").alias("item"), "trips"),
    }
    out = None
    for name, rows in items.items():
        summed = rows.where("item IS NOT NULL").groupBy(F.lit(name).alias("table_name"), "taxi_type", "item").agg(F.sum("trips").alias("trips"))
        out = summed if out is None else out.unionAll(summed)
    return out
