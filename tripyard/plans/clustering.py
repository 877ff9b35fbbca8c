"""Trusted trips stored by zone and time, so that a question about one zone and a short time reads few of them.

Parquet keeps the smallest and largest value of every page. Where the trips of one
zone and day lie together, those bounds rule out nearly all pages of a month; in the
order of arrival, every page holds trips of nearly every zone and rules out nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS
from tripyard.plans import batches
from tripyard.plans import publish as snapshots
from tripyard.plans.sizing import in_ranges, row_tasks
from tripyard.plans.trusted import PARTITION_COLUMNS, TARGET_FILE_BYTES, build_fleet, partition_sizes, trusted_root
from tripyard.session import new_lake

#: Rows of a page: few enough that a busy zone's day fills one, enough for pages to compress well.
ROWS_PER_PAGE = 4096
ORDER = (*PARTITION_COLUMNS, "pickup_location_id", "pickup_datetime")


def cluster_table(spark: SparkSession, table_root: str, target_bytes: int = TARGET_FILE_BYTES, rows_per_page: int = ROWS_PER_PAGE) -> int:
    """Publish the current version anew, its trips in order of month, zone and pickup time.

    Tasks take ranges of that order of about ``target_bytes`` or a million trips each, so a busy month or
    zone spans several. Trips that agree in all four (such as those without a pickup
    time or zone) are spread by a hash of the row."""
    batches.settle(spark, table_root)
    current = snapshots.current_version(spark, table_root)
    if current is None:
        raise FileNotFoundError(f"no complete version under {table_root}")
    size = partition_sizes(spark, table_root, current).agg(F.sum("bytes")).first()[0] or 0
    table = snapshots.read_version(spark, table_root, current, merge_schema=True)
    ranges = in_ranges(table, max(size // target_bytes + 1, row_tasks(table)), *ORDER)
    return snapshots.publish(ranges.sortWithinPartitions(*ORDER), table_root, PARTITION_COLUMNS, rows_per_page=rows_per_page)


def page_bounds(table: DataFrame, rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    """Zones and pickup times between which the trips of each page lie, for a table as read from its files."""
    page = F.floor(F.col("_metadata.row_index") / rows_per_page)
    rows = table.select(*ORDER, F.col("_metadata.file_path").alias("file"), page.alias("page"))
    bounds = [f(c).alias(f"{name}_{what}") for c, what in (("pickup_location_id", "zone"), ("pickup_datetime", "time")) for f, name in ((F.min, "first"), (F.max, "last"))]
    return rows.groupBy(*PARTITION_COLUMNS, "file", "page").agg(F.count(F.lit(1)).alias("rows"), *bounds)


def rows_to_read(table: DataFrame, questions: DataFrame, name: str, rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    """The questions (year, month, pickup_location_id, day) with the rows of all pages that may hold an answer, as ``name``."""
    pages = page_bounds(table, rows_per_page).alias("p")
    zone, day = F.col("q.pickup_location_id"), F.col("q.day")
    may_hold = (F.col("p.year") == F.col("q.year")) & (F.col("p.month") == F.col("q.month"))
    may_hold &= zone.between(F.col("first_zone"), F.col("last_zone")) & day.between(F.to_date("first_time"), F.to_date("last_time"))
    return questions.alias("q").join(pages, may_hold).groupBy(*[f"q.{c}" for c in questions.columns]).agg(F.sum("rows").alias(name))


def busiest_zone_days(table: DataFrame) -> DataFrame:
    """For each month the zone and day with the most pickups."""
    known = table.where("pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL")
    days = known.groupBy(*PARTITION_COLUMNS, "pickup_location_id", F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    most = days.groupBy(*PARTITION_COLUMNS).agg(F.max(F.struct("trips", "pickup_location_id", "day")).alias("most"))
    return most.select(*PARTITION_COLUMNS, "most.pickup_location_id", "most.day", "most.trips")


def cluster_trusted_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both trusted tables, cluster them, and show what a question reads before and after.

    One row per fleet and month: its busiest pickup zone and day, the trips there, and the rows
    in pages that may hold them in order of arrival (rows_before) and clustered (rows_after)."""
    lake, results = new_lake(spark, "clustered"), []
    for fleet in FLEETS:
        before = build_fleet(spark, source_dir, fleet, lake)
        root = trusted_root(lake, fleet)
        after = snapshots.read_version(spark, root, cluster_table(spark, root))
        questions = rows_to_read(before, busiest_zone_days(after), "rows_before")
        results.append(rows_to_read(after, questions, "rows_after").select(F.lit(fleet.label).alias("taxi_type"), "*"))
    return results[0].unionByName(results[1])
