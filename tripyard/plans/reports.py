"""The four refined reports over 2019-2020 trips, and the shared count cube.

Every report is a count of trips. ``trip_count_cube`` counts once by fleet,
pickup year, month, hour and payment code; each report is a regrouping of it.
``refresh_refined`` computes that cube once (a few thousand rows at most,
whatever the input size), keeps it, and derives and publishes all four.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS
from tripyard.functions import hour_span, month_name, payment_label, span_start
from tripyard.plans import publish as snapshots
from tripyard.session import new_lake
from tripyard.sources.sql import TRIP_FACTS_SQL
from tripyard.sources.trips import trip_facts

REPORT_YEARS = (2019, 2020)

REFINED_TABLES = (
    "payment_method_type",
    "passenger_taxi_type",
    "pickup_time_span_taxi_type",
    "trip_month_span_taxi_type",
)


def in_years(facts: DataFrame, years: tuple[int, ...] = REPORT_YEARS) -> DataFrame:
    """Trips picked up in the given years.

    Over a trusted table ``year`` is a partition column, so this prunes
    partitions. The equivalent pickup-time range is added because a plain
    comparison on the time column is pushed into the Parquet scan of raw
    records, where row groups outside the range are skipped.
    """
    start = F.lit(f"{min(years):04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{max(years) + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return facts.where(
        F.col("year").isin(list(years))
        & (F.col("pickup_datetime") >= start)
        & (F.col("pickup_datetime") < end)
    )


def count_cube(facts: DataFrame, *also: str) -> DataFrame:
    """Trips by fleet, pickup year, month, hour and int payment code, and by any other columns given."""
    return facts.groupBy(
        *also,
        "taxi_type",
        "year",
        "month",
        F.hour("pickup_datetime").alias("hour"),
        "payment_type",
    ).agg(F.count(F.lit(1)).alias("trips"))


def payment_method_report(counts: DataFrame) -> DataFrame:
    """Trips per non-null payment code, labelled after grouping so that each
    unlabelled code keeps its own row. ``counts`` has payment_type and trips."""
    return (
        counts.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(F.sum("trips").alias("total_payment"))
        .select(payment_label("payment_type").alias("payment_type"), "total_payment")
    )


def passenger_report(counts: DataFrame, labels: tuple[str, ...] = tuple(f.label for f in FLEETS)) -> DataFrame:
    """Trips per fleet (a row count, not a passenger sum), one row per fleet
    even when a fleet has no trips: a global aggregate always yields a row."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("taxi_type") == label, F.col("trips"))), F.lit(0)).cast("bigint").alias(f"c{i}")
        for i, label in enumerate(labels)
    ]
    stacked = ", ".join(f"c{i}, '{label}'" for i, label in enumerate(labels))
    return counts.agg(*sums).select(
        F.expr(f"stack({len(labels)}, {stacked}) as (total_passenger, taxi_type)")
    )


def pickup_span_report(counts: DataFrame) -> DataFrame:
    """Trips per fleet and three-hour pickup span, ordered by timeslot.
    ``counts`` has taxi_type, hour and trips."""
    return (
        counts.where(F.col("hour").isNotNull())
        .groupBy("taxi_type", hour_span("hour").alias("span"))
        .agg(F.sum("trips").alias("total"))
        .select("span", "total", "taxi_type", span_start("span").alias("timeslot"))
        .orderBy("timeslot", "taxi_type")
    )


def month_span_report(counts: DataFrame) -> DataFrame:
    """Trips per fleet and month of year, both years together, ordered by month."""
    return (
        counts.where(F.col("month").isNotNull())
        .groupBy("taxi_type", "month")
        .agg(F.sum("trips").alias("count"))
        .select(month_name("month").alias("span"), "count", "month", "taxi_type")
        .orderBy("month", "taxi_type")
    )


def trip_rows(facts: DataFrame) -> DataFrame:
    """Each trip as a count of one, so the report functions accept raw facts."""
    return facts.select(
        "taxi_type",
        "year",
        "month",
        F.hour("pickup_datetime").alias("hour"),
        "payment_type",
        F.lit(1).cast("bigint").alias("trips"),
    )


REPORT_BUILDERS = {
    "payment_method_type": payment_method_report,
    "passenger_taxi_type": passenger_report,
    "pickup_time_span_taxi_type": pickup_span_report,
    "trip_month_span_taxi_type": month_span_report,
}

COUNT_COLUMN = {
    "payment_method_type": "total_payment",
    "passenger_taxi_type": "total_passenger",
    "pickup_time_span_taxi_type": "total",
    "trip_month_span_taxi_type": "count",
}

ORDER_BY = {
    "pickup_time_span_taxi_type": ("timeslot", "taxi_type"),
    "trip_month_span_taxi_type": ("month", "taxi_type"),
}


def read_report(spark: SparkSession, table_root: str, name: str, version: int | None = None) -> DataFrame:
    df = snapshots.read_version(spark, table_root, version)
    order = ORDER_BY.get(name)
    return df.orderBy(*order) if order else df


def publish_report(spark: SparkSession, report: DataFrame, name: str, refined_root: str) -> DataFrame:
    """Publish one report as a new version and return it read back."""
    table_root = f"{refined_root.rstrip('/')}/{name}"
    version = snapshots.publish(report.coalesce(1), table_root, manifest=True)
    return read_report(spark, table_root, name, version)


def _report_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        report = REPORT_BUILDERS[name](count_cube(in_years(trip_facts(spark, source_dir))))
        return publish_report(spark, report, name, f"{new_lake(spark, 'refined')}/refined")

    job.__name__ = name
    job.__doc__ = f"Compute the refined table {name} over 2019-2020 trips and publish it."
    return job


payment_method_type = _report_job("payment_method_type")
passenger_taxi_type = _report_job("passenger_taxi_type")
pickup_time_span_taxi_type = _report_job("pickup_time_span_taxi_type")
trip_month_span_taxi_type = _report_job("trip_month_span_taxi_type")


def trip_count_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips by fleet, pickup year, month, hour and payment code, all years."""
    return count_cube(trip_facts(spark, source_dir))


def refresh_from_facts(spark: SparkSession, facts: DataFrame, refined_root: str) -> DataFrame:
    """Compute the cube of 2019-2020 trips once and publish the four reports from it."""
    return publish_reports(spark, count_cube(in_years(facts)), refined_root)


def publish_reports(spark: SparkSession, cube: DataFrame, refined_root: str) -> DataFrame:
    """Derive the four reports from trip counts, publish each as a new version with a
    manifest, and summarise what was published.

    Any failure raises; nothing is reported as published after an error.
    """
    cube = cube.persist()

    def publish_one(name: str) -> tuple[str, str, int]:
        table_root = f"{refined_root.rstrip('/')}/{name}"
        report = REPORT_BUILDERS[name](cube).coalesce(1)
        return name, table_root, snapshots.publish(report, table_root, manifest=True)

    try:
        cube.count()
        # The four tables are independent small jobs; Spark runs them side by
        # side. result() re-raises the first failure, so an error stops the refresh.
        with ThreadPoolExecutor(max_workers=len(REFINED_TABLES)) as pool:
            summary = [f.result() for f in [pool.submit(publish_one, n) for n in REFINED_TABLES]]
    finally:
        cube.unpersist()
    parts = []
    for name, table_root, version in summary:
        published = snapshots.read_version(spark, table_root, version)
        parts.append(
            published.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(COUNT_COLUMN[name]), F.lit(0)).cast("bigint").alias("trips"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def refresh_refined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the four refined reports over standardised trips of both fleets."""
    root = new_lake(spark, "refined")
    return refresh_from_facts(spark, trip_facts(spark, source_dir), f"{root}/refined")


def report_consistency(facts: DataFrame, labels: tuple[str, ...] = tuple(f.label for f in FLEETS)) -> DataFrame:
    """Per fleet: the trips each report counts, and whether they agree.

    One global aggregate over the report years computes, for every fleet,
    what each report sums: all rows (passenger_taxi_type), rows with an hour
    (the span report), rows with a month (the month report) and rows without
    a payment code. A global aggregate always yields its row, so a fleet
    without trips still gets a row of zeros."""
    rows = in_years(facts)
    measures = {
        "trips": F.lit(True),
        "span_trips": F.hour("pickup_datetime").isNotNull(),
        "month_trips": F.col("month").isNotNull(),
        "null_payment_trips": F.col("payment_type").isNull(),
    }
    sums = [
        F.count_if((F.col("taxi_type") == label) & condition).alias(f"{name}_{i}")
        for i, label in enumerate(labels)
        for name, condition in measures.items()
    ]
    per_fleet = ", ".join(
        f"'{label}', " + ", ".join(f"{name}_{i}" for name in measures) for i, label in enumerate(labels)
    )
    stacked = rows.agg(*sums).select(
        F.expr(f"stack({len(labels)}, {per_fleet}) as (taxi_type, {', '.join(measures)})")
    )
    return stacked.withColumn(
        "consistent",
        (F.col("trips") == F.col("span_trips")) & (F.col("trips") == F.col("month_trips")),
    )


def report_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check per fleet that the refined reports count the same 2019-2020 trips."""
    return report_consistency(trip_facts(spark, source_dir))


_IN_YEARS_SQL = "SELECT * FROM trips WHERE year IN (2019, 2020)"

PAYMENT_METHOD_TYPE_SQL = TRIP_FACTS_SQL + f"""
SELECT CASE code WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Other' END AS payment_type,
       total_payment
FROM (SELECT payment_type AS code, CAST(count(*) AS BIGINT) AS total_payment
      FROM ({_IN_YEARS_SQL}) WHERE payment_type IS NOT NULL GROUP BY 1)
"""

PASSENGER_TAXI_TYPE_SQL = TRIP_FACTS_SQL + f"""
SELECT CAST(count(t.taxi_type) AS BIGINT) AS total_passenger, f.taxi_type
FROM (VALUES ('Green'), ('Yellow')) f(taxi_type)
LEFT JOIN ({_IN_YEARS_SQL}) t ON t.taxi_type = f.taxi_type
GROUP BY f.taxi_type
"""

_SPAN_SQL = "lpad(CAST(hour - hour % 3 AS VARCHAR), 2, '0') || '-' || lpad(CAST(hour - hour % 3 + 2 AS VARCHAR), 2, '0')"

PICKUP_TIME_SPAN_TAXI_TYPE_SQL = TRIP_FACTS_SQL + f"""
SELECT span, total, taxi_type, substr(span, 1, 2) AS timeslot
FROM (SELECT {_SPAN_SQL} AS span, CAST(count(*) AS BIGINT) AS total, taxi_type
      FROM ({_IN_YEARS_SQL}) GROUP BY taxi_type, 1)
ORDER BY timeslot
"""

TRIP_MONTH_SPAN_TAXI_TYPE_SQL = TRIP_FACTS_SQL + f"""
SELECT monthname(make_date(2000, month, 1)) AS span, count, month, taxi_type
FROM (SELECT month, taxi_type, CAST(count(*) AS BIGINT) AS count
      FROM ({_IN_YEARS_SQL}) GROUP BY month, taxi_type)
ORDER BY month
"""

TRIP_COUNT_CUBE_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, year, month, hour, payment_type, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY 1, 2, 3, 4, 5
"""

REFRESH_REFINED_SQL = TRIP_FACTS_SQL + f"""
, y AS ({_IN_YEARS_SQL}),
pm AS (SELECT payment_type, count(*) AS n FROM y WHERE payment_type IS NOT NULL GROUP BY 1),
sp AS (SELECT taxi_type, hour - hour % 3 AS lo, count(*) AS n FROM y GROUP BY 1, 2),
mo AS (SELECT taxi_type, month, count(*) AS n FROM y GROUP BY 1, 2)
SELECT 'payment_method_type' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS trips FROM pm
UNION ALL SELECT 'passenger_taxi_type', 2, CAST(count(*) AS BIGINT) FROM y
UNION ALL SELECT 'pickup_time_span_taxi_type', CAST(count(*) AS BIGINT), CAST(coalesce(sum(n), 0) AS BIGINT) FROM sp
UNION ALL SELECT 'trip_month_span_taxi_type', CAST(count(*) AS BIGINT), CAST(coalesce(sum(n), 0) AS BIGINT) FROM mo
"""

REPORT_CONSISTENCY_CHECK_SQL = TRIP_FACTS_SQL + f"""
SELECT f.taxi_type, CAST(count(t.taxi_type) AS BIGINT) AS trips,
       CAST(count(t.hour) AS BIGINT) AS span_trips, CAST(count(t.month) AS BIGINT) AS month_trips,
       CAST(count(t.taxi_type) FILTER (WHERE t.payment_type IS NULL) AS BIGINT) AS null_payment_trips,
       true AS consistent
FROM (VALUES ('Green'), ('Yellow')) f(taxi_type)
LEFT JOIN ({_IN_YEARS_SQL}) t ON t.taxi_type = f.taxi_type
GROUP BY f.taxi_type
"""
