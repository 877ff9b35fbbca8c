"""Data-quality jobs over raw trip files and the zone lookup text.

Exact repeats are found by grouping on every raw column (nulls group
together and so do NaNs, which is what "equal" means here); the grouping
deals rows by their values, so one huge file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS, YELLOW, Fleet
from tripyard.functions import file_month, file_year
from tripyard.plans import publish as snapshots
from tripyard.plans.sizing import equal_rows_together
from tripyard.plans.trusted import PARTITION_COLUMNS, trusted_root, write_trusted
from tripyard.session import new_lake, total_bytes
from tripyard.sources.trips import raw_trips, read_table, standardized_fleet, trip_facts
from tripyard.sources.sql import TRIP_FACTS_SQL, ZONES_SQL
from tripyard.sources.zones import ZONE_FIELDS, split_zone_lines
from tripyard.functions import csv_value


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_rows_per_file(raw: DataFrame) -> DataFrame:
    """source_file, rows and distinct_rows of one fleet's raw records."""
    copies = equal_rows_together(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def repeated_records(raws: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for label, raw in raws.items():
        per_file = distinct_rows_per_file(raw).withColumn("taxi_type", F.lit(label))
        parts.append(per_file)
    return (
        _union(parts)
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("extra_copies") > 0)
        .select("taxi_type", "source_file", "rows", "distinct_rows", "extra_copies")
    )


def duplicate_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated raw records per fleet and monthly file."""
    return repeated_records({f.label: raw_trips(spark, source_dir, f) for f in FLEETS})


def file_profile(raw: DataFrame, fleet: Fleet) -> DataFrame:
    """Quality counts per file from a single scan.

    Rows are first collapsed to distinct raw rows with their number of
    copies; every count is then a sum of copies over the
    distinct rows that meet its condition, and repeats are rows minus
    distinct rows."""
    copies = equal_rows_together(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    std = standardized_fleet(copies, fleet, keep=("_copies",))
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    outside = pickup.isNotNull() & (
        (F.col("year") != file_year("source_file")) | (F.col("month") != file_month("source_file"))
    )

    def copies_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0)).cast("bigint")

    return (
        std.groupBy("source_file")
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            copies_where(pickup.isNull()).alias("null_pickup"),
            copies_where(pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup)).alias("dropoff_before_pickup"),
            copies_where(F.col("trip_distance") == 0).alias("zero_distance"),
            copies_where(F.col("total_amount") < 0).alias("negative_total"),
            copies_where(F.col("payment_type").isNull()).alias("null_payment"),
            copies_where(outside).alias("outside_file_month"),
            (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        )
        .withColumn("taxi_type", F.lit(fleet.label))
    )


def trip_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw monthly file: rows, missing and impossible values, repeats."""
    parts = [file_profile(raw_trips(spark, source_dir, f), f) for f in FLEETS]
    return _union(parts).select(
        "taxi_type", "source_file", "rows", "null_pickup", "dropoff_before_pickup", "zero_distance",
        "negative_total", "null_payment", "outside_file_month", "repeated_rows",
    )


def late_records(facts: DataFrame) -> DataFrame:
    fy, fm = file_year("source_file"), file_month("source_file")
    rows = facts.where(F.col("pickup_datetime").isNotNull()).select(
        "taxi_type",
        "source_file",
        F.col("year").alias("pickup_year"),
        F.col("month").alias("pickup_month"),
    )
    counted = rows.groupBy("taxi_type", "source_file", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("rows")
    )
    late = (fy * 12 + fm) - (F.col("pickup_year") * 12 + F.col("pickup_month"))
    return (
        counted.withColumn("months_late", late.cast("int"))
        .where(F.col("months_late") != 0)
        .select("taxi_type", "source_file", "pickup_year", "pickup_month", "months_late", "rows")
    )


def late_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip records delivered in a file of another month, and by how many months."""
    return late_records(trip_facts(spark, source_dir))


def stray_partitions(facts: DataFrame) -> DataFrame:
    """Partitions (fleet, pickup year and month) that no file of the fleet is
    named for, from one scan.

    Trips are counted per partition and file; a window over those few rows
    per fleet gathers the fleet's file months, so no second pass over the
    trips is needed. The partition of null pickups always qualifies."""
    per_file = facts.groupBy("taxi_type", "year", "month", "source_file").agg(F.count(F.lit(1)).alias("n"))
    file_index = file_year("source_file") * 12 + file_month("source_file")
    fleet = Window.partitionBy("taxi_type")
    with_months = per_file.withColumn("_file_months", F.collect_set(file_index).over(fleet))
    partitions = with_months.groupBy("taxi_type", "year", "month").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("source_files"),
        F.first("_file_months").alias("_file_months"),
    )
    own_file = F.array_contains("_file_months", F.col("year") * 12 + F.col("month"))
    return partitions.where(~F.coalesce(own_file, F.lit(False))).select(
        "taxi_type", "year", "month", "trips", "source_files"
    )


def stray_pickup_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted partitions that exist only through stray, late or missing pickup times."""
    return stray_partitions(trip_facts(spark, source_dir))


def dedupe_yellow_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised yellow trips with one copy of each exactly repeated record."""
    return equal_rows_together(standardized_fleet(raw_trips(spark, source_dir, YELLOW), YELLOW)).distinct()


# --- quarantine ------------------------------------------------------------

QUARANTINE_RULES = (
    "null_pickup",
    "dropoff_before_pickup",
    "far_from_file_month",
    "negative_total",
    "distance_over_1000",
    "unknown_zone",
)

# Location ids a trip may reference.
KNOWN_ZONE_RANGE = (1, 265)


def rule_breaches(std: DataFrame) -> DataFrame:
    """Standardised trips with ``reasons``: the broken rules' names in rule order."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    months_away = F.abs(
        (F.col("year") * 12 + F.col("month")) - (file_year("source_file") * 12 + file_month("source_file"))
    )
    lo, hi = KNOWN_ZONE_RANGE

    def unknown(column: str):
        c = F.col(column)
        return c.isNull() | (c < lo) | (c > hi)

    checks = {
        "null_pickup": pickup.isNull(),
        "dropoff_before_pickup": dropoff < pickup,
        "far_from_file_month": pickup.isNotNull() & (months_away > 1),
        "negative_total": F.col("total_amount") < 0,
        "distance_over_1000": F.col("trip_distance") > 1000,
        "unknown_zone": unknown("pickup_location_id") | unknown("dropoff_location_id"),
    }
    flags = [F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in QUARANTINE_RULES]
    return std.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull()))


QUARANTINE_COLUMNS = (
    "taxi_type", "source_file", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "trip_distance", "total_amount", "reasons",
)


def split_checked(spark: SparkSession, source_dir: str, lake_root: str) -> DataFrame:
    """Write every fleet's valid trips to its trusted table and the others, with
    their reasons, to ``quarantine/{table}``; return the quarantined rows."""
    parts = []
    for fleet in FLEETS:
        checked = rule_breaches(standardized_fleet(raw_trips(spark, source_dir, fleet), fleet))
        input_bytes = total_bytes(spark, [fleet.raw_path(source_dir)])
        write_trusted(checked.where(F.size("reasons") == 0).drop("reasons"), trusted_root(lake_root, fleet), input_bytes)
        root = f"{lake_root}/quarantine/{fleet.contract}"
        version = snapshots.publish(checked.where(F.size("reasons") > 0), root, PARTITION_COLUMNS)
        # With the schema given, a version without rows can be read too.
        quarantined = spark.read.schema(checked.schema).parquet(snapshots.version_path(root, version))
        parts.append(quarantined.withColumn("taxi_type", F.lit(fleet.label)).select(*QUARANTINE_COLUMNS))
    return _union(parts)


def quarantine_invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split standardised trips into valid and quarantined rows; return the quarantined ones."""
    return split_checked(spark, source_dir, new_lake(spark, "quarantine"))


# --- zone lookup rejects ---------------------------------------------------

def zone_rejects(lines: DataFrame) -> DataFrame:
    split = split_zone_lines(lines)
    values = [csv_value(F.try_element_at("fields", F.lit(i + 1))) for i in range(len(ZONE_FIELDS))]
    location = values[0].try_cast("int")
    typed = split.withColumn("_id", location)
    repeated = (
        typed.where(~F.col("blank") & F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") > 1)
        .select("_id", F.lit(True).alias("_repeated"))
    )
    flagged = typed.join(repeated, "_id", "left")
    n = F.size("fields")

    def empty(v):
        return v.isNull() | (v == "")

    reasons = {
        "bad_id": F.col("_id").isNull(),
        "too_few_fields": n < 4,
        "too_many_fields": n > 4,
        "empty_field": empty(values[1]) | empty(values[2]) | empty(values[3]),
        "duplicate_id": F.col("_repeated").isNotNull(),
    }
    listed = F.when(F.col("blank"), F.array(F.lit("empty_line"))).otherwise(
        F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in reasons.items()]), lambda x: x.isNotNull())
    )
    return flagged.select("line_no", "line", F.explode(listed).alias("reason"))


def zone_lookup_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone lookup lines that are empty, malformed, incomplete or repeat an id."""
    return zone_rejects(read_table(spark, source_dir, "zone_lookup_csv"))


_FILE_YEAR_SQL = "TRY_CAST(regexp_extract(source_file, 'trip_(\\d{4})_(\\d{2})\\.parquet$', 1) AS INTEGER)"
_FILE_MONTH_SQL = "TRY_CAST(regexp_extract(source_file, 'trip_(\\d{4})_(\\d{2})\\.parquet$', 2) AS INTEGER)"

_COPIES_SQL = """
copies AS (
  SELECT 'Green' AS taxi_type, source_file, c FROM (SELECT *, count(*) AS c FROM green_trip_records GROUP BY ALL)
  UNION ALL
  SELECT 'Yellow', source_file, c FROM (SELECT *, count(*) AS c FROM yellow_trip_records GROUP BY ALL)
),
per_file AS (
  SELECT taxi_type, source_file, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
  FROM copies GROUP BY 1, 2
)
"""

DUPLICATE_TRIP_RECORDS_SQL = "WITH " + _COPIES_SQL + """
SELECT taxi_type, source_file, rows, distinct_rows, rows - distinct_rows AS extra_copies
FROM per_file WHERE rows > distinct_rows
"""

TRIP_QUALITY_PROFILE_SQL = TRIP_FACTS_SQL + ", " + _COPIES_SQL + f"""
SELECT t.taxi_type, t.source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS null_pickup,
       CAST(count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) AS dropoff_before_pickup,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total,
       CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_payment,
       CAST(count(*) FILTER (WHERE pickup_datetime IS NOT NULL
             AND (year <> {_FILE_YEAR_SQL.replace("source_file", "t.source_file")}
                  OR month <> {_FILE_MONTH_SQL.replace("source_file", "t.source_file")})) AS BIGINT)
         AS outside_file_month,
       max(p.rows - p.distinct_rows) AS repeated_rows
FROM trips t JOIN per_file p ON p.taxi_type = t.taxi_type AND p.source_file = t.source_file
GROUP BY 1, 2
"""

LATE_TRIP_RECORDS_SQL = TRIP_FACTS_SQL + f"""
SELECT taxi_type, source_file, year AS pickup_year, month AS pickup_month,
       CAST(({_FILE_YEAR_SQL} * 12 + {_FILE_MONTH_SQL}) - (year * 12 + month) AS INTEGER) AS months_late,
       CAST(count(*) AS BIGINT) AS rows
FROM trips
WHERE pickup_datetime IS NOT NULL AND ({_FILE_YEAR_SQL} * 12 + {_FILE_MONTH_SQL}) <> (year * 12 + month)
GROUP BY 1, 2, 3, 4, 5
"""

STRAY_PICKUP_PARTITIONS_SQL = TRIP_FACTS_SQL + f"""
, fm AS (SELECT DISTINCT taxi_type, {_FILE_YEAR_SQL} AS year, {_FILE_MONTH_SQL} AS month FROM trips)
SELECT taxi_type, year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(DISTINCT source_file) AS BIGINT) AS source_files
FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM fm WHERE fm.taxi_type = t.taxi_type AND fm.year = t.year AND fm.month = t.month)
GROUP BY 1, 2, 3
"""

DEDUPE_YELLOW_TRIPS_SQL = """
SELECT DISTINCT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID AS rate_code_id,
       store_and_fwd_flag, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       TRY_CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, source_file,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM yellow_trip_records
"""

QUARANTINE_INVALID_TRIPS_SQL = TRIP_FACTS_SQL + f"""
, checked AS (
  SELECT taxi_type, source_file, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
         trip_distance, total_amount,
         list_filter([
           CASE WHEN pickup_datetime IS NULL THEN 'null_pickup' END,
           CASE WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup' END,
           CASE WHEN pickup_datetime IS NOT NULL
                 AND abs((year * 12 + month) - ({_FILE_YEAR_SQL} * 12 + {_FILE_MONTH_SQL})) > 1
                THEN 'far_from_file_month' END,
           CASE WHEN total_amount < 0 THEN 'negative_total' END,
           CASE WHEN trip_distance > 1000 THEN 'distance_over_1000' END,
           CASE WHEN pickup_location_id IS NULL OR pickup_location_id NOT BETWEEN 1 AND 265
                  OR dropoff_location_id IS NULL OR dropoff_location_id NOT BETWEEN 1 AND 265
                THEN 'unknown_zone' END], lambda x: x IS NOT NULL) AS reasons
  FROM trips
)
SELECT * FROM checked WHERE len(reasons) > 0
"""

ZONE_LOOKUP_REJECTS_SQL = "WITH " + ZONES_SQL + """
, lines AS (
  SELECT line_no, line, trim(line, ' ') = '' AS blank,
         regexp_extract_all(line, '(?:^|,)((?:[^,"]|"(?:[^"]|"")*")*)', 1) AS f
  FROM zone_lookup_csv WHERE line_no <> 1
),
vals AS (
  SELECT line_no, line, blank, len(f) AS n,
         [CASE WHEN x = '' THEN NULL
               ELSE replace(regexp_replace(x, '"((?:[^"]|"")*)"', '\\1', 'g'), '""', '"') END
          FOR x IN f] AS v
  FROM lines
),
ids AS (SELECT *, TRY_CAST(v[1] AS INTEGER) AS id FROM vals),
dup AS (SELECT id FROM ids WHERE NOT blank AND id IS NOT NULL GROUP BY id HAVING count(*) > 1),
reasons AS (
  SELECT line_no, line,
         CASE WHEN blank THEN ['empty_line'] ELSE list_filter([
           CASE WHEN id IS NULL THEN 'bad_id' END,
           CASE WHEN n < 4 THEN 'too_few_fields' END,
           CASE WHEN n > 4 THEN 'too_many_fields' END,
           CASE WHEN coalesce(v[2], '') = '' OR coalesce(v[3], '') = '' OR coalesce(v[4], '') = ''
                THEN 'empty_field' END,
           CASE WHEN id IN (SELECT id FROM dup) THEN 'duplicate_id' END], lambda x: x IS NOT NULL) END AS r
  FROM ids
)
SELECT line_no, line, unnest(r) AS reason FROM reasons
"""


# --- fare components -------------------------------------------------------

# Charges that make up total_amount, per fleet (raw column names).
FARE_COMPONENTS = {
    "green": ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "congestion_surcharge"),
    "yellow": ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "congestion_surcharge", "airport_fee"),
}

# Largest difference, in whole cents, still treated as rounding.
FARE_TOLERANCE_CENTS = 1


def fare_mismatches(raw: DataFrame, fleet: Fleet) -> DataFrame:
    """Per file: rows with a total, rows whose total differs from the sum of
    its charges (a missing charge counts as zero) by more than the tolerance,
    and the largest such difference."""
    present = [c for c in FARE_COMPONENTS[fleet.name] if c in raw.columns]
    charges = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in present), F.lit(0.0))
    difference = F.abs(F.col("total_amount") - charges)
    differs = F.round(difference * 100) > FARE_TOLERANCE_CENTS
    return (
        raw.where(F.col("total_amount").isNotNull())
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(differs).alias("mismatched_rows"),
            F.max(F.when(differs, difference)).alias("max_difference"),
        )
        .withColumn("taxi_type", F.lit(fleet.label))
        .select("taxi_type", "source_file", "rows", "mismatched_rows", "max_difference")
    )


def fare_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet and monthly file: trips whose total is not the sum of its charges."""
    return _union([fare_mismatches(raw_trips(spark, source_dir, f), f) for f in FLEETS])


def _fare_sql(table: str, label: str, components: tuple[str, ...]) -> str:
    charges = " + ".join(f"coalesce({c}, 0)" for c in components)
    return f"""
SELECT '{label}' AS taxi_type, source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE round(abs(total_amount - ({charges})) * 100) > {FARE_TOLERANCE_CENTS}) AS BIGINT)
         AS mismatched_rows,
       max(abs(total_amount - ({charges}))) FILTER (WHERE round(abs(total_amount - ({charges})) * 100) > {FARE_TOLERANCE_CENTS})
         AS max_difference
FROM {table} WHERE total_amount IS NOT NULL GROUP BY source_file"""


FARE_TOTAL_MISMATCHES_SQL = (
    _fare_sql("green_trip_records", "Green", FARE_COMPONENTS["green"])
    + "\nUNION ALL"
    + _fare_sql("yellow_trip_records", "Yellow", FARE_COMPONENTS["yellow"])
)
