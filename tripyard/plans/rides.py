"""How trips lie in time beside each other: cabs under way at once, and rides that could have been shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.plans.sizing import equal_rows_together
from tripyard.sources.trips import trip_facts

#: Seconds between two pickups whose riders would share a cab.
PATIENCE_SECONDS = 300
#: Location ids that stand for unknown zones.
UNKNOWN_ZONES = (264, 265)


def busiest_moments(trips: DataFrame) -> DataFrame:
    """Trips under way at the busiest moment of each fleet's day, and the hours driven that day.

    A trip is under way from its pickup until just before its drop-off, on every day
    between them; trips without a later drop-off are left out. Pickups and drop-offs are
    summed by moment first, so a day's running total passes over its moments, not its trips."""
    known = trips.select("taxi_type", "pickup_datetime", "dropoff_datetime").where("dropoff_datetime > pickup_datetime")
    last = F.expr("to_date(dropoff_datetime - INTERVAL '0.000001' SECOND)")
    days = known.withColumn("day", F.explode(F.sequence(F.to_date("pickup_datetime"), last)))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    spans = days.select(
        "taxi_type", "day",
        F.greatest("pickup_datetime", midnight).alias("begin"), F.least("dropoff_datetime", next_midnight).alias("end"),
    )
    hours = F.expr("timestampdiff(MICROSECOND, begin, end)") / F.lit(3.6e9)
    begins = F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), hours.alias("hours"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0.0).alias("hours"))
    changes = spans.select("taxi_type", "day", F.inline(F.array(begins, ends))).where(F.col("at") < next_midnight)
    moments = changes.groupBy("taxi_type", "day", "at").agg(F.sum("change").alias("change"), F.sum("hours").alias("hours"))
    running = F.sum("change").over(Window.partitionBy("taxi_type", "day").orderBy("at"))
    # the smallest of (-trips, moment) is the earliest moment with the most trips
    fewest = F.min(F.struct((-F.col("running")).alias("trips"), "at")).alias("peak")
    found = moments.withColumn("running", running).groupBy("taxi_type", "day").agg(fewest, F.sum("hours").alias("trip_hours"))
    return found.select("taxi_type", "day", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.at").alias("peak_at"), "trip_hours")


def trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet and day: most trips under way at once, when that was first so, and hours driven."""
    return busiest_moments(trip_facts(spark, source_dir))


def _runs(times: DataFrame, keys: list[str]) -> DataFrame:
    """Join spans (first, last, trips) that follow each other within PATIENCE_SECONDS among equal keys."""
    window = Window.partitionBy(*keys).orderBy("first")
    apart = F.col("first") > F.lag("last").over(window) + F.expr(f"INTERVAL {PATIENCE_SECONDS} SECONDS")
    marked = times.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    marked = marked.withColumn("run", F.sum("apart").over(window))
    return marked.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")).drop("run")


def pairs_to_share(trips: DataFrame) -> DataFrame:
    """Per fleet and pair of zones: trips, and the most pairs of them that could have shared a cab.

    Records of one vendor with the same times and zones are one trip. Trips that follow
    each other closely form a run, and every second trip of a run can ride with the one
    before, so a run of n trips has n / 2 pairs, and no other choice has more. Runs are
    found within each day first, and then joined across midnights; a day has few runs,
    however many trips a pair of zones has."""
    zones = ["taxi_type", "pickup_location_id", "dropoff_location_id"]
    known = trips.where(F.col("pickup_datetime").isNotNull())
    for zone in zones[1:]:
        known = known.where(F.col(zone).isNotNull() & ~F.col(zone).isin(*UNKNOWN_ZONES))
    one = equal_rows_together(known.select(*zones, "vendor_id", "pickup_datetime", "dropoff_datetime")).distinct()
    moments = one.groupBy(*zones, F.col("pickup_datetime").alias("first")).agg(F.count(F.lit(1)).alias("trips"))
    moments = moments.withColumns({"last": F.col("first"), "day": F.to_date("first")})
    runs = _runs(_runs(moments, [*zones, "day"]), zones)
    return runs.groupBy(*zones).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))


def shareable_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many cab rides sharing could have saved between each two zones."""
    return pairs_to_share(trip_facts(spark, source_dir))


TRIPS_IN_PROGRESS_SQL = """
WITH trips AS (
  SELECT 'Green' AS taxi_type, lpep_pickup_datetime AS b, lpep_dropoff_datetime AS e FROM green_trip_records
  UNION ALL
  SELECT 'Yellow', tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trip_records
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', b)::TIMESTAMP, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
  FROM trips WHERE e > b
), spans AS (
  SELECT taxi_type, d, greatest(b, d) AS b, least(e, d + INTERVAL 1 DAY) AS e FROM days
), changes AS (
  SELECT taxi_type, d, b AS moment, 1 AS n FROM spans
  UNION ALL
  SELECT taxi_type, d, e, -1 FROM spans WHERE e < d + INTERVAL 1 DAY
), running AS (
  SELECT taxi_type, d, moment, sum(sum(n)) OVER (PARTITION BY taxi_type, d ORDER BY moment) AS n
  FROM changes GROUP BY taxi_type, d, moment
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type, d ORDER BY n DESC, moment) AS place FROM running
), hours AS (
  SELECT taxi_type, d, sum(date_diff('microsecond', b, e) / 3.6e9) AS trip_hours FROM spans GROUP BY taxi_type, d
)
SELECT taxi_type, CAST(d AS DATE) AS day, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at, trip_hours
FROM ranked JOIN hours USING (taxi_type, d) WHERE place = 1
"""

SHAREABLE_TRIPS_SQL = """
WITH trips AS (
  SELECT 'Green' AS taxi_type, VendorID, PULocationID, DOLocationID, lpep_pickup_datetime AS b, lpep_dropoff_datetime AS e
  FROM green_trip_records
  UNION
  SELECT 'Yellow', VendorID, PULocationID, DOLocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trip_records
), known AS (
  SELECT * FROM trips WHERE b IS NOT NULL AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)
), gaps AS (
  SELECT *, date_diff('microsecond', lag(b) OVER w, b) > 300000000 AS apart FROM known
  WINDOW w AS (PARTITION BY taxi_type, PULocationID, DOLocationID ORDER BY b)
), runs AS (
  SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (
    PARTITION BY taxi_type, PULocationID, DOLocationID ORDER BY b RANGE UNBOUNDED PRECEDING) AS run FROM gaps
), sizes AS (
  SELECT taxi_type, PULocationID, DOLocationID, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT taxi_type, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), CAST(sum(n) AS BIGINT), CAST(sum(n // 2) AS BIGINT)
FROM sizes GROUP BY 1, 2, 3
"""
