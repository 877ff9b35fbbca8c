"""Analyst reports over the raw trip records of both fleets.

Each job reads only the columns it needs (Catalyst prunes both fleet scans
through the union), aggregates with map-side partial aggregation before any
shuffle, and joins the zone lookup only after aggregating, when both sides are
bounded by the number of zones. Hot zones and months therefore never land in
a single task: partial aggregates are combined, not raw rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions import distance_band, minutes_between, payment_label
from tripyard.sources.sql import TRIP_FACTS_SQL, ZONES_SQL
from tripyard.fleets import FLEETS
from tripyard.sources.trips import raw_trips, read_table, standardized_fleet, tagged, trip_facts
from tripyard.sources.zones import parse_zone_lines, zone_attributes


def _has_pickup():
    return F.col("pickup_datetime").isNotNull()


def zones_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone attributes per location id from the lookup text of a source folder."""
    return zone_attributes(parse_zone_lines(read_table(spark, source_dir, "zone_lookup_csv")))


# --- zones -----------------------------------------------------------------

def pickup_zone_totals(facts: DataFrame, zones: DataFrame) -> DataFrame:
    counts = facts.groupBy("taxi_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")
    )
    named = counts.join(
        zones.select(F.col("location_id").alias("pickup_location_id"), "borough", "zone"),
        "pickup_location_id",
        "left",
    )
    return named.select("taxi_type", "pickup_location_id", "borough", "zone", "trips", "total_amount")


def trips_by_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and takings per fleet and pickup zone, named from the zone lookup."""
    return pickup_zone_totals(trip_facts(spark, source_dir), zones_of(spark, source_dir))


TRIPS_BY_PICKUP_ZONE_SQL = TRIP_FACTS_SQL + "," + ZONES_SQL + """
SELECT t.taxi_type, t.pickup_location_id, z.borough, z.zone,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(t.total_amount) AS DOUBLE) AS total_amount
FROM trips t LEFT JOIN zones z ON z.location_id = t.pickup_location_id
GROUP BY t.taxi_type, t.pickup_location_id, z.borough, z.zone
"""


def borough_month_totals(facts: DataFrame, zones: DataFrame) -> DataFrame:
    per_zone = (
        facts.where(_has_pickup())
        .groupBy("taxi_type", "pickup_location_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    named = per_zone.join(
        zones.select(F.col("location_id").alias("pickup_location_id"), "borough"),
        "pickup_location_id",
        "left",
    )
    return named.groupBy("taxi_type", "borough", "year", "month").agg(
        F.sum("trips").cast("bigint").alias("trips")
    )


def trips_by_borough_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet, pickup borough and pickup month."""
    return borough_month_totals(trip_facts(spark, source_dir), zones_of(spark, source_dir))


TRIPS_BY_BOROUGH_MONTH_SQL = TRIP_FACTS_SQL + "," + ZONES_SQL + """
SELECT t.taxi_type, z.borough, t.year, t.month, CAST(count(*) AS BIGINT) AS trips
FROM trips t LEFT JOIN zones z ON z.location_id = t.pickup_location_id
WHERE t.pickup_datetime IS NOT NULL
GROUP BY t.taxi_type, z.borough, t.year, t.month
"""


def airport_totals(facts: DataFrame, zones: DataFrame) -> DataFrame:
    airports = zones.where(F.col("service_zone") == "Airports").select(
        F.col("location_id").alias("pickup_location_id")
    )
    per_zone = (
        facts.where(_has_pickup() & F.col("pickup_location_id").isNotNull())
        .groupBy("taxi_type", "pickup_location_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    )
    return (
        per_zone.join(airports, "pickup_location_id", "left_semi")
        .groupBy("taxi_type", "year", "month")
        .agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


def airport_pickup_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and takings per fleet and month for pickups in airport zones."""
    return airport_totals(trip_facts(spark, source_dir), zones_of(spark, source_dir))


AIRPORT_PICKUP_TRIPS_SQL = TRIP_FACTS_SQL + "," + ZONES_SQL + """
SELECT taxi_type, year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(total_amount) AS DOUBLE) AS total_amount
FROM trips
WHERE pickup_datetime IS NOT NULL
  AND pickup_location_id IN (SELECT location_id FROM zones WHERE service_zone = 'Airports')
GROUP BY taxi_type, year, month
"""


def unknown_zone_counts(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Both roles of every trip are counted in one scan: each row yields a
    (role, id) pair per role, which are aggregated together."""
    known = zones.select(F.col("location_id"))
    roles = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
            F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
        )
    )
    counts = (
        facts.select("taxi_type", roles.alias("r"))
        .groupBy("taxi_type", "r.role", "r.location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.join(known, "location_id", "left_anti").select("taxi_type", "role", "location_id", "trips")


def unknown_zone_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip references, per fleet and role, to location ids no lookup line defines."""
    return unknown_zone_counts(trip_facts(spark, source_dir), zones_of(spark, source_dir))


UNKNOWN_ZONE_REFERENCES_SQL = TRIP_FACTS_SQL + "," + ZONES_SQL + """
, refs AS (
  SELECT taxi_type, 'pickup' AS role, pickup_location_id AS location_id FROM trips
  UNION ALL
  SELECT taxi_type, 'dropoff', dropoff_location_id FROM trips
)
SELECT taxi_type, role, location_id, CAST(count(*) AS BIGINT) AS trips
FROM refs
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM zones)
GROUP BY taxi_type, role, location_id
"""


def borough_flow_counts(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and miles per fleet, pickup borough and drop-off borough.

    Trips are first counted per zone pair (bounded by the zone domain), then
    both ends are named from the lookup and regrouped by borough."""
    pairs = facts.groupBy("taxi_type", "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("miles")
    )
    boroughs = zones.select("location_id", "borough")
    named = pairs.join(
        boroughs.withColumnRenamed("location_id", "pickup_location_id").withColumnRenamed("borough", "pickup_borough"),
        "pickup_location_id",
        "left",
    ).join(
        boroughs.withColumnRenamed("location_id", "dropoff_location_id").withColumnRenamed("borough", "dropoff_borough"),
        "dropoff_location_id",
        "left",
    )
    return named.groupBy("taxi_type", "pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("miles").alias("miles")
    )


def borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and miles between pickup and drop-off boroughs, per fleet."""
    return borough_flow_counts(trip_facts(spark, source_dir), zones_of(spark, source_dir))


BOROUGH_FLOWS_SQL = TRIP_FACTS_SQL + "," + ZONES_SQL + """
SELECT t.taxi_type, p.borough AS pickup_borough, d.borough AS dropoff_borough,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(t.trip_distance) AS DOUBLE) AS miles
FROM trips t
LEFT JOIN zones p ON p.location_id = t.pickup_location_id
LEFT JOIN zones d ON d.location_id = t.dropoff_location_id
GROUP BY 1, 2, 3
"""


# --- time ------------------------------------------------------------------

def daily_totals(facts: DataFrame) -> DataFrame:
    return (
        facts.where(_has_pickup())
        .groupBy("taxi_type", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


def daily_trip_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and takings per fleet and calendar day of pickup."""
    return daily_totals(trip_facts(spark, source_dir))


DAILY_TRIP_VOLUME_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(total_amount) AS DOUBLE) AS total_amount
FROM trips WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""


def cumulative_daily(facts: DataFrame) -> DataFrame:
    daily = (
        facts.where(_has_pickup())
        .groupBy("taxi_type", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    running = Window.partitionBy("taxi_type").orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_trips", F.sum("trips").over(running))


def cumulative_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of each fleet's trips by pickup date.

    The window runs over one row per fleet and day (already aggregated), so its
    partitions are bounded by the calendar, not by the number of trips."""
    return cumulative_daily(trip_facts(spark, source_dir))


CUMULATIVE_DAILY_TRIPS_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY taxi_type ORDER BY pickup_date) AS BIGINT) AS running_trips
FROM (SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
"""


def weekday_hour_counts(facts: DataFrame) -> DataFrame:
    counts = (
        facts.where(_has_pickup())
        .groupBy(
            "taxi_type",
            (F.weekday("pickup_datetime") + 1).alias("weekday"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    fleet = Window.partitionBy("taxi_type")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(fleet))


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per fleet, ISO day of week (1 Monday) and hour of pickup, with shares."""
    return weekday_hour_counts(trip_facts(spark, source_dir))


WEEKDAY_HOUR_PROFILE_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, weekday, hour, trips,
       trips / sum(trips) OVER (PARTITION BY taxi_type) AS share
FROM (SELECT taxi_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, hour,
             CAST(count(*) AS BIGINT) AS trips
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
"""


def monthly_revenue_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("taxi_type", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        F.sum("total_amount").alias("total_amount"),
    )


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fares, tips and totals per fleet and pickup month, refunds included."""
    return monthly_revenue_totals(trip_facts(spark, source_dir))


MONTHLY_REVENUE_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(fare_amount) AS DOUBLE) AS fare_amount, CAST(sum(tip_amount) AS DOUBLE) AS tip_amount,
       CAST(sum(total_amount) AS DOUBLE) AS total_amount
FROM trips GROUP BY 1, 2, 3
"""


def congestion_totals(facts: DataFrame) -> DataFrame:
    return (
        facts.where(_has_pickup())
        .groupBy("taxi_type", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("congestion_surcharge") > 0).alias("surcharged_trips"),
            F.sum("congestion_surcharge").alias("congestion_surcharge"),
        )
    )


def congestion_surcharge_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surcharged trips and congestion surcharges per fleet and pickup month."""
    return congestion_totals(trip_facts(spark, source_dir))


CONGESTION_SURCHARGE_TOTALS_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE congestion_surcharge > 0) AS BIGINT) AS surcharged_trips,
       CAST(sum(congestion_surcharge) AS DOUBLE) AS congestion_surcharge
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
"""


def monthly_counts(facts: DataFrame) -> DataFrame:
    return (
        facts.where(_has_pickup())
        .groupBy("taxi_type", "year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def growth_over_previous_month(facts: DataFrame) -> DataFrame:
    """Trips per fleet and month against the calendar month before.

    The window runs over one row per fleet and month; the previous row counts
    only when it is exactly the preceding calendar month."""
    counts = monthly_counts(facts).withColumn("_idx", F.col("year") * 12 + F.col("month"))
    order = Window.partitionBy("taxi_type").orderBy("_idx")
    previous = F.when(F.lag("_idx").over(order) == F.col("_idx") - 1, F.lag("trips").over(order))
    return counts.withColumn("prev_trips", previous).select(
        "taxi_type",
        "year",
        "month",
        "trips",
        "prev_trips",
        (F.col("trips") / F.col("prev_trips") - 1).alias("growth"),
    )


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fleet's trips per pickup month against the calendar month before."""
    return growth_over_previous_month(trip_facts(spark, source_dir))


MONTHLY_GROWTH_SQL = TRIP_FACTS_SQL + """
, m AS (SELECT taxi_type, year, month, year * 12 + month - 1 AS idx, CAST(count(*) AS BIGINT) AS trips
        FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.taxi_type, a.year, a.month, a.trips, b.trips AS prev_trips,
       CAST(a.trips AS DOUBLE) / b.trips - 1 AS growth
FROM m a LEFT JOIN m b ON a.taxi_type = b.taxi_type AND b.idx = a.idx - 1
"""


def vendor_shares(facts: DataFrame) -> DataFrame:
    counts = (
        facts.where(_has_pickup())
        .groupBy("taxi_type", "year", "month", "vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    month = Window.partitionBy("taxi_type", "year", "month")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(month))


def vendor_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each vendor in each fleet's monthly trips."""
    return vendor_shares(trip_facts(spark, source_dir))


VENDOR_MONTHLY_SHARE_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, year, month, vendor_id, trips,
       trips / sum(trips) OVER (PARTITION BY taxi_type, year, month) AS share
FROM (SELECT taxi_type, year, month, vendor_id, CAST(count(*) AS BIGINT) AS trips
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4)
"""


def rollup_counts(facts: DataFrame) -> DataFrame:
    """Trips at four levels. Rows are counted once per fleet, year and month
    and only those counts are rolled up, so no trip is expanded per level."""
    monthly = facts.groupBy("taxi_type", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    grouped = monthly.rollup("taxi_type", "year", "month").agg(
        F.sum("n").cast("bigint").alias("trips"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "month")
        .when(F.col("gid") == 1, "year")
        .when(F.col("gid") == 3, "fleet")
        .otherwise("all")
    )
    return grouped.select(level.alias("level"), "taxi_type", "year", "month", "trips")


def trips_rollup_fleet_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips at fleet-year-month, fleet-year, fleet and overall levels at once."""
    return rollup_counts(trip_facts(spark, source_dir))


TRIPS_ROLLUP_FLEET_YEAR_MONTH_SQL = TRIP_FACTS_SQL + """
SELECT CASE grouping(taxi_type, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
            WHEN 3 THEN 'fleet' ELSE 'all' END AS level,
       taxi_type, year, month, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY ROLLUP (taxi_type, year, month)
"""


# --- payments and fares ----------------------------------------------------

def tip_rates(facts: DataFrame) -> DataFrame:
    sums = (
        facts.where(F.col("fare_amount") > 0)
        .groupBy("taxi_type", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("tip_amount").alias("tip_amount"),
            F.sum("fare_amount").alias("fare_amount"),
        )
    )
    return sums.select(
        "taxi_type",
        "payment_type",
        payment_label("payment_type").alias("label"),
        "trips",
        "tip_amount",
        "fare_amount",
        (F.col("tip_amount") / F.col("fare_amount")).alias("tip_rate"),
    )


def tip_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips as a share of fares per fleet and payment code."""
    return tip_rates(trip_facts(spark, source_dir))


_LABEL_SQL = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
       WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Other' END"""

TIP_RATE_BY_PAYMENT_SQL = TRIP_FACTS_SQL + f"""
SELECT taxi_type, payment_type, {_LABEL_SQL} AS label, trips, tip_amount, fare_amount,
       tip_amount / fare_amount AS tip_rate
FROM (SELECT taxi_type, payment_type, CAST(count(*) AS BIGINT) AS trips,
             CAST(sum(tip_amount) AS DOUBLE) AS tip_amount, CAST(sum(fare_amount) AS DOUBLE) AS fare_amount
      FROM trips WHERE fare_amount > 0 GROUP BY 1, 2)
"""


def payment_mix(facts: DataFrame) -> DataFrame:
    counts = facts.groupBy("taxi_type", "year", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    fleet_year = Window.partitionBy("taxi_type", "year")
    return counts.select(
        "taxi_type",
        "year",
        "payment_type",
        payment_label("payment_type").alias("label"),
        "trips",
        (F.col("trips") / F.sum("trips").over(fleet_year)).alias("share"),
    )


def payment_mix_by_fleet_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each payment code in each fleet's trips per pickup year."""
    return payment_mix(trip_facts(spark, source_dir))


PAYMENT_MIX_BY_FLEET_YEAR_SQL = TRIP_FACTS_SQL + f"""
SELECT taxi_type, year, payment_type, {_LABEL_SQL} AS label, trips,
       trips / sum(trips) OVER (PARTITION BY taxi_type, year) AS share
FROM (SELECT taxi_type, year, payment_type, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY 1, 2, 3)
"""


def unmapped_codes(facts: DataFrame) -> DataFrame:
    code = F.col("payment_type")
    return (
        facts.where(code.isNull() | ~code.between(1, 5))
        .groupBy("taxi_type", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def unmapped_payment_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose payment code has no label, per fleet and code, all years."""
    return unmapped_codes(trip_facts(spark, source_dir))


UNMAPPED_PAYMENT_CODES_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, payment_type, CAST(count(*) AS BIGINT) AS trips FROM trips
WHERE payment_type IS NULL OR payment_type NOT BETWEEN 1 AND 5 GROUP BY 1, 2
"""


def fare_per_mile(facts: DataFrame) -> DataFrame:
    sums = (
        facts.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
        .groupBy("taxi_type", F.col("rate_code_id").try_cast("int").alias("rate_code_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("fare_amount").alias("fare_amount"),
        )
    )
    return sums.withColumn("fare_per_mile", F.col("fare_amount") / F.col("miles"))


def fare_per_mile_by_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare per mile per fleet and int rate code."""
    return fare_per_mile(trip_facts(spark, source_dir))


FARE_PER_MILE_BY_RATE_CODE_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, rate_code_id, trips, miles, fare_amount, fare_amount / miles AS fare_per_mile
FROM (SELECT taxi_type, TRY_CAST(trunc(rate_code_id) AS INTEGER) AS rate_code_id,
             CAST(count(*) AS BIGINT) AS trips, CAST(sum(trip_distance) AS DOUBLE) AS miles,
             CAST(sum(fare_amount) AS DOUBLE) AS fare_amount
      FROM trips WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY 1, 2)
"""


def distance_bands(facts: DataFrame) -> DataFrame:
    return facts.groupBy("taxi_type", distance_band("trip_distance").alias("band")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )


def trip_distance_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare per fleet and trip-distance band."""
    return distance_bands(trip_facts(spark, source_dir))


TRIP_DISTANCE_BANDS_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type,
       CASE WHEN trip_distance < 0 THEN 'negative' WHEN trip_distance = 0 THEN '0'
            WHEN trip_distance <= 1 THEN '0-1' WHEN trip_distance <= 2 THEN '1-2'
            WHEN trip_distance <= 5 THEN '2-5' WHEN trip_distance <= 10 THEN '5-10'
            WHEN trip_distance <= 20 THEN '10-20' WHEN trip_distance <= 100 THEN '20-100'
            WHEN trip_distance > 100 THEN '100+' END AS band,
       CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS avg_fare
FROM trips GROUP BY 1, 2
"""


def passengers_by_year(facts: DataFrame) -> DataFrame:
    return facts.groupBy("taxi_type", "year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0.0)).try_cast("bigint").alias("passengers"),
        F.count_if(F.col("passenger_count").isNull()).alias("trips_without_count"),
    )


def total_passengers_by_fleet_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers carried (a true sum) per fleet and pickup year."""
    return passengers_by_year(trip_facts(spark, source_dir))


TOTAL_PASSENGERS_BY_FLEET_YEAR_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, year, CAST(count(*) AS BIGINT) AS trips,
       CAST(trunc(coalesce(sum(passenger_count), 0)) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS trips_without_count
FROM trips GROUP BY 1, 2
"""


# --- zones ranked ----------------------------------------------------------

def top_pairs(facts: DataFrame, k: int = 20) -> DataFrame:
    pairs = (
        facts.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("taxi_type", "pickup_location_id", "dropoff_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = Window.partitionBy("taxi_type").orderBy(
        F.col("trips").desc(), "pickup_location_id", "dropoff_location_id"
    )
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("taxi_type", "rank", "pickup_location_id", "dropoff_location_id", "trips")
    )


def top_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fleet's 20 busiest origin-destination zone pairs.

    The rank filter is planned as a window group limit, so each task keeps
    only its local top 20 per fleet before the final ranking shuffle."""
    return top_pairs(trip_facts(spark, source_dir))


TOP_OD_PAIRS_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, CAST(rank AS INTEGER) AS rank, pickup_location_id, dropoff_location_id, trips
FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type
                 ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS rank
      FROM (SELECT taxi_type, pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS trips
            FROM trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
            GROUP BY 1, 2, 3))
WHERE rank <= 20
"""


def zone_ranks(facts: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        facts.where(_has_pickup() & F.col("pickup_location_id").isNotNull())
        .groupBy("taxi_type", "year", "month", "pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    order = Window.partitionBy("taxi_type", "year", "month").orderBy(F.col("trips").desc())
    return (
        counts.withColumn("rank", F.rank().over(order))
        .where(F.col("rank") <= k)
        .select("taxi_type", "year", "month", "rank", "pickup_location_id", "trips")
    )


def zone_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten pickup-zone ranks per fleet and month; ties share a rank."""
    return zone_ranks(trip_facts(spark, source_dir))


ZONE_RANK_BY_MONTH_SQL = TRIP_FACTS_SQL + """
SELECT taxi_type, year, month, CAST(rank AS INTEGER) AS rank, pickup_location_id, trips
FROM (SELECT *, rank() OVER (PARTITION BY taxi_type, year, month ORDER BY trips DESC) AS rank
      FROM (SELECT taxi_type, year, month, pickup_location_id, CAST(count(*) AS BIGINT) AS trips
            FROM trips WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
            GROUP BY 1, 2, 3, 4))
WHERE rank <= 10
"""


def busiest_hours(facts: DataFrame) -> DataFrame:
    hourly = (
        facts.where(_has_pickup() & F.col("pickup_location_id").isNotNull())
        .groupBy("taxi_type", "pickup_location_id", F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("hour_trips"))
    )
    best = F.max(F.struct(F.col("hour_trips"), (-F.col("hour")).alias("neg_hour")))
    return (
        hourly.groupBy("taxi_type", "pickup_location_id")
        .agg(best.alias("best"), F.sum("hour_trips").cast("bigint").alias("trips"))
        .select(
            "taxi_type",
            "pickup_location_id",
            (-F.col("best.neg_hour")).alias("busiest_hour"),
            F.col("best.hour_trips").alias("hour_trips"),
            "trips",
        )
    )


def busiest_hour_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hour of day with most pickups per fleet and zone, ties to the earlier hour."""
    return busiest_hours(trip_facts(spark, source_dir))


BUSIEST_HOUR_PER_ZONE_SQL = TRIP_FACTS_SQL + """
, h AS (SELECT taxi_type, pickup_location_id, hour, CAST(count(*) AS BIGINT) AS hour_trips
        FROM trips WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT taxi_type, pickup_location_id, busiest_hour, hour_trips, trips
FROM (SELECT taxi_type, pickup_location_id, hour AS busiest_hour, hour_trips,
             CAST(sum(hour_trips) OVER (PARTITION BY taxi_type, pickup_location_id) AS BIGINT) AS trips,
             row_number() OVER (PARTITION BY taxi_type, pickup_location_id ORDER BY hour_trips DESC, hour) AS rn
      FROM h)
WHERE rn = 1
"""


# --- durations -------------------------------------------------------------

def _durations(facts: DataFrame) -> DataFrame:
    valid = (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") >= F.col("pickup_datetime"))
    )
    return facts.where(valid).withColumn(
        "minutes", minutes_between("pickup_datetime", "dropoff_datetime")
    )


def exact_rank_values(
    values: DataFrame,
    keys: list[str],
    value: str,
    positions: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact order statistics per group, with no group gathered in one task.

    1. Rows are counted per distinct (group, value); map-side aggregation
       shrinks them to the distinct values.
    2. Those counts are range-partitioned by (group, value), so a large group
       spans several partitions in ascending value order, and each partition
       keeps running counts of its own rows.
    3. The ranged counts are checkpointed, so the source is read once.
    4. Per-partition totals (a few rows per group and partition) give each
       partition's offset within its group; offset plus running count is the
       global position, and the value at position ceil(q * n) is picked with
       a plain aggregate.

    Also returns ``n`` and the mean of the values per group.
    """
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # Two branches read the ranged counts; a reliable checkpoint of them keeps
    # the source from being scanned twice and cuts the lineage.
    ranged = (
        hist.repartitionByRange(parts, *keys, value)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_n").over(within))
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("_n").alias("_part"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part").over(Window.partitionBy(*keys)).alias("_total"),
    )
    match = F.col("_pid") == F.col("_o_pid")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    positioned = local.join(offsets, match).withColumn("_cum", F.col("_offset") + F.col("_local"))
    picks = []
    for name, q in positions.items():
        # ceil(q * n) in integer arithmetic on q as a fraction, so no rounding
        # of q * n can move the position.
        fraction = Fraction(q).limit_denominator(1_000_000)
        target = F.expr(f"(_total * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}")
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return positioned.groupBy(*keys).agg(
        F.sum("_n").alias("n"), (F.sum(F.col(value) * F.col("_n")) / F.sum("_n")).alias("mean"), *picks
    )


def duration_stats(facts: DataFrame) -> DataFrame:
    keys = ["taxi_type", "year", "month"]
    ranks = exact_rank_values(_durations(facts), keys, "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9})
    return ranks.select(
        *keys,
        F.col("n").alias("trips"),
        F.col("mean").alias("mean_minutes"),
        "median_minutes",
        "p90_minutes",
    )


def trip_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, median and 90th percentile trip minutes per fleet and pickup month."""
    return duration_stats(trip_facts(spark, source_dir))


_MINUTES_SQL = "(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0"

TRIP_DURATION_STATS_SQL = TRIP_FACTS_SQL + f"""
, d AS (SELECT taxi_type, year, month, {_MINUTES_SQL} AS minutes FROM trips
        WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
          AND dropoff_datetime >= pickup_datetime),
r AS (SELECT *, row_number() OVER (PARTITION BY taxi_type, year, month ORDER BY minutes) AS pos,
             count(*) OVER (PARTITION BY taxi_type, year, month) AS n FROM d)
SELECT taxi_type, year, month, CAST(max(n) AS BIGINT) AS trips, avg(minutes) AS mean_minutes,
       min(minutes) FILTER (WHERE pos = (n + 1) // 2) AS median_minutes,
       min(minutes) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90_minutes
FROM r GROUP BY 1, 2, 3
"""


# --- speed -----------------------------------------------------------------

def hourly_speeds(facts: DataFrame) -> DataFrame:
    """Miles, hours and overall speed per fleet and pickup hour for plausible
    trips: 0 < distance <= 100 miles and 1 to 180 minutes long."""
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    plausible = (
        facts.where(
            F.col("pickup_datetime").isNotNull()
            & F.col("dropoff_datetime").isNotNull()
            & (F.col("trip_distance") > 0)
            & (F.col("trip_distance") <= 100)
        )
        .withColumn("minutes", minutes)
        .where(F.col("minutes").between(1, 180))
    )
    sums = plausible.groupBy("taxi_type", F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("miles"),
        (F.sum("minutes") / F.lit(60.0)).alias("hours"),
    )
    return sums.withColumn("mph", F.col("miles") / F.col("hours"))


def trip_speed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average trip speed per fleet and hour of day, a congestion profile."""
    return hourly_speeds(trip_facts(spark, source_dir))


TRIP_SPEED_BY_HOUR_SQL = TRIP_FACTS_SQL + """
, d AS (SELECT taxi_type, hour, trip_distance,
               (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS minutes
        FROM trips
        WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
          AND trip_distance > 0 AND trip_distance <= 100)
SELECT taxi_type, hour, CAST(count(*) AS BIGINT) AS trips, sum(trip_distance) AS miles,
       sum(minutes) / 60.0 AS hours, sum(trip_distance) / (sum(minutes) / 60.0) AS mph
FROM d WHERE minutes BETWEEN 1 AND 180 GROUP BY 1, 2
"""


# --- sketches --------------------------------------------------------------

# Rank accuracy of the quantile sketch: a rank error of at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_od_estimates(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = facts.where(
        _has_pickup() & F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    return rows.groupBy("taxi_type", "year", "month").agg(
        F.approx_count_distinct(
            F.struct("pickup_location_id", "dropoff_location_id"), rsd
        ).alias("od_pairs")
    )


def approx_distinct_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct origin-destination pairs per fleet and pickup month (HyperLogLog++)."""
    return distinct_od_estimates(trip_facts(spark, source_dir))


def fare_quantiles(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "taxi_type",
        "rows",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p99"),
    )


def approx_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of total_amount per fleet from a mergeable sketch."""
    return fare_quantiles(trip_facts(spark, source_dir))


def heavy_hitter_zones(facts: DataFrame, share: float = 0.01) -> DataFrame:
    counts = (
        facts.where(F.col("pickup_location_id").isNotNull())
        .groupBy("taxi_type", "pickup_location_id")
        .agg(F.count(F.lit(1)).alias("est_trips"))
    )
    fleet = Window.partitionBy("taxi_type")
    return (
        counts.withColumn("_n", F.sum("est_trips").over(fleet))
        .where(F.col("est_trips") >= F.col("_n") * F.lit(share))
        .select("taxi_type", "pickup_location_id", "est_trips")
    )


def approx_top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of a fleet's pickups.

    Counting per zone is already bounded by the number of zones and combines
    map-side, so the counts are exact, which is within any error allowance."""
    return heavy_hitter_zones(trip_facts(spark, source_dir))


def median_duration_by_zone(facts: DataFrame) -> DataFrame:
    rows = _durations(facts).where(F.col("pickup_location_id").isNotNull())
    return rows.groupBy("taxi_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("minutes", 0.5, QUANTILE_ACCURACY).alias("median_minutes"),
    )


def approx_median_duration_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median trip minutes per fleet and pickup zone."""
    return median_duration_by_zone(trip_facts(spark, source_dir))


# --- sampling --------------------------------------------------------------

SAMPLE_COLUMNS = (
    "taxi_type", "source_file", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "trip_distance", "total_amount", "payment_type",
)


_DRAW_RANGE = 1 << 53


def with_draws(raw: DataFrame, seed: int) -> DataFrame:
    """Raw file rows with ``_draw``, a uniform number in [0, 1) per row.

    The number is a hash of the seed, the name of the row's file and its position in that
    file, so it does not depend on where the files lie or how they are split into tasks, and
    repeated rows (different positions) draw independently."""
    position = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return raw.withColumn("_draw", F.pmod(position, F.lit(_DRAW_RANGE)) / F.lit(float(_DRAW_RANGE)))


def bernoulli_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each raw row independently with probability ``fraction``.

    Every fleet and file is sampled at the same rate, so each stratum's share
    is kept in expectation; the same seed over the same files gives the same
    rows on any cluster layout."""
    parts = []
    for fleet in FLEETS:
        drawn = with_draws(raw_trips(spark, source_dir, fleet), seed).where(F.col("_draw") < fraction)
        parts.append(tagged(standardized_fleet(drawn, fleet), fleet).select(*SAMPLE_COLUMNS))
    return parts[0].unionByName(parts[1])


def trip_sample_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of trips for analysts."""
    return bernoulli_sample(spark, source_dir)
