"""What analysts ask for most: one wide table of trips with names for codes, and
SQL of their own over the trusted tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS
from tripyard.functions import payment_label
from tripyard.plans import publish as snapshots
from tripyard.plans.catalog import register_views
from tripyard.plans.trusted import build_fleet, load_zones, write_trusted
from tripyard.session import new_lake, total_bytes
from tripyard.sources.sql import TRIP_FACTS_SQL, ZONES_SQL
from tripyard.sources.trips import read_table, trip_facts
from tripyard.sources.zones import parse_zone_lines, zone_attributes

WIDE_COLUMNS = (
    "taxi_type", "pickup_datetime", "dropoff_datetime",
    "pickup_location_id", "pickup_borough", "pickup_zone",
    "dropoff_location_id", "dropoff_borough", "dropoff_zone",
    "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
    "payment_type", "payment_method", "source_file", "year", "month",
)


def named_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with its payment method and the borough and zone of both ends.

    ``zones`` has one row per location_id. Spark broadcasts it while its size allows
    and splits hot zones of a shuffled join otherwise."""
    for end in ("pickup", "dropoff"):
        names = zones.select(
            F.col("location_id").alias(f"{end}_location_id"),
            F.col("borough").alias(f"{end}_borough"),
            F.col("zone").alias(f"{end}_zone"),
        )
        trips = trips.join(names, f"{end}_location_id", "left")
    return trips.withColumn("payment_method", payment_label("payment_type")).select(*WIDE_COLUMNS)


def trips_with_zone_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide table of both fleets, partitioned by pickup year and month, and read it back."""
    zones = zone_attributes(parse_zone_lines(read_table(spark, source_dir, "zone_lookup_csv")))
    root = f"{new_lake(spark, 'wide')}/trips_with_zone_names"
    size = total_bytes(spark, [fleet.raw_path(source_dir) for fleet in FLEETS])
    write_trusted(named_trips(trip_facts(spark, source_dir), zones), root, size)
    return snapshots.read_version(spark, root)


AS_OF_COLUMNS = (
    "taxi_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "total_amount", "source_file",
    "lookup_year", "lookup_month", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
)


def named_as_of_pickup(trips: DataFrame, zone_names: DataFrame) -> DataFrame:
    """Every trip with the names that the zone lookup gave both its ends when it began.

    ``zone_names`` has one row per load (year, month) and location_id. A load holds from the
    start of its month until the next one's, so a trip's load follows from its pickup month
    alone, and the names come by an equality join on load and id. Trips before the first load,
    and ids that the load doesn't name, have null names."""
    loads = sorted(r.year * 12 + r.month - 1 for r in zone_names.select("year", "month").distinct().collect())
    begun = F.col("year") * 12 + F.col("month") - 1
    trips = trips.withColumn("load", F.array_max(F.filter(F.lit(loads).cast("array<int>"), lambda since: since <= begun)))
    for end in ("pickup", "dropoff"):
        names = zone_names.select(
            (F.col("year") * 12 + F.col("month") - 1).alias("load"),
            F.col("location_id").alias(f"{end}_location_id"),
            F.col("borough").alias(f"{end}_borough"),
            F.col("zone").alias(f"{end}_zone"),
        )
        trips = trips.join(names, ["load", f"{end}_location_id"], "left")
    dated = {"lookup_year": F.floor(F.col("load") / 12).cast("int"), "lookup_month": (F.col("load") % 12 + 1).cast("int")}
    return trips.withColumns(dated).select(*AS_OF_COLUMNS)


TRIPS_PER_SERVICE_ZONE = """
WITH zones AS (SELECT DISTINCT service_zone, location_id FROM zone_lookup_tmp WHERE service_zone IS NOT NULL),
green AS (SELECT pickup_location_id, count(*) AS trips FROM green_taxi_tmp GROUP BY pickup_location_id),
yellow AS (SELECT pickup_location_id, count(*) AS trips FROM yellow_taxi_tmp GROUP BY pickup_location_id)
SELECT service_zone, coalesce(sum(green.trips), 0) AS green_trips, coalesce(sum(yellow.trips), 0) AS yellow_trips
FROM zones
LEFT JOIN green ON green.pickup_location_id = location_id
LEFT JOIN yellow ON yellow.pickup_location_id = location_id
GROUP BY service_zone
"""


def query_trusted_views(spark: SparkSession, source_dir: str, query: str = TRIPS_PER_SERVICE_ZONE) -> DataFrame:
    """Build the trusted tables and answer any SQL over them.

    The session views are green_taxi_tmp, yellow_taxi_tmp and zone_lookup_tmp."""
    lake = new_lake(spark, "views")
    for fleet in FLEETS:
        build_fleet(spark, source_dir, fleet, lake)
    load_zones(spark, read_table(spark, source_dir, "zone_lookup_csv"), lake, date.today())
    register_views(spark, lake, suffix="_tmp")
    spark.table("zone_lookup_taxi_tmp").createOrReplaceTempView("zone_lookup_tmp")
    return spark.sql(query)


TRIPS_WITH_ZONE_NAMES_SQL = TRIP_FACTS_SQL + ", " + ZONES_SQL + """
SELECT taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id, p.borough, p.zone,
       dropoff_location_id, d.borough, d.zone, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Other' END AS payment_method,
       source_file, year, month
FROM trips LEFT JOIN zones p ON p.location_id = pickup_location_id
           LEFT JOIN zones d ON d.location_id = dropoff_location_id
"""

QUERY_TRUSTED_VIEWS_SQL = "WITH " + ZONES_SQL + """
, z AS (SELECT DISTINCT service_zone, location_id FROM zones_parsed WHERE service_zone IS NOT NULL),
t AS (SELECT 'g' AS fleet, PULocationID AS id FROM green_trip_records UNION ALL SELECT 'y', PULocationID FROM yellow_trip_records)
SELECT service_zone, count(*) FILTER (fleet = 'g') AS green_trips, count(*) FILTER (fleet = 'y') AS yellow_trips
FROM z LEFT JOIN t ON id = location_id GROUP BY 1
"""
