"""Portable SQL over the raw trip tables, used as an independent statement of
what a query returns. It runs on DuckDB with the raw tables registered as
views under their names; every column is cast explicitly because DuckDB's
date parts, counts and sums have other types than Spark's."""

# Standardised trips of both fleets with the pickup date parts.
TRIP_FACTS_SQL = """
WITH trips AS (
  SELECT 'Green' AS taxi_type, VendorID AS vendor_id,
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         RatecodeID AS rate_code_id, PULocationID AS pickup_location_id,
         DOLocationID AS dropoff_location_id, passenger_count, trip_distance, fare_amount,
         tip_amount, total_amount, congestion_surcharge,
         TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type, source_file,
         CAST(year(lpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(lpep_pickup_datetime) AS INTEGER) AS month,
         CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour
  FROM green_trip_records
  UNION ALL
  SELECT 'Yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, RatecodeID,
         PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
         tip_amount, total_amount, congestion_surcharge,
         TRY_CAST(payment_type AS INTEGER), source_file,
         CAST(year(tpep_pickup_datetime) AS INTEGER),
         CAST(month(tpep_pickup_datetime) AS INTEGER),
         CAST(hour(tpep_pickup_datetime) AS INTEGER)
  FROM yellow_trip_records
)
"""

# The zone lookup text parsed by position, lowest line winning for a repeated id.
ZONES_SQL = """
zone_fields AS (
  SELECT line_no,
         regexp_extract_all(line, '(?:^|,)((?:[^,"]|"(?:[^"]|"")*")*)', 1) AS f
  FROM zone_lookup_csv
  WHERE line_no <> 1 AND trim(line, ' ') <> ''
),
zone_values AS (
  SELECT line_no,
         [CASE WHEN x = '' THEN NULL
               ELSE replace(regexp_replace(x, '"((?:[^"]|"")*)"', '\\1', 'g'), '""', '"') END
          FOR x IN f] AS v
  FROM zone_fields
),
zones_parsed AS (
  SELECT line_no, TRY_CAST(v[1] AS INTEGER) AS location_id,
         v[2] AS borough, v[3] AS zone, v[4] AS service_zone
  FROM zone_values
),
zones AS (
  SELECT location_id, z.b AS borough, z.z AS zone, z.s AS service_zone
  FROM (SELECT CAST(location_id AS BIGINT) AS location_id,
               arg_min({'b': borough, 'z': zone, 's': service_zone}, line_no) AS z
        FROM zones_parsed WHERE location_id IS NOT NULL GROUP BY location_id)
)
"""
