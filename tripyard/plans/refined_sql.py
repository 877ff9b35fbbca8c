"""The four refined reports written as Spark SQL over the trusted tables,
for users who query the lake by table name.

Each statement composes named and inline subqueries over the views
``green_taxi`` and ``yellow_taxi`` (see ``catalog.register_views`` or the
trusted database of ``catalog.register_lake``). The year filter is on the
partition column, so only 2019 and 2020 partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TRIPS_CTE = """
WITH trips AS (
  SELECT 'Green' AS taxi_type, pickup_datetime, payment_type, month FROM {green} WHERE year IN (2019, 2020)
  UNION ALL
  SELECT 'Yellow' AS taxi_type, pickup_datetime, payment_type, month FROM {yellow} WHERE year IN (2019, 2020)
)
"""

# Trips per payment code, labelled after grouping by the code.
PAYMENT_METHOD_TYPE_SPARK_SQL = _TRIPS_CTE + """
SELECT CASE code WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                 WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Other' END AS payment_type,
       total_payment
FROM (SELECT payment_type AS code, count(*) AS total_payment FROM trips
      WHERE payment_type IS NOT NULL GROUP BY payment_type)
"""

# Trips per fleet; one row per fleet even when it has none.
PASSENGER_TAXI_TYPE_SPARK_SQL = _TRIPS_CTE + """
SELECT count(t.taxi_type) AS total_passenger, f.taxi_type
FROM (SELECT 'Green' AS taxi_type UNION ALL SELECT 'Yellow') f
LEFT JOIN trips t ON t.taxi_type = f.taxi_type
GROUP BY f.taxi_type
"""

# Trips per fleet and three-hour span of the pickup hour.
PICKUP_TIME_SPAN_TAXI_TYPE_SPARK_SQL = _TRIPS_CTE + """
SELECT span, total, taxi_type, substring(span, 1, 2) AS timeslot
FROM (SELECT format_string('%02d-%02d', lo, lo + 2) AS span, count(*) AS total, taxi_type
      FROM (SELECT taxi_type, hour(pickup_datetime) - pmod(hour(pickup_datetime), 3) AS lo FROM trips)
      GROUP BY taxi_type, lo)
ORDER BY timeslot, taxi_type
"""

# Trips per fleet and month of year, both years together.
TRIP_MONTH_SPAN_TAXI_TYPE_SPARK_SQL = _TRIPS_CTE + """
SELECT element_at(array('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                        'September', 'October', 'November', 'December'), month) AS span,
       count, month, taxi_type
FROM (SELECT month, taxi_type, count(*) AS count FROM trips GROUP BY month, taxi_type)
ORDER BY month, taxi_type
"""

REFINED_SPARK_SQL = {
    "payment_method_type": PAYMENT_METHOD_TYPE_SPARK_SQL,
    "passenger_taxi_type": PASSENGER_TAXI_TYPE_SPARK_SQL,
    "pickup_time_span_taxi_type": PICKUP_TIME_SPAN_TAXI_TYPE_SPARK_SQL,
    "trip_month_span_taxi_type": TRIP_MONTH_SPAN_TAXI_TYPE_SPARK_SQL,
}


def refined_by_sql(spark: SparkSession, name: str, green: str = "green_taxi", yellow: str = "yellow_taxi") -> DataFrame:
    """One refined report computed by Spark SQL over named trusted tables."""
    return spark.sql(REFINED_SPARK_SQL[name].format(green=green, yellow=yellow))
