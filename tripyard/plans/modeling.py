"""Graph and model jobs over the trips of both fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.graph import connected_components, flow_edges, flow_nodes, flow_pairs, pagerank
from tripyard.operators.models import (
    busiest_zone_groups,
    card_trips,
    demand_forecast,
    forecast_backtest,
    least_squares_fare,
    log_losses,
    tip_classifier_report,
    tip_probabilities,
    zone_profile_clusters,
)
from tripyard.session import new_lake
from tripyard.sources.sql import TRIP_FACTS_SQL
from tripyard.sources.trips import trip_facts


def _zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per (pickup, drop-off) pair, checkpointed so that the graph's
    nodes and edges come from one scan of the trips."""
    return flow_pairs(trip_facts(spark, source_dir)).checkpoint(eager=True)


def zone_flow_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of zones over the directed, trip-weighted pickup to drop-off graph."""
    pairs = _zone_pairs(spark, source_dir)
    return pagerank(flow_nodes(pairs), flow_edges(pairs))


def zone_flow_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the undirected graph trips draw between zones."""
    pairs = _zone_pairs(spark, source_dir)
    return connected_components(flow_nodes(pairs), flow_edges(pairs))


def fare_amount_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fleet, least-squares fare on distance and minutes for standard-rate trips."""
    return least_squares_fare(trip_facts(spark, source_dir))


def tip_given_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out quality of a per-fleet logistic model of whether a card trip is tipped."""
    return tip_classifier_report(trip_facts(spark, source_dir))


def tip_given_classifier_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of a tip for every card trip from 2020 on, learned from those before.

    The scores are written once; beside them lies ``log_loss``, the model's log loss and
    that of the earlier share of tips."""
    lake = new_lake(spark, "tips")
    scored, share = tip_probabilities(card_trips(trip_facts(spark, source_dir)), "2020-01-01")
    scored.select(
        "taxi_type", "pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "fare_amount", "tip_given", "probability"
    ).write.parquet(f"{lake}/scores")
    scores = spark.read.parquet(f"{lake}/scores")
    log_losses(scores, share).coalesce(1).write.parquet(f"{lake}/log_loss")
    return scores


def zone_hour_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones grouped by the shape of their hourly pickup profile."""
    return zone_profile_clusters(trip_facts(spark, source_dir))


def busiest_zone_profile_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five groups of pickup zones with alike hourly profiles, the same in every run."""
    return busiest_zone_groups(trip_facts(spark, source_dir))


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected trips per fleet, zone and hour for the week after the data ends."""
    return demand_forecast(trip_facts(spark, source_dir))


def zone_demand_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the seasonal zone forecast on the last week it did not see."""
    return forecast_backtest(trip_facts(spark, source_dir))


ZONE_DEMAND_FORECAST_BACKTEST_SQL = TRIP_FACTS_SQL + """
, p AS (
  SELECT taxi_type, pickup_location_id, pickup_datetime,
         TRY_CAST(regexp_extract(source_file, 'trip_(\\d{4})_(\\d{2})\\.parquet$', 1) AS INTEGER) * 12
         + TRY_CAST(regexp_extract(source_file, 'trip_(\\d{4})_(\\d{2})\\.parquet$', 2) AS INTEGER) AS m
  FROM trips WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
),
e AS (
  SELECT taxi_type, make_timestamp((min(m) - 1) // 12, (min(m) - 1) % 12 + 1, 1, 0, 0, 0) AS start,
         make_timestamp(max(m) // 12, max(m) % 12 + 1, 1, 0, 0, 0) AS stop
  FROM p GROUP BY 1
),
r AS (SELECT p.*, start, stop, stop - INTERVAL 7 DAY AS cutoff FROM p JOIN e USING (taxi_type)),
f AS (
  SELECT taxi_type, pickup_location_id, isodow(pickup_datetime) AS wd, hour(pickup_datetime) AS h,
         sum(pow(0.5, ((date_diff('hour', date_trunc('hour', pickup_datetime), cutoff) - 1) // 168) / 4.0))
         / any_value((1 - pow(0.5, ceil(date_diff('hour', start, cutoff) / 168.0) / 4.0)) / (1 - pow(0.5, 0.25))) AS f
  FROM r WHERE pickup_datetime < cutoff GROUP BY 1, 2, 3, 4
),
a AS (
  SELECT taxi_type, pickup_location_id, isodow(pickup_datetime) AS wd, hour(pickup_datetime) AS h,
         CAST(count(*) AS DOUBLE) AS a
  FROM r WHERE pickup_datetime >= cutoff AND pickup_datetime < stop GROUP BY 1, 2, 3, 4
),
s AS (
  SELECT coalesce(f.taxi_type, a.taxi_type) AS taxi_type, coalesce(a.a, 0) AS a, coalesce(f.f, 0) AS f
  FROM f FULL JOIN a ON f.taxi_type = a.taxi_type AND f.pickup_location_id = a.pickup_location_id
                     AND f.wd = a.wd AND f.h = a.h
)
SELECT taxi_type, CAST(count(*) AS BIGINT) AS slots, sum(a) AS actual_trips, sum(f) AS forecast_trips,
       sum(abs(a - f)) / count(*) AS mae, CASE WHEN sum(a) > 0 THEN sum(abs(a - f)) / sum(a) END AS wape
FROM s GROUP BY 1
"""


FARE_AMOUNT_REGRESSION_SQL = TRIP_FACTS_SQL + """
, r AS (
  SELECT taxi_type, trip_distance AS x1,
         (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS x2, fare_amount AS y
  FROM trips
  WHERE rate_code_id = 1 AND trip_distance > 0 AND trip_distance <= 100 AND pickup_datetime IS NOT NULL
    AND dropoff_datetime IS NOT NULL AND fare_amount > 0
),
t AS (SELECT * FROM r WHERE x2 BETWEEN 1 AND 180),
m AS (
  SELECT taxi_type, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
         var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS v12,
         covar_pop(x1, y) AS v1y, covar_pop(x2, y) AS v2y, var_pop(y) AS vyy
  FROM t GROUP BY 1
),
c AS (
  SELECT *, (v22 * v1y - v12 * v2y) / (v11 * v22 - v12 * v12) AS a,
            (v11 * v2y - v12 * v1y) / (v11 * v22 - v12 * v12) AS b
  FROM m
)
SELECT taxi_type, CAST(n AS BIGINT) AS rows, my - a * m1 - b * m2 AS intercept, a AS coef_distance,
       b AS coef_minutes, sqrt(greatest(vyy - a * v1y - b * v2y, 0)) AS rmse
FROM c
"""
