"""The estimating jobs checked against exact answers within their allowances."""

import math
import os

import pytest

from oracle import duckdb_rows
from tripyard.plans import analytics
from tripyard.sources.sql import TRIP_FACTS_SQL


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_pairs_within_five_percent(spark, mid_dir):
    exact = {
        (t, y, m): n
        for t, y, m, n in duckdb_rows(
            TRIP_FACTS_SQL
            + """SELECT taxi_type, year, month, count(DISTINCT (pickup_location_id, dropoff_location_id)) FROM trips
                 WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
                   AND dropoff_location_id IS NOT NULL GROUP BY 1, 2, 3""",
            mid_dir,
        )
    }
    got = {(r.taxi_type, r.year, r.month): r.od_pairs for r in analytics.approx_distinct_od_pairs(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert got[key] >= 1 and abs(got[key] - n) <= 0.05 * n


def test_fare_quantiles_meet_rank_bounds(spark, mid_dir):
    values = {}
    for t, v in duckdb_rows(TRIP_FACTS_SQL + "SELECT taxi_type, total_amount FROM trips WHERE total_amount IS NOT NULL", mid_dir):
        values.setdefault(t, []).append(v)
    for row in analytics.approx_fare_quantiles(spark, mid_dir).collect():
        data = values[row.taxi_type]
        n = len(data)
        assert row.rows == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            assert v in data
            assert sum(x < v for x in data) <= (q + 0.01) * n
            assert sum(x <= v for x in data) >= (q - 0.01) * n


def test_heavy_hitters(spark, mid_dir):
    counts = {}
    for t, z, c in duckdb_rows(
        TRIP_FACTS_SQL + "SELECT taxi_type, pickup_location_id, count(*) FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2",
        mid_dir,
    ):
        counts[(t, z)] = c
    totals = {}
    for (t, _), c in counts.items():
        totals[t] = totals.get(t, 0) + c
    got = {(r.taxi_type, r.pickup_location_id): r.est_trips for r in analytics.approx_top_pickup_zones(spark, mid_dir).collect()}
    for (t, z), c in counts.items():
        if c >= 0.015 * totals[t]:
            assert (t, z) in got
        if c < 0.005 * totals[t]:
            assert (t, z) not in got
    for (t, z), est in got.items():
        assert abs(est - counts[(t, z)]) <= 0.005 * totals[t]


def test_median_durations_meet_rank_bounds(spark, mid_dir):
    durations = {}
    for t, z, d in duckdb_rows(
        TRIP_FACTS_SQL
        + """SELECT taxi_type, pickup_location_id,
                    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 FROM trips
             WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
               AND dropoff_datetime IS NOT NULL AND dropoff_datetime >= pickup_datetime""",
        mid_dir,
    ):
        durations.setdefault((t, z), []).append(d)
    rows = analytics.approx_median_duration_by_zone(spark, mid_dir).collect()
    assert len(rows) == len(durations)
    for row in rows:
        data = durations[(row.taxi_type, row.pickup_location_id)]
        n = len(data)
        assert row.trips == n
        assert any(math.isclose(row.median_minutes, x, rel_tol=1e-12, abs_tol=1e-9) for x in data)
        below = sum(x < row.median_minutes - 1e-9 for x in data)
        at_or_below = sum(x <= row.median_minutes + 1e-9 for x in data)
        assert below <= 0.51 * n + 1 and at_or_below >= 0.49 * n


def test_sample_is_a_reproducible_bounded_sub_multiset(spark, mid_dir):
    first = analytics.trip_sample_by_month(spark, mid_dir).collect()
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        second = analytics.trip_sample_by_month(spark, mid_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    population = {}
    for row in analytics.trip_facts(spark, mid_dir).select(*analytics.SAMPLE_COLUMNS).collect():
        population[tuple(row)] = population.get(tuple(row), 0) + 1
    strata_n, strata_k = {}, {}
    for row in population:
        strata_n[row[:2]] = strata_n.get(row[:2], 0) + population[row]
    drawn = {}
    for row in first:
        drawn[tuple(row)] = drawn.get(tuple(row), 0) + 1
        strata_k[row[:2]] = strata_k.get(row[:2], 0) + 1
    assert all(population.get(r, 0) >= c for r, c in drawn.items())
    f = 0.01
    for stratum, n in strata_n.items():
        k = strata_k.get(stratum, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 2
