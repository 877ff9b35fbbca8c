from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tripyard.operators.graph import connected_components, flow_edges, flow_nodes, flow_pairs, pagerank
from tripyard.operators.models import demand_forecast, least_squares_fare, zone_profile_clusters


def trips_between(spark, pairs):
    rows = [(f"T", pu, do) for pu, do in pairs]
    return spark.createDataFrame(rows, "taxi_type string, pickup_location_id bigint, dropoff_location_id bigint")


PAIRS = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (1, None), (None, 5), (6, 7), (7, 6), (8, 9)]


def dense_pagerank(pairs, d=0.85):
    nodes = sorted({x for p in pairs for x in p if x is not None})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a is not None and b is not None:
            w[idx[a], idx[b]] += 1
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / w[u].sum() if w[u].sum() > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_equals_the_linear_solution(spark):
    pairs = flow_pairs(trips_between(spark, PAIRS))
    got = {r.location_id: r["rank"] for r in pagerank(flow_nodes(pairs), flow_edges(pairs)).collect()}
    want = dense_pagerank(PAIRS)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-10


def test_components_match_union_find(spark):
    pairs = flow_pairs(trips_between(spark, PAIRS))
    got = {
        r.location_id: (r.component, r.component_size)
        for r in connected_components(flow_nodes(pairs), flow_edges(pairs)).collect()
    }
    assert got == {
        1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4),
        5: (5, 1), 6: (6, 2), 7: (6, 2), 8: (8, 2), 9: (8, 2),
    }


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    start = datetime(2019, 1, 1)
    rows = []
    for i in range(300):
        dist = float(rng.uniform(0.1, 30))
        mins = float(rng.uniform(2, 90))
        fare = 2.5 + 2.0 * dist + 0.4 * mins + float(rng.normal(0, 1.5))
        rows.append(("Green", 1.0, dist, start, start + timedelta(minutes=mins), abs(fare) + 0.01))
    # Rows the training filter must leave out.
    rows.append(("Green", 2.0, 5.0, start, start + timedelta(minutes=10), 30.0))
    rows.append(("Green", 1.0, 5.0, start, start + timedelta(seconds=30), 30.0))
    df = spark.createDataFrame(
        rows,
        "taxi_type string, rate_code_id double, trip_distance double, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz, fare_amount double",
    )
    got = least_squares_fare(df).first()
    kept = rows[:300]
    x = np.array([[1.0, r[2], (r[4] - r[3]).total_seconds() / 60] for r in kept])
    y = np.array([r[5] for r in kept])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    rmse = float(np.sqrt(np.mean((y - x @ beta) ** 2)))
    assert got.rows == 300
    assert np.allclose([got.intercept, got.coef_distance, got.coef_minutes], beta, rtol=1e-8)
    assert abs(got.rmse - rmse) < 1e-8


def test_forecast_weighs_the_whole_history(spark):
    end = datetime(2019, 3, 1)
    rows = []
    for week in range(1, 6):  # the fifth week lies in January and was delivered late, in February's file
        when = end - timedelta(weeks=week) + timedelta(hours=9)
        rows += [("Green", 7, when, "raw/green_taxi/trip_2019_02.parquet")] * week
    rows.append(("Green", 7, end + timedelta(days=900), "raw/green_taxi/trip_2019_02.parquet"))
    df = spark.createDataFrame(
        rows, "taxi_type string, pickup_location_id bigint, pickup_datetime timestamp_ntz, source_file string"
    )
    weights = [0.5 ** (week / 4) for week in range(5)]
    want = sum(w * n for n, w in enumerate(weights, 1)) / sum(weights[:4])  # files cover four weeks
    (got,) = demand_forecast(df).collect()
    assert (got.pickup_location_id, got.forecast_hour) == (7, datetime(2019, 3, 1, 9))
    assert abs(got.expected_trips - want) < 1e-9


def test_every_zone_gets_a_cluster(spark):
    rows = []
    for zone in range(1, 9):
        peak = 8 if zone % 2 else 20
        for h in range(24):
            rows += [(zone, datetime(2019, 1, 1, h))] * (10 if h == peak else 1)
    df = spark.createDataFrame(rows, "pickup_location_id bigint, pickup_datetime timestamp_ntz")
    out = {r.pickup_location_id: (r.cluster, r.peak_hour) for r in zone_profile_clusters(df, k=2).collect()}
    assert len(out) == 8
    assert {out[z][1] for z in (1, 3, 5, 7)} == {8} and {out[z][1] for z in (2, 4, 6, 8)} == {20}
    assert len({out[z][0] for z in (1, 3, 5, 7)}) == 1 and out[1][0] != out[2][0]
    assert F is not None


def test_tip_classifier_learns_a_real_signal(spark):
    from tripyard.operators.models import tip_classifier_report

    rng = np.random.default_rng(5)
    rows = []
    start = datetime(2019, 6, 3, 8)
    for i in range(2000):
        fare = float(rng.uniform(3, 60))
        tipped = fare > 20
        rows.append(("Green", 1, fare, 0.2 * fare if tipped else 0.0, start + timedelta(minutes=i), int(rng.integers(1, 20)), int(rng.integers(1, 20)), fare / 3))
    df = spark.createDataFrame(
        rows,
        "taxi_type string, payment_type int, fare_amount double, tip_amount double, pickup_datetime timestamp_ntz, "
        "pickup_location_id bigint, dropoff_location_id bigint, trip_distance double",
    )
    report = tip_classifier_report(df).first()
    assert report.taxi_type == "Green"
    assert report.train_rows + report.test_rows == 2000
    assert report.auc > 0.9 and report.accuracy > 0.8
