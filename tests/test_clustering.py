"""Trips clustered by zone and time: the same rows, of which a question reads fewer."""

import random
from collections import Counter
from datetime import timedelta

from conftest import raw_rows, ts
from tripyard.fleets import GREEN
from tripyard.plans import clustering
from tripyard.plans import publish as snapshots
from tripyard.plans.trusted import write_trusted
from tripyard.sources.trips import standardized_fleet


def test_clustered_table_keeps_rows_and_reads_less(spark, scratch):
    rng = random.Random(2)
    rows = [
        {"pickup_datetime": ts("2019-01-01 00:00:00") + timedelta(minutes=7 * k), "PULocationID": rng.choice([None, *range(1, 40)]), "total_amount": float(k % 9)}
        for k in range(6000)
    ]
    rows += [{}] * 5 + [{"PULocationID": 7}]
    root = f"{scratch}/green"
    first = write_trusted(standardized_fleet(raw_rows(spark, GREEN, rows), GREEN), root, 0)
    second = clustering.cluster_table(spark, root, target_bytes=40_000, rows_per_page=100)
    before, after = snapshots.read_version(spark, root, first), snapshots.read_version(spark, root, second)
    assert Counter(map(tuple, before.collect())) == Counter(tuple(r[c] for c in before.columns) for r in after.collect())
    assert len(after.inputFiles()) > 2  # one month spans several tasks
    questions = clustering.rows_to_read(before, clustering.busiest_zone_days(before), "rows_before", 100)
    found = clustering.rows_to_read(after, questions, "rows_after", 100).where("year = 2019 AND month = 1").first()
    assert found.trips <= found.rows_after <= 300 and found.rows_before > found.trips


def test_counts_of_the_job(spark, small_dir):
    rows = clustering.cluster_trusted_trips(spark, small_dir).collect()
    assert rows and all(r.trips <= r.rows_after and r.trips <= r.rows_before for r in rows)
    assert len({(r.taxi_type, r.year, r.month) for r in rows}) == len(rows)
