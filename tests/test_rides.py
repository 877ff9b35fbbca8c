"""Trips under way at once, rides to share, and refunds, on hand-written trips."""

import random

import pytest
from oracle import assert_same_rows, data_dir

from conftest import raw_rows, ts
from tripyard.fleets import YELLOW
from tripyard.plans import refunds, rides
from tripyard.sources.trips import standardized_fleet, tagged


def _trips(spark, rows):
    return tagged(standardized_fleet(raw_rows(spark, YELLOW, rows), YELLOW), YELLOW)


def _ride(begin, end, **other):
    return {"pickup_datetime": begin and ts(begin), "dropoff_datetime": end and ts(end), "PULocationID": 1, "DOLocationID": 2} | other


@pytest.mark.parametrize("job, sql", [(rides.trips_in_progress, rides.TRIPS_IN_PROGRESS_SQL), (rides.shareable_trips, rides.SHAREABLE_TRIPS_SQL)])
def test_odd_tables_match_sql(spark, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_busiest_moments(spark):
    trips = _trips(spark, [
        _ride("2019-01-01 23:00:00", "2019-01-03 01:00:00"),  # three days
        _ride("2019-01-01 23:30:00", "2019-01-02 00:00:00"),  # ends as the day does
        _ride("2019-01-03 01:00:00", "2019-01-03 02:00:00"),  # begins as another ends
        _ride("2019-01-03 05:00:00", "2019-01-03 05:00:00"), _ride(None, "2019-01-03 05:00:00"), _ride("2019-01-03 05:00:00", None),
    ])
    got = [(r.day.day, r.peak_trips, str(r.peak_at), r.trip_hours) for r in rides.busiest_moments(trips).orderBy("day").collect()]
    assert got == [(1, 2, "2019-01-01 23:30:00", 1.5), (2, 1, "2019-01-02 00:00:00", 24.0), (3, 1, "2019-01-03 00:00:00", 2.0)]


def _most_pairs(times):
    """By trying, for every trip, to leave it alone or to pair it with each later one."""
    if len(times) < 2:
        return 0
    rest = times[1:]
    return max([_most_pairs(rest)] + [1 + _most_pairs(rest[:k] + rest[k + 1 :]) for k in range(len(rest)) if rest[k] - times[0] <= 300])


def test_pairs_to_share_equal_the_best_of_all_choices(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for zone in range(1, 40):
        times = sorted(rng.randrange(2400) for _ in range(rng.randint(1, 8)))  # around a midnight
        for k, t in enumerate(times):
            at = f"2019-01-0{1 + (t >= 1200)} {'00' if t >= 1200 else '23'}:{(t - 1200 if t >= 1200 else t + 2400) // 60:02}:{t % 60:02}"
            rows += [_ride(at, None, PULocationID=zone, VendorID=k)] * rng.randint(1, 2)
        want[zone] = (len(times), _most_pairs(times))
    rows += [_ride("2019-01-01 00:00:00", None, PULocationID=264), _ride("2019-01-01 00:00:00", None, DOLocationID=None)]
    got = {r.pickup_location_id: (r.trips, r.shared_pairs) for r in rides.pairs_to_share(_trips(spark, rows)).collect()}
    assert got == want


def test_refunds_pair_one_to_one(spark, scratch):
    day = "2019-01-01 10:00:00"
    amounts = [5.0, 5.0, 5.0, -5.0, -5.0, -7.0, 8.0, 0.0, None, float("nan")]
    rows = [_ride(day, None, total_amount=a) for a in amounts] + [_ride(None, None, total_amount=a) for a in (3.0, -3.0)]
    got = sorted((r.year or 0, r.charges, r.refunds, r.pairs, r.net_amount) for r in refunds.settle(_trips(spark, rows), scratch).collect())
    assert got == [(0, 1, 1, 1, 0.0), (2019, 4, 3, 2, 6.0)]
    left = [str(r.total_amount) for r in spark.read.parquet(f"{scratch}/trips_after_refunds").collect()]
    assert sorted(left) == ["-7.0", "0.0", "5.0", "8.0", "None", "nan"]
    assert [r.total_amount for r in spark.read.parquet(f"{scratch}/open_refunds").collect()] == [-7.0]
