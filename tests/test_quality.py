from pyspark.sql import functions as F

from tripyard.fleets import GREEN, YELLOW
from tripyard.plans.quality import QUARANTINE_RULES, distinct_rows_per_file, file_profile, repeated_records, rule_breaches
from tripyard.plans.sizing import equal_rows_together
from tripyard.sources.trips import standardized_fleet

from conftest import raw_rows, ts


def test_repeats_compare_null_and_nan_as_equal(spark):
    nan = float("nan")
    rows = [
        {"pickup_datetime": None, "payment_type": nan},
        {"pickup_datetime": None, "payment_type": nan},
        {"pickup_datetime": ts("2019-01-01 01:00:00"), "payment_type": 1.0},
        {"pickup_datetime": ts("2019-01-01 01:00:00"), "payment_type": 1.0, "source_file": "raw/green_taxi/trip_2019_02.parquet"},
    ]
    raw = raw_rows(spark, GREEN, rows)
    got = sorted(map(tuple, repeated_records({"Green": raw}).collect()))
    assert got == [("Green", "raw/green_taxi/trip_2019_01.parquet", 3, 2, 1)]
    per_file = {r.source_file: (r.rows, r.distinct_rows) for r in distinct_rows_per_file(raw).collect()}
    assert per_file["raw/green_taxi/trip_2019_02.parquet"] == (1, 1)


def test_profile_counts(spark):
    rows = [
        {"pickup_datetime": None},
        {"pickup_datetime": ts("2019-01-02 00:00:00"), "dropoff_datetime": ts("2019-01-01 23:00:00"), "trip_distance": 0.0},
        {"pickup_datetime": ts("2018-12-31 23:00:00"), "total_amount": -5.0, "payment_type": 1},
        {"pickup_datetime": ts("2018-12-31 23:00:00"), "total_amount": -5.0, "payment_type": 1},
    ]
    profile = file_profile(raw_rows(spark, YELLOW, rows), YELLOW).first()
    assert (profile.rows, profile.null_pickup, profile.dropoff_before_pickup, profile.zero_distance) == (4, 1, 1, 1)
    assert (profile.negative_total, profile.null_payment, profile.outside_file_month, profile.repeated_rows) == (2, 2, 2, 1)


def test_quarantine_reasons_follow_rule_order(spark):
    rows = [
        {"pickup_datetime": None, "PULocationID": 5, "DOLocationID": 6},
        {
            "pickup_datetime": ts("2019-04-01 00:00:00"),
            "dropoff_datetime": ts("2019-03-31 00:00:00"),
            "total_amount": -1.0,
            "trip_distance": 1500.0,
            "PULocationID": 0,
            "DOLocationID": 6,
        },
        {"pickup_datetime": ts("2019-01-10 00:00:00"), "PULocationID": 5, "DOLocationID": 265},
    ]
    checked = rule_breaches(standardized_fleet(raw_rows(spark, GREEN, rows), GREEN))
    reasons = [r.reasons for r in checked.orderBy(F.col("pickup_datetime").asc_nulls_first()).collect()]
    assert reasons == [
        ["null_pickup"],
        [],
        ["dropoff_before_pickup", "far_from_file_month", "negative_total", "distance_over_1000", "unknown_zone"],
    ]
    assert list(QUARANTINE_RULES)[0] == "null_pickup"


def test_quarantine_split_keeps_every_row_once(spark, small_dir, scratch):
    from tripyard.fleets import FLEETS
    from tripyard.plans.quality import split_checked
    from tripyard.plans.trusted import read_trusted
    from tripyard.sources.trips import raw_trips

    quarantined = split_checked(spark, small_dir, scratch)
    by_fleet = {r.taxi_type: r["count"] for r in quarantined.groupBy("taxi_type").count().collect()}
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    for fleet in FLEETS:
        valid = read_trusted(spark, scratch, fleet)
        assert valid.count() + by_fleet[fleet.label] == raw_trips(spark, small_dir, fleet).count()
        assert valid.where("total_amount < 0 OR pickup_datetime IS NULL").count() == 0


def test_equal_rows_share_a_task_of_bounded_size(spark):
    rows = [{"pickup_datetime": ts(f"2019-01-{1 + k % 20:02d} 10:00:00"), "total_amount": 0.0 if k % 3 else -0.0} for k in range(600)]
    dealt = equal_rows_together(raw_rows(spark, GREEN, rows), rows_per_task=100)
    assert dealt.rdd.getNumPartitions() == 7
    dealt_to = dealt.withColumn("task", F.spark_partition_id()).groupBy("lpep_pickup_datetime")
    found = dealt_to.agg(F.countDistinct("task").alias("tasks"), F.count("*").alias("n")).collect()
    assert {(r.tasks, r.n) for r in found} == {(1, 30)}
    assert dealt.distinct().count() == 20
