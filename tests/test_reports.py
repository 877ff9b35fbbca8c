from pyspark.sql import functions as F

from tripyard.fleets import GREEN, YELLOW
from tripyard.plans import publish as snapshots
from tripyard.plans.reports import (
    count_cube,
    in_years,
    month_span_report,
    passenger_report,
    payment_method_report,
    pickup_span_report,
    refresh_from_facts,
    report_consistency,
    trip_rows,
)
from tripyard.sources.trips import facts_of, standardized_fleet

from conftest import raw_rows, ts


def facts(spark, green, yellow):
    return facts_of(
        {
            "Green": standardized_fleet(raw_rows(spark, GREEN, green), GREEN),
            "Yellow": standardized_fleet(raw_rows(spark, YELLOW, yellow), YELLOW),
        }
    )


def test_payment_codes_group_before_labelling(spark):
    green = [{"pickup_datetime": ts("2019-05-01 10:00:00"), "payment_type": v} for v in (1.0, 1.9, 0.0, 6.0, None)]
    got = sorted(payment_method_report(trip_rows(in_years(facts(spark, green, [])))).collect(), key=str)
    assert sorted((r.payment_type, r.total_payment) for r in got if r.payment_type) == [("Credit card", 2)]
    assert sorted(r.total_payment for r in got if r.payment_type is None) == [1, 1]


def test_passenger_report_counts_rows_and_keeps_empty_fleet(spark):
    yellow = [{"pickup_datetime": ts("2020-02-02 02:00:00"), "passenger_count": v} for v in (3.0, 0.0, None)]
    got = {r.taxi_type: r.total_passenger for r in passenger_report(trip_rows(in_years(facts(spark, [], yellow)))).collect()}
    assert got == {"Green": 0, "Yellow": 3}


def test_spans_are_inclusive_and_only_nonempty(spark):
    green = [{"pickup_datetime": ts(t)} for t in ("2019-01-01 02:59:59", "2019-01-01 03:00:00", "2020-06-01 23:59:59")]
    rows = pickup_span_report(trip_rows(in_years(facts(spark, green, [])))).collect()
    assert [(r.span, r.total, r.timeslot) for r in rows] == [("00-02", 1, "00"), ("03-05", 1, "03"), ("21-23", 1, "21")]


def test_months_of_both_years_add_up(spark):
    yellow = [{"pickup_datetime": ts("2019-01-15 12:00:00")}, {"pickup_datetime": ts("2020-01-15 12:00:00")}]
    rows = month_span_report(trip_rows(in_years(facts(spark, [], yellow)))).collect()
    assert [tuple(r) for r in rows] == [("January", 2, 1, "Yellow")]


def test_stray_and_missing_pickups_stay_out_of_reports(spark):
    green = [{"pickup_datetime": ts("2018-12-31 23:59:59")}, {"pickup_datetime": ts("2021-01-01 00:00:00")}, {}]
    rows = trip_rows(in_years(facts(spark, green, [])))
    assert rows.count() == 0
    assert {r.taxi_type: r.total_passenger for r in passenger_report(rows).collect()} == {"Green": 0, "Yellow": 0}


def test_refresh_publishes_the_same_reports_and_totals(spark, scratch):
    green = [
        {"pickup_datetime": ts(f"2019-{m:02d}-03 {h:02d}:10:00"), "payment_type": float(m % 7)}
        for m in range(1, 13) for h in range(0, 24, 5)
    ]
    yellow = [{"pickup_datetime": ts("2020-07-04 08:00:00"), "payment_type": None}, {"pickup_datetime": None}]
    f = facts(spark, green, yellow)
    summary = {r.table_name: (r.row_count, r.trips) for r in refresh_from_facts(spark, f, scratch).collect()}
    rows = trip_rows(in_years(f))
    separately = {
        "payment_method_type": payment_method_report(rows),
        "passenger_taxi_type": passenger_report(rows),
        "pickup_time_span_taxi_type": pickup_span_report(rows),
        "trip_month_span_taxi_type": month_span_report(rows),
    }
    for name, expected in separately.items():
        published = snapshots.read_version(spark, f"{scratch}/{name}")
        assert sorted(map(tuple, published.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
        assert summary[name][0] == expected.count()
    fleet_trips = summary["passenger_taxi_type"][1]
    assert summary["pickup_time_span_taxi_type"][1] == fleet_trips == summary["trip_month_span_taxi_type"][1]
    assert summary["payment_method_type"][1] == fleet_trips - 1


def test_cube_reproduces_the_reports(spark):
    green = [{"pickup_datetime": ts(f"2020-03-0{d} 1{d}:00:00"), "payment_type": float(d)} for d in range(1, 8)]
    f = facts(spark, green, [])
    cube = count_cube(in_years(f))
    direct = trip_rows(in_years(f))
    assert sorted(map(tuple, pickup_span_report(cube).collect())) == sorted(map(tuple, pickup_span_report(direct).collect()))
    assert sorted(map(tuple, payment_method_report(cube).collect()), key=str) == sorted(
        map(tuple, payment_method_report(direct).collect()), key=str
    )


def test_consistency_flags(spark):
    green = [{"pickup_datetime": ts("2019-03-03 03:03:03"), "payment_type": float("nan")}]
    rows = {r.taxi_type: r for r in report_consistency(facts(spark, green, [])).collect()}
    assert rows["Green"].trips == 1 and rows["Green"].null_payment_trips == 1 and rows["Green"].consistent
    assert rows["Yellow"].trips == 0 and rows["Yellow"].consistent


def test_year_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/yellow_trip_records.parquet"
    raw_rows(spark, YELLOW, [{"pickup_datetime": ts("2019-01-01 00:00:00")}]).write.parquet(path)
    df = in_years(standardized_fleet(spark.read.parquet(path), YELLOW)).select("pickup_datetime")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan.split("PushedFilters")[1]
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan
    assert F is not None
