"""Groups of zones, late trips and version changes on small rows made up for the tests."""

import numpy as np

from conftest import raw_rows, ts
from tripyard.fleets import GREEN
from tripyard.operators.models import busiest_zone_groups, hourly_profiles
from tripyard.plans import publish, trusted
from tripyard.sources.trips import standardized_fleet, tagged, trip_facts


def _grouped(shares, trips, ids, k):
    """The same groups with loops over arrays."""
    order = sorted(range(len(ids)), key=lambda i: (-trips[i], ids[i]))
    centres, before = [shares[i] for i in order[:k]], None
    while True:
        groups = [int(np.argmin([round(float(np.linalg.norm(s - c)), 12) for c in centres])) for s in shares]
        if groups == before:
            return {i: g + 1 for i, g in zip(ids, groups)}
        before = groups
        for g in set(groups):
            centres[g] = np.mean([s for s, x in zip(shares, groups) if x == g], axis=0)


def test_zone_groups_equal_plain_loops(spark, small_dir):
    facts = trip_facts(spark, small_dir)
    rows = hourly_profiles(facts).orderBy("pickup_location_id").collect()
    shares = [np.array([r[f"h{h}"] for h in range(24)]) for r in rows]
    want = _grouped(shares, [r.trips for r in rows], [r.pickup_location_id for r in rows], 5)
    got = busiest_zone_groups(facts).collect()
    assert {r.location_id: r.cluster for r in got} == want


def test_zone_groups_of_few_zones_and_none(spark):
    rows = [{"PULocationID": z, "pickup_datetime": ts(f"2019-01-02 0{z}:00:00")} for z in (1, 1, 2)]
    facts = tagged(standardized_fleet(raw_rows(spark, GREEN, rows), GREEN), GREEN)
    got = sorted(map(tuple, busiest_zone_groups(facts).collect()))
    assert got == [(1, 2, 1, 0.0), (2, 1, 2, 0.0)]
    assert busiest_zone_groups(facts.limit(0)).collect() == []


def test_new_source_columns_reach_the_table_in_any_order(spark, scratch):
    old = raw_rows(spark, GREEN, [{"VendorID": 1, "pickup_datetime": ts("2019-01-02 03:00:00")}])
    new = raw_rows(spark, GREEN, [{"VendorID": 2, "pickup_datetime": ts("2019-01-02 03:00:00")}]).selectExpr("*", "2.5D AS access_fee")
    for name, rows in (("old", old), ("new", new)):
        rows.write.parquet(f"{scratch}/{name}")
    for order in (("old", "new"), ("new", "old")):
        lake = f"{scratch}/lake-{order[0]}"
        for name in order:
            table = trusted.load_files(spark, [f"{scratch}/{name}"], GREEN, lake)
        got = sorted(map(tuple, table.select("vendor_id", "access_fee").collect()))
        assert got == [(1, None), (2, 2.5)]


def test_changes_between_versions(spark, scratch):
    for rows in ([("a", 1), ("b", 2)], [("b", 3), ("c", 4)]):
        publish.publish(spark.createDataFrame(rows, "k string, n long"), scratch)
    got = sorted(map(tuple, publish.changes(spark, scratch, 1, 2, ["k"], "n").collect()))
    assert got == [("a", 1, None), ("b", 2, 3), ("c", None, 4)]
    assert sorted(map(tuple, publish.changes(spark, scratch, None, 1, ["k"], "n").collect())) == [("a", None, 1), ("b", None, 2)]
