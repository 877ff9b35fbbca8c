from datetime import date

from tripyard.plans import catalog
from tripyard.plans.refined_sql import REFINED_SPARK_SQL, refined_by_sql
from tripyard.plans.reports import REPORT_BUILDERS, count_cube, in_years
from tripyard.sources.trips import facts_of
from tripyard.sources.zones import read_zone_csv


def test_sql_by_table_name_equals_the_dataframe_reports(spark, small_dir, scratch):
    catalog.build_lake(spark, small_dir, scratch, date(2021, 6, 1))
    views = catalog.register_views(spark, scratch, prefix="t_")
    assert set(views) == {"t_green_taxi", "t_yellow_taxi", "t_zone_lookup_taxi"}
    trusted = {"Green": spark.table("t_green_taxi"), "Yellow": spark.table("t_yellow_taxi")}
    cube = count_cube(in_years(facts_of(trusted)))
    for name in REFINED_SPARK_SQL:
        by_sql = refined_by_sql(spark, name, "t_green_taxi", "t_yellow_taxi")
        by_frames = REPORT_BUILDERS[name](cube)
        assert sorted(map(tuple, by_sql.collect()), key=str) == sorted(map(tuple, by_frames.collect()), key=str)
        assert by_sql.schema.names == by_frames.schema.names
    plan = refined_by_sql(spark, "passenger_taxi_type", "t_green_taxi", "t_yellow_taxi")._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PartitionFilters: [year" in text and "IN (2019,2020)" in text


def test_registering_twice_is_harmless(spark, small_dir, scratch):
    catalog.build_lake(spark, small_dir, scratch, date(2021, 6, 1))
    first = catalog.row_counts(spark, catalog.register_lake(spark, scratch, "t_trusted", "t_refined")).collect()
    second = catalog.row_counts(spark, catalog.register_lake(spark, scratch, "t_trusted", "t_refined")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len(first) == 7


def test_zone_csv_file_reads_by_position(spark, scratch):
    # A made-up lookup file with the malformed lines the reader must survive.
    text = "\n".join(
        [
            '"LocationID","Borough","Zone","service_zone"',
            '1,"North, Side","The ""Old"" Mill","Core Zone"',
            'x2,"A","B","C"',
            '3,"Short"',
            '4,"A","B","C","extra"',
        ]
    )
    path = f"{scratch}/zone_lookup.csv"
    with open(path, "w") as fh:
        fh.write(text + "\n")
    rows = [tuple(r) for r in read_zone_csv(spark, path).collect()]
    assert rows == [
        (1, "North, Side", 'The "Old" Mill', "Core Zone"),
        (None, "A", "B", "C"),
        (3, "Short", None, None),
        (4, "A", "B", "C"),
    ]


def test_running_the_lake_twice_changes_no_content(spark, small_dir, scratch):
    from tripyard.fleets import FLEETS
    from tripyard.plans import publish as snapshots
    from tripyard.plans.pipeline import run_lakehouse
    from tripyard.plans.reports import REFINED_TABLES
    from tripyard.plans.trusted import trusted_root, zones_root

    first = sorted(map(tuple, run_lakehouse(spark, small_dir, scratch, date(2021, 6, 1)).collect()))
    roots = [trusted_root(scratch, f) for f in FLEETS] + [zones_root(scratch)]
    roots += [f"{scratch}/refined/{t}" for t in REFINED_TABLES]

    def contents():
        return [sorted(map(tuple, snapshots.read_version(spark, r).collect()), key=str) for r in roots]

    before = contents()
    second = sorted(map(tuple, run_lakehouse(spark, small_dir, scratch, date(2021, 6, 1)).collect()))
    assert first == second
    assert contents() == before
    assert all(snapshots.current_version(spark, r) == 2 for r in roots if "zone_lookup" not in r)
