import math

import pytest
from pyspark.sql import functions as F

from tripyard.fleets import GREEN, YELLOW
from tripyard.plans import batches, incremental
from tripyard.plans import publish as snapshots
from tripyard.plans.trusted import (
    compact_table,
    load_zones,
    partition_sizes,
    sized_for_writing,
    write_tasks,
    write_trusted,
)
from tripyard.sources.trips import read_raw_files, standardized_fleet

from conftest import raw_rows, ts

MIB = 1024 * 1024


def test_write_task_formula():
    assert [write_tasks(b) for b in (1024, 249 * MIB, 250 * MIB, 600 * MIB, 0)] == [1, 1, 2, 3, 1]
    with pytest.raises(ValueError):
        write_tasks(-1)


def test_drifting_batches_standardise_to_one_shape(spark, scratch):
    with_fee = raw_rows(spark, YELLOW, [{"pickup_datetime": ts("2019-01-02 00:00:00"), "payment_type": 2, "airport_fee": 1.25}])
    without_fee = raw_rows(
        spark, YELLOW, [{"pickup_datetime": ts("2019-02-02 00:00:00"), "passenger_count": 2, "payment_type": 1}],
        drop=("airport_fee",), types={"passenger_count": "bigint"},
    )
    with_fee.write.parquet(f"{scratch}/a")
    without_fee.write.parquet(f"{scratch}/b")
    both = read_raw_files(spark, [f"{scratch}/a", f"{scratch}/b"], YELLOW)
    single = standardized_fleet(with_fee, YELLOW)
    assert both.schema == single.schema
    assert "airport_fee" not in both.columns
    assert sorted(r.passenger_count or 0.0 for r in both.collect()) == [0.0, 2.0]


def test_standardise_keeps_every_row_and_types(spark):
    rows = [
        {"pickup_datetime": ts("2019-01-01 00:00:00"), "payment_type": 1.9},
        {"pickup_datetime": ts("2019-01-01 00:00:00"), "payment_type": 1.9},
        {"pickup_datetime": None, "payment_type": float("nan")},
    ]
    std = standardized_fleet(raw_rows(spark, GREEN, rows), GREEN)
    got = sorted((r.payment_type, r.year, r.month) for r in std.collect() if r.year) + [
        (r.payment_type, r.year, r.month) for r in std.collect() if r.year is None
    ]
    assert got == [(1, 2019, 1), (1, 2019, 1), (None, None, None)]
    assert dict(std.dtypes)["payment_type"] == "int" and std.columns[-2:] == ["year", "month"]


def test_rebuild_replaces_and_append_adds(spark, scratch):
    root = f"{scratch}/green"
    std = standardized_fleet(raw_rows(spark, GREEN, [{"pickup_datetime": ts("2019-03-03 03:00:00")}, {}]), GREEN)
    write_trusted(std, root, 10)
    write_trusted(std, root, 10)
    assert snapshots.read_version(spark, root).count() == 2
    write_trusted(std, root, 10, mode="append")
    table = snapshots.read_version(spark, root)
    assert table.count() == 4
    assert table.where(F.col("year").isNull()).count() == 2


def test_zone_reload_replaces_only_its_partition(spark, scratch):
    lines = spark.createDataFrame([(1, "header"), (2, '1,"A","B","C"')], "line_no bigint, line string")
    from datetime import date

    load_zones(spark, lines, scratch, date(2021, 5, 3))
    load_zones(spark, lines, scratch, date(2021, 5, 20))
    table = load_zones(spark, lines, scratch, date(2021, 6, 1))
    got = sorted((r.year, r.month) for r in table.collect())
    assert got == [(2021, 5), (2021, 6)]


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    root = f"{scratch}/yellow"
    rows = [{"pickup_datetime": ts(f"2019-0{m}-01 0{h}:00:00"), "trip_distance": float(h)} for m in (1, 2) for h in range(5)]
    std = standardized_fleet(raw_rows(spark, YELLOW, rows + [{}]), YELLOW)
    for _ in range(3):
        write_trusted(std.repartition(3), root, 10, mode="append")
    before = sorted(map(tuple, snapshots.read_version(spark, root).collect()), key=str)
    version = compact_table(spark, root, target_bytes=1024)
    after = sorted(map(tuple, snapshots.read_version(spark, root, version).collect()), key=str)
    assert before == after
    old = {(r.year, r.month): r.bytes for r in partition_sizes(spark, root, version - 1).collect()}
    from tripyard.session import hadoop_fs

    fs, jpath = hadoop_fs(spark, snapshots.version_path(root, version))
    files: dict = {}
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath()
        if not p.getName().startswith(("_", ".")):
            files[p.getParent().toString()] = files.get(p.getParent().toString(), 0) + 1
    assert max(files.values()) <= max(math.ceil(b / 1024) for b in old.values()) + 1


def _summary(spark, root):
    table = snapshots.read_version(spark, root)
    return sorted(map(tuple, incremental.partition_summary(table, "Green").collect()), key=str)


def test_incremental_runs_equal_one_full_build(spark, scratch, monkeypatch):
    jan = "raw/green_taxi/trip_2019_01.parquet"
    feb = "raw/green_taxi/trip_2019_02.parquet"
    mar = "raw/green_taxi/trip_2019_03.parquet"
    rows = [
        {"pickup_datetime": ts("2019-01-05 10:00:00"), "source_file": jan},
        {"pickup_datetime": ts("2019-01-05 10:00:00"), "source_file": jan},
        {"pickup_datetime": ts("2019-02-07 10:00:00"), "source_file": feb},
        # A late January pickup delivered in the February file.
        {"pickup_datetime": ts("2019-01-31 23:00:00"), "source_file": feb},
        {"pickup_datetime": None, "source_file": mar},
    ]
    raw = raw_rows(spark, GREEN, rows)
    full_root = f"{scratch}/full"
    write_trusted(standardized_fleet(raw, GREEN), full_root, 10)
    assert incremental.load_new_files(spark, raw, GREEN, full_root) == 0
    compact_table(spark, full_root)
    assert incremental.load_new_files(spark, raw, GREEN, full_root) == 0

    root = f"{scratch}/runs"
    assert incremental.load_new_files(spark, raw.where(F.col("source_file") == jan), GREEN, root) == 1

    # A run that stops after recording its files but before moving them in.
    move = batches.move_staged

    def stop(spark_, root_, batch):
        if batch == 2:
            raise RuntimeError("stopped")
        move(spark_, root_, batch)

    with monkeypatch.context() as patch:
        patch.setattr(batches, "move_staged", stop)
        with pytest.raises(RuntimeError):
            incremental.load_new_files(spark, raw.where(F.col("source_file") != mar), GREEN, root)

    # A run that stops while writing: staged data without a commit marker.
    orphan = raw.where(F.col("source_file") == mar)
    standardized_fleet(orphan, GREEN).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/_staging/b000009")

    assert incremental.load_new_files(spark, raw, GREEN, root) == 1
    assert incremental.load_new_files(spark, raw, GREEN, root) == 0
    assert _summary(spark, root) == _summary(spark, full_root)
    jan_rows = snapshots.read_version(spark, root).where((F.col("year") == 2019) & (F.col("month") == 1)).count()
    assert jan_rows == 3


def test_records_per_file_cap_splits_files(spark, scratch):
    import os

    root = f"{scratch}/capped"
    rows = [{"pickup_datetime": ts("2019-05-05 05:00:00")} for _ in range(10)]
    write_trusted(standardized_fleet(raw_rows(spark, GREEN, rows), GREEN), root, 10, max_records_per_file=3)
    folder = f"{snapshots.version_path(root, 1)}/year=2019/month=5".replace("file:", "")
    assert len([n for n in os.listdir(folder) if n.endswith(".parquet")]) == 4
    assert snapshots.read_version(spark, root).count() == 10


def test_incremental_load_takes_rows_without_a_file_once(spark, scratch):
    jan = "raw/green_taxi/trip_2019_01.parquet"
    rows = [{"pickup_datetime": ts("2019-01-05 10:00:00"), "source_file": name} for name in (jan, None, None)]
    raw, root = raw_rows(spark, GREEN, rows), f"{scratch}/runs"
    assert incremental.load_new_files(spark, raw.where("source_file IS NOT NULL"), GREEN, root) == 1
    assert incremental.load_new_files(spark, raw, GREEN, root) == 1
    assert incremental.load_new_files(spark, raw, GREEN, root) == 0
    assert snapshots.read_version(spark, root).count() == 3
    assert spark.read.parquet(f"{root}/_ledger/b000002").first().source_file == incremental.NO_FILE


def test_large_input_is_sorted_in_several_tasks(spark):
    rows = [{"pickup_datetime": ts(f"2019-0{1 + k % 2}-03 10:00:00"), "total_amount": float(k)} for k in range(400)]
    std = standardized_fleet(raw_rows(spark, GREEN, rows), GREEN)
    sized = sized_for_writing(std, 200 * MIB)
    tasks = sized.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.countDistinct("month").alias("months")).collect()
    assert sum(t.n for t in tasks) == 400 and len(tasks) >= 6
    assert max(t.n for t in tasks) < 150 and sum(t.months for t in tasks) <= len(tasks) + 1


def test_many_rows_in_few_bytes_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("tripyard.plans.sizing.ROWS_PER_TASK", 100)
    rows = [{"pickup_datetime": ts(f"2019-0{1 + k % 2}-03 10:00:00"), "total_amount": float(k)} for k in range(400)]
    sized = sized_for_writing(standardized_fleet(raw_rows(spark, GREEN, rows), GREEN), 10)
    tasks = [r["count"] for r in sized.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 400 and max(tasks) < 200
