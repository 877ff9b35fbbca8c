"""Corrected files replace their own rows and nothing else."""

import pytest

from conftest import raw_rows, ts
from tripyard.fleets import GREEN
from tripyard.plans import corrections, incremental, trusted
from tripyard.plans import publish as snapshots
from tripyard.sources.trips import standardized_fleet

JAN, FEB, MAR = (f"raw/green_taxi/trip_2019_0{m}.parquet" for m in (1, 2, 3))


def _row(when, file, fare=1.0):
    return {"pickup_datetime": when and ts(when), "source_file": file, "fare_amount": fare}


FIRST = [
    _row("2019-01-05 10:00:00", JAN), _row("2019-01-05 10:00:00", JAN), _row(None, JAN),
    _row("2019-01-31 23:00:00", FEB), _row("2019-02-03 10:00:00", FEB), _row("2008-12-31 10:00:00", FEB),
    _row("2019-03-03 10:00:00", MAR),
]
CORRECTED = [_row("2019-02-03 10:00:00", FEB, 2.0), _row("2019-04-01 00:10:00", FEB)]


def _rows(table):
    return sorted(map(str, table.select("pickup_datetime", "source_file", "fare_amount", "year", "month").collect()))


def _expected(spark, *rows):
    return _rows(standardized_fleet(raw_rows(spark, GREEN, list(rows)), GREEN))


@pytest.fixture()
def loaded(spark, scratch):
    root = trusted.trusted_root(scratch, GREEN)
    trusted.write_trusted(standardized_fleet(raw_rows(spark, GREEN, FIRST), GREEN), root, 10)
    return root


def test_only_the_changed_files_rows_are_replaced(spark, loaded):
    again = raw_rows(spark, GREEN, CORRECTED + FIRST[:3])  # January comes again as it was
    assert corrections.reload_files(spark, again, GREEN, loaded) == [FEB]
    table = snapshots.read_version(spark, loaded)
    assert _rows(table) == _expected(spark, *FIRST[:3], FIRST[6], *CORRECTED)
    # March was not written again, and the partition of which no row is left has gone
    folders = {f.split("/v00000")[1].rsplit("/", 1)[0] for f in table.inputFiles()}
    assert "1/year=2019/month=3" in folders and not any("2008" in f for f in folders)
    assert corrections.reload_files(spark, again, GREEN, loaded) == []
    assert snapshots.current_version(spark, loaded) == 2


def test_a_stopped_reload_changes_nothing_and_is_done_again(spark, loaded, monkeypatch):
    again = raw_rows(spark, GREEN, CORRECTED)
    publish = snapshots.publish

    def stop(df, root, *args, **kwargs):
        target = snapshots.version_path(root, snapshots.next_version(spark, root))
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("year", "month").parquet(target)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "publish", stop)
        with pytest.raises(RuntimeError):
            corrections.reload_files(spark, again, GREEN, loaded)
    assert snapshots.publish is publish
    assert _rows(snapshots.read_version(spark, loaded)) == _expected(spark, *FIRST)
    assert corrections.reload_files(spark, again, GREEN, loaded) == [FEB]
    assert _rows(snapshots.read_version(spark, loaded)) == _expected(spark, *FIRST[:3], FIRST[6], *CORRECTED)


def test_new_emptied_and_nameless_files(spark, scratch, loaded):
    nameless = [_row("2019-01-07 00:00:00", None)]
    new = raw_rows(spark, GREEN, nameless)
    assert corrections.reload_files(spark, new, GREEN, loaded, files=[JAN]) == [None, JAN]
    assert _rows(snapshots.read_version(spark, loaded)) == _expected(spark, *FIRST[3:], *nameless)
    fresh = f"{scratch}/fresh"
    assert corrections.reload_files(spark, new, GREEN, fresh) == [None]
    assert _rows(snapshots.read_version(spark, fresh)) == _expected(spark, *nameless)


def test_later_loads_and_compaction_see_every_partition(spark, loaded):
    corrections.reload_files(spark, raw_rows(spark, GREEN, CORRECTED), GREEN, loaded)
    april = _row("2019-03-09 00:00:00", "raw/green_taxi/trip_2019_04.parquet")
    assert incremental.load_new_files(spark, raw_rows(spark, GREEN, [*FIRST, april]), GREEN, loaded) == 1
    want = _expected(spark, *FIRST[:3], FIRST[6], *CORRECTED, april)
    assert _rows(snapshots.read_version(spark, loaded)) == want
    corrections.reload_files(spark, raw_rows(spark, GREEN, [_row("2019-03-03 10:00:00", MAR, 5.0)]), GREEN, loaded)
    trusted.compact_table(spark, loaded)
    want = _expected(spark, *FIRST[:3], _row("2019-03-03 10:00:00", MAR, 5.0), *CORRECTED, april)
    assert _rows(snapshots.read_version(spark, loaded)) == want
    version = snapshots.current_version(spark, loaded)
    assert list(snapshots.locations(spark, loaded, version)) == [snapshots.version_path(loaded, version)]


def test_row_changes_are_a_difference_of_counts(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, nan), (3, None), (4, 1.0)], "k int, v double")
    new = spark.createDataFrame([(1, 0.0), (2, nan), (3, None), (3, None), (5, 1.0)], "k int, v double")
    got = sorted(map(tuple, snapshots.row_changes(old, new).collect()))
    assert got == [(1, 0.0, 2, 1), (3, None, 1, 2), (4, 1.0, 1, 0), (5, 1.0, 0, 1)]
    assert sorted((r.k, r.new_copies, r.old_copies) for r in snapshots.row_changes(new, old).collect()) == [(k, o, n) for k, _, o, n in got]
    assert snapshots.row_changes(old, old).count() == 0
