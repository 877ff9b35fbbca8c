import pytest

from tripyard.plans import publish as snapshots


def test_versions_manifest_and_unfinished_publish(spark, scratch):
    root = f"{scratch}/table"
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    assert snapshots.publish(first, root, manifest=True) == 1
    assert snapshots.publish(second, root, manifest=True) == 2
    # A third version whose writer stopped before committing.
    second.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        snapshots.version_path(root, 3)
    )
    assert snapshots.current_version(spark, root) == 2
    assert snapshots.next_version(spark, root) == 4
    assert sorted(r.k for r in snapshots.read_version(spark, root).collect()) == [2, 3]
    assert [r.k for r in snapshots.read_version(spark, root, 1).collect()] == [1]
    with pytest.raises(FileNotFoundError):
        snapshots.read_version(spark, root, 3)
    listed = [r.path for r in snapshots.read_manifest(spark, root).collect()]
    assert listed and all("/v000002/" in p for p in listed)
    assert sorted(r.k for r in snapshots.read_from_manifest(spark, root).collect()) == [2, 3]


def test_partitioned_manifest_keeps_partition_columns(spark, scratch):
    root = f"{scratch}/parts"
    df = spark.createDataFrame([(1, 2019, 1), (2, None, None)], "k int, year int, month int")
    snapshots.publish(df, root, ("year", "month"), manifest=True)
    back = snapshots.read_from_manifest(spark, root)
    assert sorted(map(tuple, back.select("k", "year", "month").collect()), key=str) == [(1, 2019, 1), (2, None, None)]
