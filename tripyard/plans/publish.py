"""Versioned tables without a transaction log.

A table is a folder of version folders ``v000001``, ``v000002``, ... Each
publish writes a complete new version; a version counts only once Spark's
``_SUCCESS`` marker exists, so readers never see a half-written one, and
earlier versions stay readable. Nothing is ever deleted: replacing a table
means publishing a new version.

A version may also replace some partitions only. It then names the partition
folders that it takes over from earlier versions in ``_inherited/v000NNN``, so a
correction of one month moves no other month.

A version can also get a manifest, a text file listing its data files, at
``_manifests/v000NNN/manifest`` for readers that do not know about versions. This
assumes one writer per table at a time; it is not a full ACID protocol.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripyard.session import hadoop_fs, list_dir, path_exists

_VERSION = re.compile(r"^v(\d{6})$")


def version_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/v{version:06d}"


def versions(spark: SparkSession, table_root: str, complete_only: bool = True) -> list[int]:
    """Version numbers present under the table, oldest first."""
    found = []
    for name, is_dir, _ in list_dir(spark, table_root):
        match = _VERSION.match(name)
        if not (is_dir and match):
            continue
        number = int(match.group(1))
        if complete_only and not path_exists(spark, f"{version_path(table_root, number)}/_SUCCESS"):
            continue
        found.append(number)
    return sorted(found)


def current_version(spark: SparkSession, table_root: str) -> int | None:
    done = versions(spark, table_root)
    return done[-1] if done else None


def next_version(spark: SparkSession, table_root: str) -> int:
    """One past every version folder, complete or not, so a failed attempt is never reused."""
    existing = versions(spark, table_root, complete_only=False)
    return (existing[-1] + 1) if existing else 1


def publish(
    df: DataFrame,
    table_root: str,
    partition_by: tuple[str, ...] = (),
    compression: str = "snappy",
    manifest: bool = False,
    max_records_per_file: int | None = None,
    rows_per_page: int | None = None,
) -> int:
    """Write ``df`` as the table's next version and return its number.

    ``rows_per_page`` limits the rows of a Parquet page, the least that readers can skip."""
    spark = df.sparkSession
    version = next_version(spark, table_root)
    target = version_path(table_root, version)
    # Task outputs may move straight into the new folder (committer v2): the
    # version stays invisible until the job writes _SUCCESS, so readers never
    # see partial output, and the job commit skips a second round of renames.
    writer = (
        df.write.mode("errorifexists")
        .option("compression", compression)
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if rows_per_page:
        writer = writer.option("parquet.page.row.count.limit", rows_per_page)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if manifest:
        write_manifest(spark, table_root, version)
    return version


def read_version(
    spark: SparkSession, table_root: str, version: int | None = None, merge_schema: bool = False
) -> DataFrame:
    """The table at ``version``, or at its latest complete version.

    ``merge_schema`` reads the footers of all files, for tables that later
    appends gave more columns."""
    if version is None:
        version = current_version(spark, table_root)
        if version is None:
            raise FileNotFoundError(f"no complete version under {table_root}")
    elif version not in versions(spark, table_root):
        raise FileNotFoundError(f"version {version} of {table_root} is missing or incomplete")
    parts = [
        spark.read.option("basePath", base).option("mergeSchema", merge_schema).parquet(*paths)
        for base, paths in locations(spark, table_root, version).items()
    ]
    if len(parts) == 1:
        return parts[0]
    # a folder that stands for null gives no hint of its column's type; the other parts do
    types = {f.name: f.dataType for part in parts for f in part.schema if f.dataType != StringType()}
    alike = [part.select(*[F.col(f"`{c}`").cast(types.get(c, StringType())).alias(c) for c in part.columns]) for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), alike)


def _inherited_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/_inherited/v{version:06d}"


def locations(spark: SparkSession, table_root: str, version: int) -> dict[str, list[str]]:
    """Where a version's data lies: folders of versions, each with the folders to read in it."""
    own, listed = version_path(table_root, version), _inherited_path(table_root, version)
    found: dict[str, list[str]] = {}
    if path_exists(spark, listed):
        for row in spark.read.text(listed).collect():  # one line per partition folder
            owner, _, folder = row.value.partition("/")
            base = f"{table_root.rstrip('/')}/{owner}"
            found.setdefault(base, []).append(f"{base}/{folder}")
    if not found or any(is_dir and "=" in name for name, is_dir, _ in list_dir(spark, own)):
        found[own] = [own]
    return found


def _partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Partition folders under ``folder``, ``depth`` columns deep, relative to it."""
    names = [name for name, is_dir, _ in list_dir(spark, folder) if is_dir and "=" in name]
    return names if depth == 1 else [f"{n}/{below}" for n in names for below in _partition_folders(spark, f"{folder}/{n}", depth - 1)]


def partition_folder(names: tuple[str, ...], values: tuple) -> str:
    """The folder that Spark gives a partition of whole numbers or nulls."""
    return "/".join(f"{n}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for n, v in zip(names, values))


def replace_partitions(df: DataFrame, table_root: str, partition_by: tuple[str, ...], replaced: list[tuple]) -> int:
    """Publish a version that holds ``df`` in place of the named partitions and all others unchanged.

    ``df`` has rows of the replaced partitions only. The list of folders taken over is
    written first; the version counts once its data is complete."""
    spark = df.sparkSession
    current = current_version(spark, table_root)
    gone = {partition_folder(partition_by, values) for values in replaced}
    kept = []
    for base, paths in locations(spark, table_root, current).items():
        folders = _partition_folders(spark, base, len(partition_by)) if paths == [base] else [p[len(base) + 1 :] for p in paths]
        kept += [f"{base.rpartition('/')[2]}/{folder}" for folder in folders if folder not in gone]
    if kept:
        fs, path = hadoop_fs(spark, _inherited_path(table_root, next_version(spark, table_root)))
        out = fs.create(path, True)
        try:
            out.write(bytearray("".join(f"{k}\n" for k in sorted(kept)).encode("utf-8")))
        finally:
            out.close()
    return publish(df, table_root, partition_by)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each different row whose number of copies differs, with old_copies and new_copies.

    Rows need no key: they are equal when all columns are, null and NaN each equal to
    itself and 0.0 to -0.0. Columns are matched by name; one that only one side has is null on the
    other. Both sides are counted in one aggregation, so repeated rows combine before they move."""
    sides = [df.withColumns({"old_copies": F.lit(int(first)), "new_copies": F.lit(int(not first))}) for df, first in ((old, True), (new, False))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    columns = [c for c in both.columns if c not in ("old_copies", "new_copies")]
    counted = both.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    return counted.where("old_copies != new_copies")


def changes(
    spark: SparkSession, table_root: str, old: int | None, new: int, keys: list[str], figure: str
) -> DataFrame:
    """``keys``, old_count and new_count of each figure that differs between two versions.

    A figure missing from a version is null there; ``old`` None means an empty table."""
    after = read_version(spark, table_root, new).select(*keys, F.col(figure).alias("new_count"))
    before = after.where(F.lit(False)) if old is None else read_version(spark, table_root, old).select(*keys, figure)
    both = before.toDF(*keys, "old_count").join(after, keys, "full")
    return both.where(~F.col("old_count").eqNullSafe(F.col("new_count"))).select(*keys, "old_count", "new_count")


def data_files(spark: SparkSession, table_root: str, version: int) -> list[str]:
    """Data files of one version, as Spark's file index lists them."""
    return sorted(read_version(spark, table_root, version).inputFiles())


def manifest_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/_manifests/v{version:06d}"


def write_manifest(spark: SparkSession, table_root: str, version: int) -> str:
    """List the version's data files, one path per line, in ``manifest``.

    The listing is metadata (file names only), written by the driver through
    the Hadoop file system: first to a hidden name, then renamed, so a reader
    never sees a partial manifest."""
    files = data_files(spark, table_root, version)
    target = manifest_path(table_root, version)
    fs, folder = hadoop_fs(spark, target)
    jvm = spark.sparkContext._jvm
    partial = jvm.org.apache.hadoop.fs.Path(folder, "_manifest.partial")
    out = fs.create(partial, False)
    try:
        out.write(bytearray("".join(f"{f}\n" for f in files).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(partial, jvm.org.apache.hadoop.fs.Path(folder, "manifest")):
        raise IOError(f"could not complete the manifest of {target}")
    return target


def read_manifest(spark: SparkSession, table_root: str, version: int | None = None) -> DataFrame:
    """Files named by a version's manifest (the current version by default)."""
    if version is None:
        version = current_version(spark, table_root)
    return spark.read.text(f"{manifest_path(table_root, version)}/manifest").select(F.col("value").alias("path"))


def read_from_manifest(spark: SparkSession, table_root: str, version: int | None = None) -> DataFrame:
    """Read a version through its manifest, as an outside reader would."""
    if version is None:
        version = current_version(spark, table_root)
    paths = [r.path for r in read_manifest(spark, table_root, version).collect()]
    base = version_path(table_root, version)
    if not paths:
        return read_version(spark, table_root, version).where(F.lit(False))
    return spark.read.option("basePath", base).parquet(*paths)
