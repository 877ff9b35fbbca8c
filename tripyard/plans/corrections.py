"""Replace a file's rows in a trusted table when a corrected version of it arrives.

The table itself tells which version of a file it holds: the rows of a delivered
file are compared with the rows loaded under its name by count and hash. Only files
that differ are replaced. Their old rows may lie in any partition, and other files'
rows lie beside them, so the partitions that hold an old or a new row are written
anew and all others are taken over where they lie. The result is one new version of
the table: a run that stops before it is complete leaves the table as it was, and
the next run does all of it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import Fleet
from tripyard.plans import batches
from tripyard.plans import publish as snapshots
from tripyard.plans.trusted import PARTITION_COLUMNS
from tripyard.sources.trips import new_columns, standardized_fleet


def file_contents(rows: DataFrame) -> DataFrame:
    """source_file with the number and the summed hashes of its rows, equal for equal rows in any order."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(rows.columns)])
    # the halves of a hash are summed apart, which no number of rows in a file can overflow
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row_hash.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned(row_hash, 32)).alias("high"),
    )


def _partitions(rows: DataFrame) -> set[tuple]:
    """Partitions that hold any of the rows; a calendar's worth at most."""
    return {tuple(r) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()}


def reload_files(spark: SparkSession, delivered: DataFrame, fleet: Fleet, table_root: str, files: list[str] | None = None) -> list[str]:
    """Bring the table up to date with delivered raw rows; return the files that were new or had changed.

    ``files`` names the delivered files. It is needed only when one of them may have no
    rows left; otherwise the rows tell. Rows without a source_file count as one file."""
    return reload_standardized(spark, standardized_fleet(delivered, fleet, new_columns(delivered, fleet)), table_root, files)


def reload_standardized(spark: SparkSession, rows: DataFrame, table_root: str, files: list[str] | None = None) -> list[str]:
    """The same for rows that are already in the trusted shape."""
    batches.settle(spark, table_root)
    version = snapshots.current_version(spark, table_root)
    if version is None:
        snapshots.publish(rows.hint("rebalance", *PARTITION_COLUMNS), table_root, PARTITION_COLUMNS)
        return sorted({r.source_file for r in rows.select("source_file").distinct().collect()} | set(files or []), key=str)
    table = snapshots.read_version(spark, table_root, version, merge_schema=True)
    columns = table.columns + [c for c in rows.columns if c not in table.columns]
    table, rows = (df.select("*", *[F.lit(None).alias(c) for c in columns if c not in df.columns]).select(*columns) for df in (table, rows))

    sent = {r.source_file: tuple(r) for r in file_contents(rows).collect()}
    names = set(sent) | set(files or [])
    loaded = {r.source_file: tuple(r) for r in file_contents(table.where(_among(names))).collect()}
    changed = {name for name in names if sent.get(name) != loaded.get(name)}
    if not changed:
        return []
    fresh = rows.where(_among(changed))
    touched = _partitions(fresh) | _partitions(table.where(_among(changed)))
    # an expression over partition columns alone, so that other folders are not read
    month = F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0))
    beside = table.where(month.isin([0 if None in p else p[0] * 100 + p[1] for p in touched]) & ~_among(changed))
    snapshots.replace_partitions(
        beside.unionByName(fresh).hint("rebalance", *PARTITION_COLUMNS), table_root, PARTITION_COLUMNS, sorted(touched, key=str)
    )
    return sorted(changed, key=str)


def _among(names: set[str | None]):
    """Whether source_file is one of the names, null included; monthly files are few, so the names reach the scan."""
    found = F.coalesce(F.col("source_file").isin([n for n in names if n is not None]), F.lit(False))
    return found | F.col("source_file").isNull() if None in names else found
