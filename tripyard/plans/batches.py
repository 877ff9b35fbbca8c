"""Batches of staged files on their way into a table's current version.

A batch counts as loaded once its folder under ``_ledger`` is complete. Its data
files are then moved from ``_staging`` into the table, and a marker records that
all have arrived. Whoever replaces or extends the table calls ``settle`` first, so
a batch whose move was interrupted is neither lost nor added twice.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from tripyard.plans import publish as snapshots
from tripyard.session import hadoop_fs, list_dir, path_exists

_BATCH = re.compile(r"^b(\d{6})")
_MOVED = "_MOVED"


def next_batch(spark: SparkSession, table_root: str) -> int:
    """A number that no batch had before, complete or not."""
    names = [name for folder in ("_ledger", "_staging") for name, _, _ in list_dir(spark, f"{table_root}/{folder}")]
    return max((int(m.group(1)) for m in map(_BATCH.match, names) if m), default=0) + 1


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_fs(spark, path)
    fs.create(jpath, True).close()


def _current(spark: SparkSession, table_root: str) -> str:
    """Folder of the table's current version, creating an empty version 1."""
    version = snapshots.current_version(spark, table_root)
    target = snapshots.version_path(table_root, version or 1)
    if version is None:
        _touch(spark, f"{target}/_SUCCESS")
    return target


def move_staged(spark: SparkSession, table_root: str, batch: int) -> None:
    """Move the data files of a recorded batch into the current version."""
    staged, target = f"{table_root}/_staging/b{batch:06d}", _current(spark, table_root)
    fs, jstaged = hadoop_fs(spark, staged)
    if fs.exists(jstaged):
        start = len(fs.makeQualified(jstaged).toString()) + 1
        files, moves = fs.listFiles(jstaged, True), []
        while files.hasNext():
            path = files.next().getPath()
            if not path.getName().startswith(("_", ".")):
                moves.append((path, hadoop_fs(spark, f"{target}/{path.toString()[start:]}")[1]))
        for source, destination in moves:
            fs.mkdirs(destination.getParent())
            if not fs.rename(source, destination):
                raise IOError(f"could not move {source} to {destination}")
    _touch(spark, f"{table_root}/_ledger/b{batch:06d}/{_MOVED}")


def settle(spark: SparkSession, table_root: str) -> None:
    """Finish moving the batches that were recorded but have not fully arrived."""
    ledger = f"{table_root}/_ledger"
    for name, _, _ in sorted(list_dir(spark, ledger)):
        match, folder = _BATCH.match(name), f"{ledger}/{name}"
        if match and path_exists(spark, f"{folder}/_SUCCESS") and not path_exists(spark, f"{folder}/{_MOVED}"):
            move_staged(spark, table_root, int(match.group(1)))
