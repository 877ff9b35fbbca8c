"""Shared fixtures: one local Spark session for the whole run, and builders of
small raw trip tables from hand-written rows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from tripyard.fleets import GREEN, YELLOW, Fleet


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tripyard-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripyard-tests-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="tripyard-test-")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def raw_rows(spark, fleet: Fleet, rows: list[dict], drop: tuple[str, ...] = (), types: dict | None = None):
    """A raw trip table of ``fleet`` holding ``rows``; unnamed columns are null.

    Keys may use the trusted names pickup_datetime and dropoff_datetime."""
    types = types or {}
    names = [(n, types.get(n, t)) for n, t in fleet.raw_columns if n not in drop]
    alias = {"pickup_datetime": fleet.pickup, "dropoff_datetime": fleet.dropoff}
    data = []
    for row in rows:
        row = {alias.get(k, k): v for k, v in row.items()}
        row.setdefault("source_file", f"raw/{fleet.name}_taxi/trip_2019_01.parquet")
        data.append(tuple(row.get(n) for n, _ in names))
    schema = ", ".join(f"`{n}` {t}" for n, t in names)
    return spark.createDataFrame(data, schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_source(spark, folder: str, green_rows: list[dict], yellow_rows: list[dict], **tables) -> str:
    """A source folder with raw trip tables (and any other tables given as DataFrames)."""
    raw_rows(spark, GREEN, green_rows).write.parquet(f"{folder}/green_trip_records.parquet")
    raw_rows(spark, YELLOW, yellow_rows).write.parquet(f"{folder}/yellow_trip_records.parquet")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
