"""Landing by content, and trusted tables that follow the landing folder."""

import os

import pytest

from conftest import raw_rows
from tripyard.plans import trusted
from tripyard.sources.footers import declared_columns, files_by_schema, schema_history

SOURCE = {"trip data/green_tripdata_2020-01.parquet": b"jan", "trip data/green_tripdata_2020-02.parquet": b"feb", "misc/notes.txt": b"-"}


def _write(root, files):
    for key, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with open(f"{root}/{key}", "wb") as out:
            out.write(content)


def _landed(scratch, month):
    with open(f"{scratch}/landing/raw/green_taxi/trip_2020_{month}.parquet", "rb") as landed:
        return landed.read()


def _source_month(spark, scratch, fleet, month, rows):
    folder = f"{scratch}/written/{fleet.name}{month}{len(os.listdir(scratch))}{len(rows)}"
    raw_rows(spark, fleet, rows).drop("source_file").coalesce(1).write.parquet(folder)
    (part,) = [n for n in os.listdir(folder) if n.endswith(".parquet")]
    with open(f"{folder}/{part}", "rb") as written:
        _write(f"{scratch}/source", {f"trip data/{fleet.name}_tripdata_2020-{month}.parquet": written.read()})


def test_footers_tell_how_columns_drift(spark, scratch):
    tables = {"a": "1 AS id, 'x' AS name", "b": "1 AS id, 'x' AS name", "c": "CAST(1 AS BIGINT) AS ID, TIMESTAMP_NTZ '2020-01-01' AS at"}
    for name, columns in tables.items():
        spark.sql(f"SELECT {columns}").write.parquet(f"{scratch}/{name}")
    paths = [f"{scratch}/{n}" for n in tables]
    assert files_by_schema(spark, paths) == [paths[:2], paths[2:]]
    months = spark.createDataFrame([(p, "Green", f"2020-0{k}") for k, p in enumerate(paths, 1)], "path string, taxi_type string, file_month string")
    got = sorted(tuple(r)[1:] for r in schema_history(declared_columns(spark, paths).join(months, "path")).collect())
    assert got == [
        ("ID", "bigint", 1, "2020-03", "2020-03"), ("at", "timestamp_ntz", 1, "2020-03", "2020-03"),
        ("id", "int", 2, "2020-01", "2020-02"), ("name", "string", 2, "2020-01", "2020-02"),
    ]
