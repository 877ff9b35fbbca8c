"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb

SOURCE_TABLES = (
    "green_trip_records",
    "yellow_trip_records",
    "zone_lookup_csv",
    "bucket_objects",
    "ingest_requests",
    "schema_registry",
)


def data_dir(scale: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), f"{v:.4g}" if isinstance(v, float) else str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, sql: str, source_dir: str, rel_tol: float = 1e-9) -> None:
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duckdb_rows(sql, source_dir))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
