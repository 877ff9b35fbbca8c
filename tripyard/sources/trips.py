"""Raw trip records and their standardised (trusted) shape.

Standardisation keeps every row: it drops the fleet's dropped columns, renames
the source columns (ignoring case), turns the payment code into an int, casts
every other column to the fleet's declared type so batches with drifting types
line up, and adds the pickup year and month as partition columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.fleets import FLEETS, Fleet
from tripyard.sources.footers import files_by_schema


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder, stored as ``{name}.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, source_dir: str, fleet: Fleet) -> DataFrame:
    """The fleet's raw trip records as landed, schema from the Parquet footers."""
    return spark.read.parquet(fleet.raw_path(source_dir))


def read_raw_files(spark: SparkSession, paths: list[str], fleet: Fleet) -> DataFrame:
    """Standardised rows of several landed files whose columns may drift.

    Files are grouped by footer schema so each group is one scan; the groups are
    standardised separately (which casts them to one shape) and concatenated.
    Columns that only some files carry are kept and are null for the others.
    Rows without a source_file get the key of the landed file they lie in.
    """
    parts = []
    for group in files_by_schema(spark, paths) if paths else []:
        raw = spark.read.parquet(*group)
        if "source_file" not in raw.columns:
            key = F.regexp_extract("_metadata.file_path", r"(raw/[^/]+/[^/]+)$", 1)
            raw = raw.withColumn("source_file", key)
        parts.append(standardized_fleet(raw, fleet, new_columns(raw, fleet)))
    if not parts:
        raise ValueError(f"no input files for fleet {fleet.name}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def new_columns(df: DataFrame, fleet: Fleet) -> tuple[str, ...]:
    """Columns of raw rows that the fleet's declaration does not know."""
    known = {name.lower() for name, _ in fleet.raw_columns}
    return tuple(c for c in df.columns if c.lower() not in known)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def standardized_fleet(df: DataFrame, fleet: Fleet, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows of one fleet in the trusted shape (see module docstring),
    followed by the ``keep`` columns unchanged.

    The projection is sent to Spark as one list of SQL expressions, so
    building it costs one call however many columns a fleet has."""
    lower = {c.lower(): c for c in df.columns}
    expressions = []
    for raw_name, raw_type in fleet.raw_columns:
        if raw_name in fleet.drops:
            continue
        target = _quoted(fleet.renames.get(raw_name, raw_name))
        actual = lower.get(raw_name.lower())
        spark_type = "int" if raw_name == "payment_type" else raw_type
        if actual is None:
            expressions.append(f"CAST(NULL AS {spark_type}) AS {target}")
        else:
            expressions.append(f"try_cast({_quoted(actual)} AS {spark_type}) AS {target}")
    actual_pickup = lower.get(fleet.pickup.lower())
    pickup = f"try_cast({_quoted(actual_pickup)} AS timestamp_ntz)" if actual_pickup else "CAST(NULL AS timestamp_ntz)"
    expressions += [f"year({pickup}) AS year", f"month({pickup}) AS month"]
    expressions += [_quoted(c) for c in keep]
    return df.selectExpr(*expressions)


def standardized_trips(spark: SparkSession, source_dir: str, fleet: Fleet) -> DataFrame:
    return standardized_fleet(raw_trips(spark, source_dir, fleet), fleet)


def tagged(df: DataFrame, fleet: Fleet) -> DataFrame:
    return df.withColumn("taxi_type", F.lit(fleet.label))


def trip_facts(spark: SparkSession, source_dir: str, fleets: tuple[Fleet, ...] = FLEETS) -> DataFrame:
    """Standardised trips of all fleets in one frame, tagged with ``taxi_type``.

    Columns one fleet lacks are null for it. Queries select what they need and
    Catalyst prunes the scans of both fleets down to those columns.
    """
    parts = [tagged(standardized_trips(spark, source_dir, f), f) for f in fleets]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def facts_of(frames: dict[str, DataFrame]) -> DataFrame:
    """Like ``trip_facts`` but over already standardised frames keyed by label."""
    parts = [df.withColumn("taxi_type", F.lit(label)) for label, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
