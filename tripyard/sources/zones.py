"""The zone lookup, which arrives as CSV text: one row per line of the file.

Line 1 is a header and is skipped unread, blank lines are skipped, and every
other line binds its fields by position to location_id, borough, zone and
service_zone. A non-integer id becomes null, missing fields are null and
extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import csv_fields, csv_value

ZONE_FIELDS = ("location_id", "borough", "zone", "service_zone")


def split_zone_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their raw field array: line_no, line, fields, blank."""
    return (
        lines.where(F.col("line_no") != 1)
        .withColumn("blank", F.trim(F.col("line"), F.lit(" ")) == "")
        .withColumn("fields", csv_fields("line"))
    )


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Typed zone rows with their line number; lines repeating an id all stay."""
    split = split_zone_lines(lines).where(~F.col("blank"))
    values = [csv_value(F.try_element_at("fields", F.lit(i + 1))) for i in range(len(ZONE_FIELDS))]
    return split.select(
        "line_no",
        values[0].try_cast("int").alias("location_id"),
        values[1].alias("borough"),
        values[2].alias("zone"),
        values[3].alias("service_zone"),
    )


def zone_attributes(parsed: DataFrame) -> DataFrame:
    """One row per defined location id; for a repeated id the lowest line wins."""
    first = F.min_by(F.struct("borough", "zone", "service_zone"), F.col("line_no"))
    return (
        parsed.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(first.alias("z"))
        .select(
            F.col("location_id").cast("bigint").alias("location_id"),
            "z.borough",
            "z.zone",
            "z.service_zone",
        )
    )


# The lookup file's declared columns, bound by position.
ZONE_CSV_SCHEMA = "location_id int, borough string, zone string, service_zone string"


def read_zone_csv(spark, path: str):
    """A landed zone lookup CSV file read under its declared schema.

    The header line is skipped, not matched; fields bind by position, a doubled
    quote inside quotes reads as one quote, a bad id or a missing field is
    null and extra fields are dropped."""
    return (
        spark.read.schema(ZONE_CSV_SCHEMA)
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def file_lines(spark, path: str) -> DataFrame:
    """A landed lookup file as line_no and line. The lookup is small, so its lines are numbered in one task."""
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\r?\n")))
    return lines.select((F.col("pos") + 1).cast("long").alias("line_no"), F.col("col").alias("line"))
