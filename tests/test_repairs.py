"""Long inputs and edge values of the graph, text, quality and catalog helpers."""

from __future__ import annotations

import pytest
from conftest import raw_rows
from pyspark.sql import functions as F

from tripyard.fleets import YELLOW
from tripyard.functions import csv_fields, csv_value
from tripyard.operators.graph import connected_components
from tripyard.plans.catalog import register_table
from tripyard.plans.quality import fare_mismatches


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(60).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(61), edges).collect()
    assert len(found) == 61 and {(r.component, r.component_size) for r in found} == {(0, 61)}


def test_a_very_long_quoted_field_parses(spark):
    text = 'a ""b"", c' * 10_000
    field = csv_value(csv_fields("line")[1])
    assert spark.createDataFrame([(f'1,"{text}",2',)], "line string").select(field).first()[0] == text.replace('""', '"')


def test_exactly_one_cent_is_rounding(spark):
    rows = [{"total_amount": t, "fare_amount": f} for t, f in ((20.01, 20.0), (10.01, 10.0), (10.02, 10.0))]
    assert fare_mismatches(raw_rows(spark, YELLOW, rows), YELLOW).first().mismatched_rows == 1


def test_managed_tables_are_not_dropped(spark, scratch):
    spark.sql("CREATE TABLE IF NOT EXISTS default.owned_here USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError):
        register_table(spark, "default", "owned_here", scratch, partitioned=False)
    assert spark.table("default.owned_here").count() == 1
    spark.sql("DROP TABLE default.owned_here")
