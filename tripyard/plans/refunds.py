"""Pair refunds with the charges that they reverse.

A reversed trip is recorded twice: once with what was charged and once with the
same amount below zero. Both records together are no trip and no income.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a refund has in common with its charge, apart from the amount.
CASE = ("taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")


def settle(trips: DataFrame, lake_root: str) -> DataFrame:
    """Remove refunds and the charges they reverse; report both per fleet and pickup month.

    ``trips`` has taxi_type and the trusted columns. A refund reverses a charge of the
    same fleet, vendor, times and zones (null equals null) and of exactly the opposite
    amount; equal records pair one to one. Amounts that are zero, null or NaN are neither.
    Writes the trips that remain to ``trips_after_refunds`` and, of them, the refunds
    without a charge to ``open_refunds``, both under ``lake_root``, a folder of this run.

    Returns taxi_type, year, month, charges, refunds, pairs and net_amount, which is what
    all charges and refunds that are not paired add up to."""
    spark = trips.sparkSession
    amount = F.nanvl("total_amount", F.lit(0.0))
    sided = trips.withColumns({"_side": F.coalesce(F.signum(amount), F.lit(0.0)).cast("int"), "_amount": F.abs(amount)})
    counts = [F.count_if(F.col("_side") == side).alias(name) for side, name in ((1, "charges"), (-1, "refunds"))]
    cases = sided.where("_side != 0").groupBy(*CASE, "_amount").agg(*counts).withColumn("pairs", F.least("charges", "refunds"))
    cases.write.parquet(f"{lake_root}/refund_cases")
    cases = spark.read.parquet(f"{lake_root}/refund_cases")

    keys = [*CASE, "_amount"]
    reversed_ = cases.where("pairs > 0").select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("pairs").alias("_pairs"))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys] + [F.col("_side") != 0]
    others = sided.join(reversed_, same, "left_anti")
    # only records of one trip with a refund are numbered, so the groups are small
    nth = F.row_number().over(Window.partitionBy(*keys, "_side").orderBy("source_file"))
    left = sided.join(reversed_, same).withColumn("_nth", nth).where("_nth > _pairs")
    others.select(*trips.columns).unionByName(left.select(*trips.columns)).write.parquet(f"{lake_root}/trips_after_refunds")
    remaining = spark.read.parquet(f"{lake_root}/trips_after_refunds")
    remaining.where("total_amount < 0").write.parquet(f"{lake_root}/open_refunds")

    month = [F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")]
    sums = [F.sum(c).alias(c) for c in ("charges", "refunds", "pairs")]
    net = F.round(F.sum(F.col("_amount") * (F.col("charges") - F.col("refunds"))), 2).alias("net_amount")
    return cases.groupBy("taxi_type", *month).agg(*sums, net)
