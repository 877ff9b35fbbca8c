"""Connected components of a large graph with DataFrame operations only.

Alternates two steps until nothing changes. In the first, every node links its
larger neighbours to the smallest node it sees; in the second, its smaller
neighbours. Each keeps the graph's components and flattens them towards stars
around their smallest nodes, in a number of steps that grows with the logarithm
of a component's size. The least neighbour is an aggregate that combines before
the shuffle, and edges meet it in a join whose large keys Spark can split, so a
node with very many links does not gather in one task. Each step's edges are
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import new_lake


def _written(edges: DataFrame, root: str, step: int) -> DataFrame:
    path = f"{root}/{step}"
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step; every edge has a > b."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(least, "a")
    if larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    linked = joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with a link to another; component is its smallest member.

    ``edges`` has two columns of one sortable type; repeated, reversed and self
    links and links with a null do no harm."""
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    root, step = new_lake(edges.sparkSession, "components"), 0
    edges = edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = _written(edges, root, step), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, step = now, step + 1
        edges = _written(_star(_star(edges, True), False), root, step)
