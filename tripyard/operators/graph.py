"""Graph algorithms over the zone-to-zone trip flow, as iterated DataFrame joins.

The graph has one node per zone id and one weighted edge per (pickup,
drop-off) pair, so both sides are bounded by the zone domain however many
trips there are; trips are aggregated into edges map-side first. An
iteration is a join of the current values with the edges and a grouped sum.

Iterations run in blocks: a block of ``BLOCK`` iterations is planned lazily
and then written as a reliable checkpoint, which cuts the lineage (a lost
executor recomputes at most one block) and is the only point where a number
(the change over the block) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Iterations planned between two checkpoints.
BLOCK = 10

# Largest edge table sent whole to every task; beyond it the joins shuffle.
BROADCAST_ROWS = 2_000_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when its counted size is within the bound."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def flow_pairs(facts: DataFrame) -> DataFrame:
    """src, dst, weight for every (pickup, drop-off) pair, nulls included:
    one scan of the trips, bounded by the zone domain squared."""
    return facts.groupBy(
        F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def flow_edges(pairs: DataFrame) -> DataFrame:
    """Weighted edges between zones: pairs with both ends known, self-loops kept."""
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def flow_nodes(pairs: DataFrame) -> DataFrame:
    """Every zone id seen as a pickup or drop-off, with or without a partner."""
    ids = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Weighted PageRank: location_id, rank, with ranks summing to 1.

    Solves r(v) = (1-d)/N + d (sum_u r(u) w(u,v) / W(u) + D/N), where D is the
    rank held by dangling nodes (no out-weight). D is carried by one extra
    "sink" node: every dangling node sends its whole rank to the sink, and the
    sink sends its value to every node in equal parts. The sink's value lags
    by one iteration, which leaves the fixed point unchanged, so no iteration
    needs a global sum on the driver. Each iteration shrinks the change by the
    damping factor, so it always falls below the tolerance."""
    nodes = nodes.select("id").persist()
    n = nodes.count()
    if n == 0:
        nodes.unpersist()
        return nodes.select(F.col("id").alias("location_id"), F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    real = edges.join(out_weight, "src").select(
        "src", F.lit(False).alias("src_sink"), "dst", F.lit(False).alias("dst_sink"),
        (F.col("weight") / F.col("out")).alias("p"),
    )
    dangling = nodes.join(out_weight.select(F.col("src").alias("id")), "id", "left_anti").select(
        F.col("id").alias("src"), F.lit(False).alias("src_sink"), F.lit(0).cast("bigint").alias("dst"),
        F.lit(True).alias("dst_sink"), F.lit(1.0).alias("p"),
    )
    spread = nodes.select(
        F.lit(0).cast("bigint").alias("src"), F.lit(True).alias("src_sink"), F.col("id").alias("dst"),
        F.lit(False).alias("dst_sink"), F.lit(1.0 / n).alias("p"),
    )
    # A zero-weight loop keeps the sink present in every iteration's output;
    # every node is reached by the sink's spread edges, so each iteration's
    # grouped sums hold exactly one row per vertex.
    keep_sink = nodes.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(0).cast("bigint").alias("src"), F.lit(True).alias("src_sink"), F.lit(0).cast("bigint").alias("dst"),
        F.lit(True).alias("dst_sink"), F.lit(0.0).alias("p"),
    )
    transitions = real.unionByName(dangling).unionByName(spread).unionByName(keep_sink).checkpoint(eager=True)
    transitions = _small(transitions, transitions.count())
    vertices = nodes.select("id", F.lit(False).alias("sink")).unionByName(
        nodes.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(0).cast("bigint").alias("id"), F.lit(True).alias("sink")
        )
    ).checkpoint(eager=True)
    ranks = vertices.select("id", "sink", F.when(F.col("sink"), F.lit(0.0)).otherwise(F.lit(1.0 / n)).alias("rank"))
    ranks = ranks.checkpoint(eager=True)

    def step(current: DataFrame) -> DataFrame:
        contributions = (
            current.join(transitions, (current.id == transitions.src) & (current.sink == transitions.src_sink))
            .groupBy(F.col("dst").alias("id"), F.col("dst_sink").alias("sink"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        value = F.when(F.col("sink"), F.col("c")).otherwise(F.lit((1.0 - damping) / n) + damping * F.col("c"))
        return contributions.select("id", "sink", value.alias("rank"))

    while True:
        start = ranks
        for _ in range(BLOCK):
            ranks = step(ranks)
        ranks = ranks.checkpoint(eager=True)
        change = (
            ranks.alias("a").join(start.alias("b"), ["id", "sink"])
            .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))))
            .first()[0]
        )
        if change < tolerance:
            break
    nodes.unpersist()
    return ranks.where(~F.col("sink")).select(F.col("id").alias("location_id"), "rank")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """location_id, component (smallest id in its component), component_size.

    Min-label propagation over the undirected edges: every node repeatedly
    takes the smallest label among itself and its neighbours. Labels only
    decrease, so a block after which no label changed is the fixed point;
    the number of rounds is bounded by the graph's diameter."""
    pairs = edges.select("src", "dst")
    loops = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    undirected = (
        pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .unionByName(loops)
        .distinct()
        .checkpoint(eager=True)
    )
    undirected = _small(undirected, undirected.count())
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint(eager=True)

    def step(current: DataFrame) -> DataFrame:
        # Every node has a self-loop, so it keeps its own label among the offers.
        return (
            current.join(undirected, current.id == undirected.src)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("label"))
        )

    while True:
        start = labels
        for _ in range(BLOCK):
            labels = step(labels)
        labels = labels.checkpoint(eager=True)
        changed = (
            labels.alias("a").join(start.alias("b"), "id").where(F.col("a.label") != F.col("b.label")).count()
        )
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("location_id"), F.col("label").alias("component"), "component_size"
    )
