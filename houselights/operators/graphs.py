"""Graph algorithms over memberships: distinct, non-null (``member``, ``group``) string pairs.

Two members are adjacent if they share a group. The edges are never enumerated, since a group of n
members has O(n^2) of them: all work is linear in the number of memberships.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from houselights.operators.joins import join_lookup
from houselights.operators.skew import HOT_KEY_ROWS
from houselights.session import materialise

# Iterations between lineage truncations. Longer plans take longer to optimise than to run.
_CHECKPOINT_INTERVAL = 4

# Target number of memberships for one task to cache and aggregate per iteration.
_MEMBERSHIPS_PER_PARTITION = 1_000_000

# Nearly all walks converge within four steps; the remaining nodes merge in the next round.
_WALK_DOUBLINGS = 2


def _canonical_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct undirected edges as (``low``, ``high``), excluding self-loops."""
    endpoints = least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias(
        "high"
    )
    return edges.where(f"{src_col} != {dst_col}").select(*endpoints).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``parent`` label shared with some nearby nodes, by pointer jumping.

    A walk from each node repeatedly moves to the neighbour with the smallest hash. It soon enters
    a two-node cycle, which is identified by the smaller of the last two nodes visited.
    """
    walks = (
        edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS stop"))
        .selectExpr("node", "node AS stop_before", "stop")
    )
    for _ in range(_WALK_DOUBLINGS):
        hops = walks.withColumnRenamed("node", "via")
        walks = join_lookup(
            walks.selectExpr("node", "stop AS via"), hops, ["via"]
        ).drop("via")
    return walks.select("node", least("stop_before", "stop").alias("parent"))


def connected_components_from_edges(
    nodes: DataFrame, node_pairs: DataFrame
) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    `nodes` has one column of distinct values, and `node_pairs` has two, the endpoints of each edge.
    As in Boruvka's algorithm, edges are contracted until none remain. The graph shrinks by a
    constant factor per round, so even a long chain takes a logarithmic number of rounds.
    """
    edges = materialise(
        _canonical_edges(node_pairs.toDF("one", "other"), "one", "other")
    )
    levels = [nodes.toDF("node").selectExpr("node", "node AS parent")]
    while not edges.isEmpty():
        parents = materialise(_choose_parents(edges, seed=len(levels)))
        levels.append(parents)
        edges = join_lookup(edges, parents.toDF("low", "one"), ["low"])
        edges = join_lookup(edges, parents.toDF("high", "other"), ["high"])
        edges = materialise(_canonical_edges(edges, "one", "other"))

    # Propagate the final labels from the most contracted graph back to the original nodes.
    labels = levels.pop()
    while levels:
        joined = join_lookup(
            levels.pop(), labels.toDF("parent", "label"), ["parent"], "left"
        )
        labels = joined.select("node", coalesce("label", "parent"))
    return labels.toDF("node", "component")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with its connected ``component``."""
    hubs = memberships.groupBy("group").agg(F.min("member").alias("hub"))
    hub_edges = join_lookup(memberships, hubs, ["group"]).select("member", "hub")
    members = memberships.select("member").distinct()
    return connected_components_from_edges(members, hub_edges).toDF(
        "member", "component"
    )


def _with_unique_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a unique, non-negative ID to each row, materialised so IDs are stable across reads."""
    return materialise(rows.withColumn(id_col, monotonically_increasing_id()))


def _build_score_pools(
    memberships: DataFrame, groups: DataFrame, parts: int, piece_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each member's ``node`` ID, and the ``gives`` and ``takes`` weights per node and pool.

    Members contribute a share of their score to each of their groups' pools and receive the pool's
    total. That includes their own contributions, so a per-node pool subtracts them. For a member
    with no partners, the per-node pool returns the score unchanged.

    Rows are range partitioned into similar sizes. A pool stays in one ``part`` unless it has over
    `piece_size` members. Pools with the same ``anchor`` share members and are co-located.
    """
    with_sizes = join_lookup(memberships, groups, ["group"])
    member_weights = with_sizes.groupBy("member").agg(
        expr("1 / greatest(sum(size - 1), 1) AS gives"),
        expr("IF(max(size) = 1, 1, -count_if(size > 1)) AS takes"),
        F.min("anchor").alias("anchor"),
    )
    nodes = _with_unique_ids(member_weights, "node")
    salt = f"pmod(xxhash64(node), ceil(size / {piece_size})) AS piece"
    group_pools = join_lookup(
        with_sizes.where("size > 1"), nodes.drop("anchor"), ["member"]
    ).selectExpr("node", "pool", "gives", "1L AS takes", "anchor", salt)
    node_pools = nodes.selectExpr(
        "node", "-1 - node AS pool", "gives", "takes", "anchor", "0L AS piece"
    )
    pools = (
        group_pools.unionByName(node_pools)
        .repartitionByRange(parts, "anchor", "pool", "piece")
        .selectExpr("spark_partition_id() AS part", "node", "pool", "gives", "takes")
    )
    return nodes.select("member", "node"), materialise(pools)


@contextmanager
def _cache_partitioned(rows: DataFrame, parts: int, key: str) -> Iterator[DataFrame]:
    """Cache rows partitioned by ``part``, so joins on it and `key` avoid a shuffle and sort."""
    cached = (
        rows.repartitionById(parts, "part").sortWithinPartitions("part", key).persist()
    )
    try:
        # The planner only sees a cache's partitioning and ordering once it is populated.
        cached.count()
        yield cached.hint("merge")
    finally:
        cached.unpersist()


def _sum_across_partitions(
    partial_sums: DataFrame, key: str, sum_col: str
) -> DataFrame:
    """Replace each partial sum in `sum_col` with the key's total across all partitions."""
    return partial_sums.withColumn(
        sum_col, F.sum(sum_col).over(Window.partitionBy(key))
    )


def page_rank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    piece_size: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``member``, weighting edges by shared group count.

    Scores start at 1 and always sum to the number of members. Memberships stay in their partitions,
    and each iteration shuffles one partial sum per member and partition. If any group has over
    `piece_size` members, the pool sums are shuffled too. `piece_size` does not affect the result.
    """
    group_aggs = count("*").alias("size"), F.min(F.hash("member")).alias("anchor")
    groups = _with_unique_ids(memberships.groupBy("group").agg(*group_aggs), "pool")
    num_memberships, max_group_size = (
        groups.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    num_cores = memberships.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, num_memberships // _MEMBERSHIPS_PER_PARTITION + 1)
    nodes, pools = _build_score_pools(memberships, groups, num_partitions, piece_size)

    pool_agg = expr("sum(score * gives) AS paid")
    node_agg = expr("sum(paid * takes) AS taken")
    score = (1 - damping + damping * col("taken")).alias("score")
    with (
        _cache_partitioned(pools.drop("takes"), num_partitions, "node") as out_weights,
        _cache_partitioned(pools.drop("gives"), num_partitions, "pool") as in_weights,
    ):
        scores = pools.select("part", "node").distinct().withColumn("score", lit(1.0))
        for iteration in range(1, iterations + 1):
            contributions = out_weights.join(
                scores.repartitionById(num_partitions, "part"), ["part", "node"]
            )
            pool_sums = contributions.groupBy("part", "pool").agg(pool_agg)
            if max_group_size > piece_size:
                pool_sums = _sum_across_partitions(
                    pool_sums, "pool", "paid"
                ).repartitionById(num_partitions, "part")
            node_sums = (
                in_weights.join(pool_sums, ["part", "pool"])
                .groupBy("part", "node")
                .agg(node_agg)
            )
            scores = _sum_across_partitions(node_sums, "node", "taken").select(
                "part", "node", score
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialise(scores)
    return nodes.join(scores.dropDuplicates(["node"]), "node").select("member", "score")
