"""Iterative graph algorithms built on joins and aggregations, checkpointed to truncate lineage."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.operators.joins import fits_broadcast, lookup_join, salted_join
from crowdgauge.operators.skew import find_hot_keys
from crowdgauge.sources.scratch import materialize, temporary_tables
from crowdgauge.sources.tables import literal_table

_CHECKPOINT_INTERVAL = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes in `links` (a, b), excluding each component's root.

    `component` is the root, the component's smallest node. Uses the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and long paths halve in each iteration. Converges when every component is a star.
    """
    oriented = links.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with temporary_tables(links.sparkSession) as checkpoint:
        edges = checkpoint(oriented.filter(F.col("high") != F.col("low")).distinct())
        can_broadcast = fits_broadcast(edges)
        while not _is_star_forest(edges):
            rewired = _large_star(edges, can_broadcast)
            edges = checkpoint(
                _small_star(
                    rewired if can_broadcast else checkpoint(rewired), can_broadcast
                )
            )
        return materialize(edges.select("high", "low").toDF("node", "component"))


def _lowest_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    joined = lookup_join(
        edges, _lowest_neighbours(edges, "low"), ["low"], "left", fits=can_broadcast
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _lowest_neighbours(edges, "high"), ["high"], fits=can_broadcast
    )
    leaf = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(leaf.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    not_converged = (F.count("*") > 1) & F.bool_or(F.col("end") == "high")
    return by_node.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return (node, score) after a fixed number of PageRank iterations from uniform scores.

    `nodes` has distinct non-null `node` ids and `edges` has (source, target, weight); both are
    scanned more than once. Dangling nodes distribute their score uniformly over all nodes.

    Teleport and dangling-node mass accumulates in one virtual node, so each iteration is a single
    join and sum with no total to collect in between. Broadcasting sends the scores through the
    driver every iteration, so it is used only if their combined size is under the broadcast limit.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    virtual_node = _unused_id(nodes)
    with temporary_tables(nodes.sparkSession) as checkpoint:
        transitions = checkpoint(
            _build_transitions(nodes, edges, damping, virtual_node, node_count)
        )
        can_broadcast = fits_broadcast(
            nodes.withColumn("score", F.lit(0.0)), times=iterations
        )
        join_scores = _make_score_joiner(transitions, can_broadcast)
        scores = literal_table(
            nodes.sparkSession, [(virtual_node, 1.0)], "node bigint, score double"
        )
        for iteration in range(1, iterations + 1):
            contributions = join_scores(scores).groupBy(F.col("target").alias("node"))
            scores = contributions.agg(
                F.sum(F.col("score") * F.col("share")).alias("score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = checkpoint(scores)
        teleport_mass = (
            scores.filter(F.col("node") == virtual_node).select("score").scalar()
        )
        score = F.coalesce("score", F.lit(0.0)) + teleport_mass / node_count
        return materialize(
            nodes.join(scores, "node", "left").select("node", score.alias("score"))
        )


def _unused_id(nodes: DataFrame) -> int:
    adjacent_id = F.explode(
        F.array(F.try_add("node", F.lit(1)), F.try_subtract("node", F.lit(1)))
    )
    unused_ids = nodes.select(adjacent_id.alias("node")).join(
        nodes, "node", "left_anti"
    )
    return unused_ids.agg(F.max("node")).first()[0]


def _build_transitions(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    virtual_node: int,
    node_count: int,
) -> DataFrame:
    """Return transition probabilities as (node, target, share), including the virtual node's."""
    edges = edges.withColumnRenamed("source", "node")
    out_weights = materialize(edges.groupBy("node").agg(F.sum("weight").alias("total")))
    edge_transitions = lookup_join(edges, out_weights, ["node"]).select(
        "node", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    teleport_transitions = nodes.join(out_weights, "node", "left").select(
        "node",
        F.lit(virtual_node).alias("target"),
        F.when(F.isnull("total"), 1.0).otherwise(1 - damping).alias("share"),
    )
    node_transitions = edge_transitions.unionByName(teleport_transitions)
    # The virtual node's mass is uniform over all nodes, so its transitions are the mean of theirs.
    virtual_transitions = node_transitions.groupBy("target").agg(
        F.lit(virtual_node).alias("node"), (F.sum("share") / node_count).alias("share")
    )
    # Partition by target so partial aggregation does most of the work before each iteration's shuffle.
    return node_transitions.unionByName(virtual_transitions).hint("rebalance", "target")


def _make_score_joiner(
    transitions: DataFrame, can_broadcast: bool
) -> Callable[[DataFrame], DataFrame]:
    """Choose the score join strategy once, to avoid detecting hot keys in every iteration."""
    if can_broadcast:
        return lambda scores: transitions.join(F.broadcast(scores), "node")
    hot_keys = find_hot_keys(transitions, ["node"])
    return lambda scores: salted_join(transitions, scores, hot_keys)
