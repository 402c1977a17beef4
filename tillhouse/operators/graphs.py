"""Algorithms on undirected graphs, given as edge lists with columns ``a`` and ``b``.

Adjacency lists are never collected, so a hub can be connected to most of the graph. Iterations are persisted to
shared storage, so losing an executor only requires recomputing a few steps rather than the whole run.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ceil_div
from tillhouse.operators.joins import lookup
from tillhouse.operators.placement import (
    cached,
    checkpoint,
    deal_by,
    materialize,
    release,
    shuffle_partitions,
)
from tillhouse.operators.reshaping import explode_both_directions

# Nodes with more edges than this are sharded across several tasks.
LINKS_PER_SHARD = 100_000

_STEPS_PER_CHECKPOINT = 5
_DEFER_MODULUS = 8
# If more than one in this many nodes change label in a step, a full recompute is cheaper than finding their neighbours.
_FEW_MOVED_ONE_IN = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it. That root node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), "Connected Components in
    MapReduce and Beyond", which roughly halve the length of a path in each iteration.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    )
    oriented_edges = materialize(oriented_edges.filter("node <> lower").distinct())
    while not _is_star_forest(oriented_edges):
        previous_edges = oriented_edges
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
        release(previous_edges)
    return oriented_edges.withColumnRenamed("lower", "component")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its degree (``links``) and PageRank ``score``, weighted by ``weight``.

    Edges are partitioned once and cached; only the scores are shuffled in each iteration. A hub's edges
    are split into shards, and its score is replicated to each shard.
    """
    directed_edges = materialize(_to_directed_edges(edges))
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("links"), F.sum("weight").alias("strength")
        )
    )
    node_count, hub_count = nodes.agg(
        F.count("*"), F.count_if(F.col("links") > links_per_shard)
    ).first()
    num_shards = ceil_div(F.col("links"), links_per_shard)
    targets = nodes.select(
        F.col("node").alias("other"), F.col("links").alias("other_links")
    )
    transitions = lookup(
        lookup(directed_edges, nodes, "node"), targets, "other"
    ).select(
        "node",
        F.pmod(F.xxhash64("other"), num_shards).alias("shard"),
        "other",
        "other_links",
        (F.col("weight") / F.col("strength")).alias("fraction"),
    )
    # Without hubs, the aggregated scores are already co-partitioned with the edges, which halves the shuffles.
    join_keys = ["node", "shard"] if hub_count else ["node"]
    uniform_score = 1 / max(node_count, 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("fraction")
    )
    scores = nodes.select("node", "links", F.lit(uniform_score).alias("score"))
    with cached(
        transitions.repartition(
            shuffle_partitions(edges.sparkSession), *join_keys
        ).sortWithinPartitions(join_keys)
    ) as transitions:
        for step in range(1, iterations + 1):
            replicated = (
                scores.withColumn(
                    "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
                )
                if hub_count
                else scores
            )
            contributions = transitions.join(
                replicated.hint("merge"), join_keys
            ).groupBy("other")
            scores = contributions.agg(F.max("other_links"), new_score).toDF(
                "node", "links", "score"
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
                scores = checkpoint(scores)
    return scores


def label_propagation(edges: DataFrame) -> DataFrame:
    """Assign a community ``label`` to each ``node`` in ``edges``, following Raghavan, Albert and Kumara (2007).

    Until convergence, nodes adopt the neighbouring label with the highest total edge ``weight``, the smallest on a
    tie. Simultaneous updates could make neighbours oscillate forever. To prevent this, odd steps only allow updates
    in one direction of a pseudorandom label order, and even steps defer a few nodes selected by hash. With integer
    weights the result does not depend on row order.

    Edges are partitioned once and cached, as in :func:`page_rank`. A node's candidate label stays valid until a
    neighbour's label changes. Most nodes converge in the first few steps, so the many later steps only recount votes
    for the neighbours of nodes that just changed.
    """
    directed_edges = materialize(_to_directed_edges(edges))
    hubs = materialize(
        directed_edges.groupBy("node").count().filter(F.col("count") > LINKS_PER_SHARD)
    )
    num_shards = F.coalesce(ceil_div(F.col("count"), LINKS_PER_SHARD), F.lit(1))

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        return (
            lookup(df, F.broadcast(hubs), "node")
            .withColumn("shard", shard)
            .drop("count")
        )

    def get_all_votes(labels: DataFrame) -> DataFrame:
        replicated = with_shard(labels, F.explode(F.sequence(F.lit(0), num_shards - 1)))
        return partitioned_edges.join(replicated.hint("shuffle_hash"), join_keys)

    join_keys = ["node", "shard"]
    with cached(
        deal_by(
            with_shard(directed_edges, F.pmod(F.xxhash64("other"), num_shards)),
            join_keys,
            directed_edges.count(),
        )
    ) as partitioned_edges:
        # Each node starts as its own label, so the initial votes can be summed from its edges without a shuffle.
        initial_votes = (
            partitioned_edges.groupBy(*join_keys, "other")
            .agg(F.sum("weight"))
            .toDF("other", "shard", "label", "weight")
        )
        labels = _propagate_until_converged(
            _top_weighted_labels(initial_votes).withColumn("label", F.col("node")),
            directed_edges,
            get_all_votes,
        )
    release(directed_edges, hubs)
    return labels


def _propagate_until_converged(
    labels: DataFrame, edges: DataFrame, get_all_votes: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update each node's ``label`` to its candidate (``wish``) and recompute the candidates until they all match."""
    stale_tables = []
    for step in count(1):
        has_lower_hash = F.xxhash64("wish", F.lit(step)) < F.xxhash64(
            "label", F.lit(step)
        )
        can_update = (
            has_lower_hash
            if step % 2
            else has_lower_hash
            | (F.xxhash64("node", F.lit(-step)) % _DEFER_MODULUS != 0)
        )
        label = F.when(can_update, F.col("wish")).otherwise(F.col("label"))
        differs = F.col("wish") != F.col("label")
        labels = materialize(
            labels.withColumns(
                {"label": label, "unsettled": differs, "moved": differs & can_update}
            )
        )
        release(*stale_tables)
        node_count, unconverged_count, updated_count = labels.agg(
            F.count("*"), F.count_if("unsettled"), F.count_if("moved")
        ).first()
        if not unconverged_count:
            return labels.select("node", "label")
        stale_tables = [labels]
        if updated_count * _FEW_MOVED_ONE_IN > node_count:
            labels = labels.drop("wish").join(_wishes(get_all_votes(labels)), "node")
        elif updated_count:
            new_candidates = _recompute_neighbour_candidates(edges, labels)
            stale_tables.append(new_candidates)
            labels = labels.withColumnRenamed("wish", "standing").join(
                new_candidates, "node", "left"
            )
            labels = labels.select(
                "node", "label", F.coalesce("wish", "standing").alias("wish")
            )


def _wishes(votes: DataFrame) -> DataFrame:
    """Return each target ``node`` with its candidate (``wish``), the ``label`` with the highest incoming weight."""
    return _top_weighted_labels(
        votes.groupBy("other", "label").agg(F.sum("weight").alias("weight"))
    )


def _top_weighted_labels(totals: DataFrame) -> DataFrame:
    return (
        totals.groupBy("other")
        .agg(F.min_by("label", F.struct(-F.col("weight"), "label")))
        .toDF("node", "wish")
    )


def _recompute_neighbour_candidates(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Recompute and materialize candidate labels for the neighbours of nodes flagged as ``moved``.

    Materializing each intermediate result gives Spark its true size. Small ones are then broadcast, which avoids
    shuffling the full edge and label tables.
    """
    updated_nodes = materialize(labels.filter("moved").select("node"))
    neighbours = materialize(
        lookup(edges, updated_nodes, "node", "left_semi").select("other").distinct()
    )
    incoming_edges = materialize(lookup(edges, neighbours, "other", "left_semi"))
    candidates = materialize(_wishes(lookup(incoming_edges, labels, "node", "inner")))
    release(updated_nodes, neighbours, incoming_edges)
    return candidates


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        explode_both_directions("a", "b").alias("node", "other"), "weight"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's own smallest neighbour, if it is smaller."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "lower"), "lower"
    )
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    higher = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = lookup(edges, _min_neighbours(edges), "node")
    return joined.select(
        higher.alias("node"), F.col("lowest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["node", "lower"], "end", "vertex")
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "node").alias("down")
    )
    return degrees.filter("down AND links > 1").isEmpty()
