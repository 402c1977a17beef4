import random
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, create_df, capture_return_values
from tillhouse.operators import graphs
from tillhouse.operators.graphs import (
    LINKS_PER_SHARD,
    connected_components,
    label_propagation,
    page_rank,
)
from tillhouse.sources.filesystem import Location

WEIGHTED_EDGE_SCHEMA = "a int, b int, weight bigint"


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(300, 400)),
        (999, 999),
    ]
    edges += [(450, spoke) for spoke in range(400, 500)]
    edges += [
        (rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)
    ] * 2
    expected = [
        (node, component)
        for node, component in brute_force.components(edges).items()
        if node != component
    ]
    assert_rows_equal(
        connected_components(create_df(spark, [*edges, (5, None)], "a int, b int")),
        expected,
    )


def test_connected_components_converges_on_chain_requiring_many_iterations(spark):
    chain_df = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    assert_rows_equal(
        connected_components(chain_df).groupBy("component").count(), [(0, 50_000)]
    )


@pytest.mark.parametrize("links_per_shard", [LINKS_PER_SHARD, 4])
def test_page_rank_matches_reference_with_and_without_sharding(spark, links_per_shard):
    rng = random.Random(6)
    pairs = (
        [(0, node) for node in range(1, 30)]
        + rng.sample(list(combinations(range(1, 40), 2)), 60)
        + [(90, 91)]
    )
    edges = [(*pair, rng.randint(1, 9)) for pair in pairs]
    scores_df = page_rank(
        create_df(spark, edges, WEIGHTED_EDGE_SCHEMA),
        iterations=7,
        links_per_shard=links_per_shard,
    )
    assert_rows_equal(scores_df, brute_force.page_rank(edges, 7))


def test_label_propagation_separates_weakly_linked_cliques_and_converges_on_isolated_pair(
    spark,
):
    communities = [{0, 1, 2, 3}, {4, 5, 6, 7, 8}, {20, 21}]
    edges = [
        (*pair, 5) for community in communities for pair in combinations(community, 2)
    ] + [(3, 4, 1)]
    labels = dict(
        label_propagation(create_df(spark, edges, WEIGHTED_EDGE_SCHEMA)).collect()
    )
    assert brute_force.groups(labels) == set(map(frozenset, communities))


def test_label_propagation_runs_to_convergence_and_cleans_up_intermediate_tables(
    spark, monkeypatch
):
    materialized_dfs = capture_return_values(monkeypatch, graphs, "materialize")
    increasing_weight_edges = [(node, node + 1, node + 1) for node in range(13)]
    labels_df = label_propagation(
        create_df(spark, increasing_weight_edges, WEIGHTED_EDGE_SCHEMA)
    )
    assert labels_df.select("label").distinct().count() == 1
    assert len(materialized_dfs) > 12
    assert (
        sum(Location(spark, df.inputFiles()[0]).exists() for df in materialized_dfs)
        == 1
    )


def test_label_propagation_skips_converged_nodes_without_changing_result(
    spark, monkeypatch
):
    triangles = [
        (*pair, 5)
        for first in range(100, 400, 3)
        for pair in combinations(range(first, first + 3), 2)
    ]
    edges_df = create_df(
        spark,
        [*triangles, *((node, node + 1, node + 1) for node in range(7))],
        WEIGHTED_EDGE_SCHEMA,
    )
    propose_labels, vote_counts = graphs._wishes, []

    def propose_labels_spy(votes_df):
        vote_counts.append(votes_df.count())
        return propose_labels(votes_df)

    with monkeypatch.context() as patched:
        patched.setattr(graphs, "_wishes", propose_labels_spy)
        labels = label_propagation(edges_df).collect()
    assert vote_counts[-1] < vote_counts[0] / 10
    monkeypatch.setattr(graphs, "_FEW_MOVED_ONE_IN", 10**6)
    assert_rows_equal(label_propagation(edges_df), labels)
