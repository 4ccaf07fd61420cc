"""Tests for the shuffle volume of the steps before and after the iterative graph algorithms."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, translate

from muletrace.graph import components, features
from muletrace.graph.components import strong_components
from muletrace.graph.layout import build_account_graph
from muletrace.operators import joins
from muletrace.session import clone_session
from muletrace.sources.scratch import materialize
from tests.shuffles import measure_shuffle_bytes
from tests.support import assert_same_rows

NUM_ACCOUNTS = 20_000


@pytest.fixture(scope="module")
def graph(spark):
    """A cycle of three synthetic accounts that pay all the others. Auto-broadcast is off to mimic large tables."""
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    row_id = col("id")
    edges = session.range(NUM_ACCOUNTS).select(
        F.hex((row_id + 1) % 3).alias("src"), F.hex(row_id).alias("dst")
    )
    return build_account_graph(
        edges.withColumns(
            {"tx_count": lit(1), "total_usd": lit(1.0), "any_laundering": lit(0)}
        )
    )


def test_singleton_scc_sizes_are_computed_without_a_shuffle(spark, graph):
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, features.MEASURES["scc"](graph).collect
    )
    assert shuffle_bytes < NUM_ACCOUNTS
    features_df = features.graph_features(graph, ["scc"])
    sizes = features_df.groupBy("scc_size", "in_cycle_component").count()
    assert_same_rows(sizes, [(1, False, NUM_ACCOUNTS - 3), (3, True, 3)])
    assert_same_rows(
        features_df.select("account_id", "scc_id"),
        graph.named(strong_components(graph)),
    )


def test_feature_assembly_shuffles_less_than_a_row_level_join(
    spark, graph, monkeypatch
):
    ranks = materialize(features.pagerank(graph), "ranks")
    monkeypatch.setitem(features.MEASURES, "pagerank", lambda _: ranks)
    features_df = features.graph_features(graph, ["pagerank"])
    actual, packed_bytes = measure_shuffle_bytes(spark, features_df.collect)
    expected, join_bytes = measure_shuffle_bytes(
        spark, graph.vertices.join(ranks, "id").select(features_df.columns).collect
    )
    assert_same_rows(actual, expected)
    assert packed_bytes < 0.65 * join_bytes


def test_edges_of_resolved_components_are_excluded_from_next_shuffle(
    spark, graph, monkeypatch
):
    original_graph_of = components.graph_of
    shuffle_sizes = []

    def measure_graph_of(*args):
        subgraph, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: original_graph_of(*args)
        )
        shuffle_sizes.append(shuffle_bytes)
        return subgraph

    monkeypatch.setattr(components, "graph_of", measure_graph_of)
    edges = graph.edges.drop("src_id", "dst_id")
    second_cycle = edges.where("dst IN ('A', 'B')").withColumn(
        "src", translate("dst", "AB", "BA")
    )
    sizes = (
        strong_components(build_account_graph(edges.union(second_cycle)))
        .groupBy("scc_id")
        .count()
    )
    assert_same_rows(sizes.where("count > 1").select("count"), [(2,), (3,)])
    assert 0 < sum(shuffle_sizes) < NUM_ACCOUNTS


@pytest.mark.parametrize(("words", "most_rows"), [(1, 9_000), (1 << 18, 1_010)])
def test_key_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", words)
    pairs = spark.range(9_000).selectExpr("id AS src", "-(id div 3) AS dst")
    filtered_rows = joins.prefilter_by_keys(
        pairs, spark.range(-9_000, 9_000, 3), "src", "dst"
    ).collect()
    assert set(filtered_rows) >= set(
        pairs.where("src % 3 = 0 AND dst % 3 = 0").collect()
    )
    assert len(filtered_rows) <= most_rows
