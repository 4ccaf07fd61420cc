"""Packed aggregations over materialized transfers match the unpacked results and shuffle much less data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from muletrace.graph.edges import account_edges, compute_degrees
from muletrace.operators.behaviour import behaviour_features, tally, with_graph_features
from muletrace.operators.cleaning import enrich
from muletrace.queries import upstream
from muletrace.sources.scratch import materialize
from tests.shuffles import measure_shuffle_bytes
from tests.support import assert_same_rows, feed, make_transfer

AGGREGATES = [tally, account_edges]


@pytest.fixture(scope="module")
def silver(spark, fx_rates):
    """Synthetic transfers with each account's rows spread across multiple files, as in a large table."""
    endpoints = {
        "from_acct": F.hash("id") % 2_000,
        "to_acct": F.hash("id", "id") % 2_000,
    }
    overrides = {
        name: F.hex(F.abs(F.hash(expr))) for name, expr in endpoints.items()
    } | {"amount_paid": col("id") / 4}
    df = (
        spark.range(20_000, numPartitions=4)
        .crossJoin(feed(spark, make_transfer("A", "B")))
        .withColumns(overrides)
    )
    return materialize(enrich(df, fx_rates), "transfers")


@pytest.mark.parametrize("aggregate", AGGREGATES)
def test_packing_reduces_shuffle_bytes(spark, silver, aggregate):
    expected, unpacked_bytes = measure_shuffle_bytes(spark, aggregate(silver).collect)
    actual, packed_bytes = measure_shuffle_bytes(
        spark, lambda: aggregate(silver, packed=True).collect()
    )
    assert_same_rows(actual, expected)
    assert packed_bytes < 0.65 * unpacked_bytes


@pytest.mark.parametrize("aggregate", AGGREGATES)
def test_packing_preserves_results_for_edge_case_transfers(
    spark, awkward_dir, aggregate
):
    transfers = upstream.materialize_clean_transfers(spark, awkward_dir)
    actual = aggregate(transfers, packed=True)
    expected = aggregate(transfers)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_packing_reduces_shuffle_bytes_for_degrees(spark, silver):
    edges = materialize(account_edges(silver).repartition(4), "edges")
    expected, unpacked_bytes = measure_shuffle_bytes(
        spark, compute_degrees(edges).collect
    )
    actual, packed_bytes = measure_shuffle_bytes(
        spark, lambda: compute_degrees(edges, packed=True).collect()
    )
    assert_same_rows(actual, expected)
    assert packed_bytes < 0.65 * unpacked_bytes


def test_packed_behaviour_features_add_no_shuffle_beyond_counters(spark, silver):
    _, counter_bytes = measure_shuffle_bytes(
        spark, lambda: tally(silver, packed=True).collect()
    )
    actual, feature_bytes = measure_shuffle_bytes(
        spark, lambda: behaviour_features(silver, packed=True).collect()
    )
    assert_same_rows(actual, behaviour_features(silver))
    assert feature_bytes < 1.05 * counter_bytes


def test_packed_per_account_counters_match_unpacked(spark, awkward_dir):
    transfers = upstream.materialize_clean_transfers(spark, awkward_dir)
    assert_same_rows(
        tally(transfers, packed=True, per_account=True),
        tally(transfers, per_account=True),
    )
    assert_same_rows(
        behaviour_features(transfers, packed=True), behaviour_features(transfers)
    )


def test_packed_graph_feature_join_matches_unpacked(silver):
    behaviour = behaviour_features(silver).where(F.hash("account_id") % 3 != 0)
    graph = compute_degrees(account_edges(silver)).where(F.hash("account_id") % 5 != 0)
    actual = with_graph_features(behaviour, graph, accounts=2_000)
    expected = with_graph_features(behaviour, graph)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)
