"""Tests that iterative graph algorithms shuffle little data and give the same results for any partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from muletrace.graph.communities import communities
from muletrace.graph.components import weak_components
from muletrace.graph.draws import hash_priorities, lots
from muletrace.graph.layout import build_account_graph
from muletrace.graph.pagerank import pagerank
from muletrace.graph.relay import (
    PARTITIONS_SETTING,
    MIN_HUB_DEGREE_SETTING,
    BlockMessageRouter,
)
from muletrace.session import clone_session
from tests.shuffles import measure_shuffle_bytes

NUM_EDGES = 30_000


def make_skewed_graph(spark, num_partitions):
    """Build a random graph in which one account is an endpoint of two thirds of the edges."""
    session = clone_session(
        spark, {PARTITIONS_SETTING: num_partitions, MIN_HUB_DEGREE_SETTING: 10}
    )
    row_id = col("id")
    src, dst = (
        when(row_id % 3 == 2, pmod(xxhash64(row_id, lit(endpoint)), lit(4_000)))
        .when(row_id % 3 == endpoint, -1)
        .otherwise(floor(row_id / 3))
        .cast("string")
        for endpoint in (0, 1)
    )
    pairs = session.range(NUM_EDGES).groupBy(src.alias("src"), dst.alias("dst"))
    edges = pairs.agg(F.sum(1 + row_id % 4).alias("tx_count"))
    return build_account_graph(
        edges.where("src != dst").withColumns(
            {"total_usd": lit(1.0), "any_laundering": lit(0)}
        )
    )


@pytest.fixture(scope="module")
def graphs(spark):
    return make_skewed_graph(spark, 1), make_skewed_graph(spark, 4)


@pytest.mark.parametrize("algorithm", [pagerank, weak_components, communities])
def test_algorithm_shuffles_few_bytes_per_edge_and_is_independent_of_partitioning(
    spark, graphs, algorithm
):
    single_partition, multi_partition = graphs
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: dict(algorithm(multi_partition).collect())
    )
    assert BlockMessageRouter.two_way(multi_partition).has_hubs
    assert 0 < shuffle_bytes < 120 * NUM_EDGES
    expected = dict(algorithm(single_partition).collect())
    assert actual == (
        pytest.approx(expected, rel=1e-6, abs=0) if algorithm is pagerank else expected
    )


@pytest.mark.parametrize("turn", [0, 17, 9_999])
def test_numpy_hashes_match_spark_sql_functions(spark, turn):
    ids = spark.range(500).select(shiftrightunsigned(xxhash64("id"), 8).alias("id"))
    hashes_df = ids.select("id", xxhash64(lit(turn), "id"), F.hash("id", lit(turn)))
    ids, expected_xxhash64, expected_murmur3 = np.array(hashes_df.collect()).T
    assert np.array_equal(hash_priorities(turn, ids), expected_xxhash64)
    assert np.array_equal(lots(ids, turn).view(np.int32), expected_murmur3)
