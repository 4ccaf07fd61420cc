"""Check that cleaning shuffles transfers only once and produces a sort order that benefits downstream steps."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, xxhash64

from muletrace.graph.edges import account_edges
from muletrace.operators.behaviour import behaviour_features
from muletrace.operators.cleaning import (
    clean,
    clean_and_count,
    clean_and_number,
    clean_and_store,
)
from muletrace.plans.silver import build_transactions
from muletrace.schemas import FEATURE_INPUTS
from muletrace.session import move_to_session, clone_session
from muletrace.sources.scratch import materialize, get_scratch_root
from tests.shuffles import measure_shuffle_bytes
from tests.support import assert_same_rows, feed, make_transfer, to_sorted_tuples


def copies(session, count):
    return session.range(count, numPartitions=4).crossJoin(
        feed(session, make_transfer("A", "B"))
    )


@pytest.fixture(scope="module")
def transfers(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    column_overrides = {
        "from_acct": F.hex(xxhash64(col("id") % 1_000)),
        "amount_paid": sqrt("id"),
    }
    return materialize(
        copies(session, 20_000).withColumns(column_overrides).drop("id"), "feed"
    )


def test_stored_transfers_are_clustered_by_account_pair(spark, transfers, fx_rates):
    clustered_df = clean_and_store(transfers, fx_rates)
    unclustered_df = materialize(clean(transfers, fx_rates), "transfers")
    assert_same_rows(clustered_df, unclustered_df)
    clustered_bytes, unclustered_bytes = (
        measure_shuffle_bytes(spark, account_edges(df).collect)[1]
        for df in (clustered_df, unclustered_df)
    )
    assert clustered_bytes < 0.6 * unclustered_bytes


def test_heavily_duplicated_transfer_is_stored_once(spark, transfers, fx_rates):
    with_duplicates = move_to_session(spark, transfers).union(
        copies(spark, 100_000).drop("id")
    )
    assert_same_rows(
        clean_and_store(with_duplicates, fx_rates), clean(with_duplicates, fx_rates)
    )


@pytest.mark.parametrize("number", [clean_and_number, clean_and_count])
def test_id_assignment_shuffle_size_is_comparable_to_deduplication(
    spark, transfers, fx_rates, number
):
    _, dedup_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(clean(transfers, fx_rates), "transfers")
    )
    _, id_assignment_bytes = measure_shuffle_bytes(
        spark, lambda: number(transfers, fx_rates)
    )
    assert id_assignment_bytes < 1.4 * dedup_bytes


@pytest.mark.parametrize("store", [clean_and_store, clean_and_number, clean_and_count])
def test_sorting_transfers_shuffles_fewer_bytes_than_row_level_shuffle(
    spark, transfers, fx_rates, store
):
    _, row_level_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(clean(transfers, fx_rates), "transfers")
    )
    _, packed_bytes = measure_shuffle_bytes(spark, lambda: store(transfers, fx_rates))
    assert packed_bytes < 0.6 * row_level_bytes


def test_counts_are_exact_for_heavily_duplicated_input(spark, transfers, fx_rates):
    silver, counts = clean_and_count(
        transfers.union(copies(spark, 100_000).drop("id")), fx_rates
    )
    assert to_sorted_tuples(counts) == [(120_000, 20_001, 99_999, 99_999, 0)]
    sorted_rows = (
        silver.orderBy("from_account", "amount_paid").select("tx_id").collect()
    )
    assert [row.tx_id for row in sorted_rows] == list(range(1, 20_002))


def test_silver_is_written_once_with_single_shuffle(spark, lake, transfers, fx_rates):
    _, single_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: clean_and_number(transfers, fx_rates)
    )
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.glob("*/sorted-*"))
    silver, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: build_transactions(lake, transfers, fx_rates)
    )
    assert set(scratch_root.glob("*/sorted-*")) == paths_before
    assert shuffle_bytes < 1.4 * single_shuffle_bytes
    assert sorted(row.tx_id for row in silver.select("tx_id").collect()) == list(
        range(1, 20_001)
    )


def test_pruning_to_feature_inputs_reduces_storage_without_dropping_transfers(
    transfers, fx_rates
):
    near_duplicates = transfers.union(
        transfers.withColumn("amount_received", col("amount_paid") / 3 + 11)
    )
    pruned_df = clean_and_store(near_duplicates, fx_rates, FEATURE_INPUTS)
    full_df = clean_and_store(near_duplicates, fx_rates)
    for transform in (behaviour_features, account_edges):
        assert_same_rows(transform(pruned_df), transform(full_df))
    pruned_bytes, full_bytes = (
        sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())
        for df in (pruned_df, full_df)
    )
    assert pruned_bytes < 0.6 * full_bytes
