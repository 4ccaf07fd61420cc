"""Tests for the utilities that distribute skewed keys and large sorts across multiple tasks."""

from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, md5, when

from muletrace.operators.joins import lookup
from muletrace.operators.ordering import (
    PARTITION_ID,
    top_n_per_group,
    sort_into_partitions,
    with_row_number,
    with_running_aggregates,
)
from muletrace.operators.patterns import with_latest_receipt
from muletrace.session import (
    build_session,
    move_to_session,
    run_concurrently,
    clone_session,
)
from muletrace.sources import files
from muletrace.sources.scratch import (
    enable_checkpoints,
    materialize,
    get_scratch_root,
    temporary_scratch,
)
from tests.shuffles import measure_shuffle_bytes
from tests.support import assert_same_rows, get_executed_plan, table


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with auto-broadcast disabled and skew thresholds that trigger at a few thousand rows."""
    return clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        },
    )


@pytest.fixture
def skewed(cramped):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return cramped.range(0, 60_000, numPartitions=8).select(
        "id", key.alias("key"), md5(col("id").cast("string")).alias("text")
    )


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    with_counts = lookup(skewed, skewed.groupBy("key").count(), "key")
    regrouped = with_counts.groupBy("key").agg(
        F.max("count").alias("size"), F.max("text")
    )
    assert "skew=true" in get_executed_plan(regrouped)
    assert regrouped.where("size > 1").select("key", "size").collect() == [(0, 20_000)]


def test_left_lookup_keeps_unmatched_and_null_keys(spark):
    fact_df = table(spark, "key string, n int", ("a", 1), ("b", 2), (None, 3))
    dim_df = table(spark, "key string, name string", ("a", "x"), (None, "y"))
    assert_same_rows(
        lookup(fact_df, dim_df, "key", "left"),
        [("a", 1, "x"), ("b", 2, None), (None, 3, None)],
    )


def test_skewed_sort_key_is_spread_across_partitions(skewed):
    partition_sizes = [
        row["count"]
        for row in sort_into_partitions(skewed, ["key", "id"])
        .groupBy(PARTITION_ID)
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 60_000 / 10


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered = sorted(
        with_row_number(skewed, ["key", desc("id")], "number", start=5).collect()
    )
    assert [row.number for row in numbered] == list(range(5, 60_005))
    assert numbered == sorted(numbered, key=lambda row: (row.key, -row.id))


def test_as_of_join_uses_four_shuffles_and_one_window(skewed):
    transfers = skewed.selectExpr("key", "id AS at", "id AS tx_id", "1d AS amount_usd")
    plan = get_executed_plan(
        with_latest_receipt(transfers, transfers, ["key"], max_hold=5)
    )
    assert (plan.count("Exchange hashpartitioning"), plan.count("Window [")) == (4, 1)


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "5, Partial" in get_executed_plan(
        top_n_per_group(skewed, ["key"], ["id"], 5)
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.tuples(st.sampled_from("ab"), st.none() | st.integers(-9, 9)), min_size=12
    ),
    width=st.integers(1, 7),
)
def test_running_aggregates_are_independent_of_segment_width(spark, values, width):
    df = table(
        spark,
        "place int, key string, value bigint",
        *((position, *row) for position, row in enumerate(values)),
    )
    value_col = col("value")
    actual = with_running_aggregates(
        df,
        ["key"],
        floor(col("place") / width),
        ["place"],
        {"sum": value_col},
        {"max": value_col},
    )

    expected = []
    for key in "ab":
        group_rows = [
            (position, value)
            for position, (row_key, value) in enumerate(values)
            if row_key == key
        ]
        prefixes = accumulate(
            [] if value is None else [value] for _, value in group_rows
        )
        expected += [
            (position, key, value, sum(prefix), max(prefix, default=None))
            for (position, value), prefix in zip(group_rows, prefixes)
        ]
    assert_same_rows(actual, expected)


def test_cloned_session_inherits_config_without_modifying_parent(spark, cramped):
    assert (
        move_to_session(cramped, spark.range(9))
        .repartition("id")
        .rdd.getNumPartitions()
        == 32
    )
    assert cramped.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cloned_session_skips_unmodifiable_config_from_later_builder(spark):
    assert (
        build_session(
            "again", settings={"spark.executor.cores": 3, **spark.conf.getAll}
        )
        is spark
    )
    assert clone_session(spark, {}).range(1).count() == 1


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_scratch_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with temporary_scratch(spark):
        [temp_file] = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert not files.exists(spark, temp_file)
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_local_mode_falls_back_to_temporary_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    enable_checkpoints(SimpleNamespace(conf={}, sparkContext=context))
    assert [Path(directory).is_dir() for directory in checkpoint_dirs] == [True]


def test_lookup_shuffle_size_is_comparable_to_plain_join(spark):
    df = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}).range(
        50_000, numPartitions=2
    )
    fact_df, dim_df = (df.select((col("id") * step).alias("key")) for step in (2, 3))
    expected_count, join_bytes = measure_shuffle_bytes(
        spark, fact_df.join(dim_df, "key").count
    )
    actual_count, lookup_bytes = measure_shuffle_bytes(
        spark, lookup(fact_df, dim_df, "key").count
    )
    assert actual_count == expected_count
    assert lookup_bytes < 1.5 * join_bytes
