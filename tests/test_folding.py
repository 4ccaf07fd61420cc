"""Packed aggregation returns the same rows as Spark's native groupBy."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from muletrace.operators import folding, pieces
from muletrace.operators.ordering import PARTITION_ID, assign_global_row_numbers
from muletrace.sources.scratch import materialize
from tests.support import NOON, table

AGGREGATIONS = {"n": "sum", "first": "min", "flag": "max"}


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(folding, "_ROWS_PER_BUCKET", (150, 150))


@pytest.fixture(scope="module")
def odd_rows(spark):
    rng = random.Random(0)
    values = (
        [None, "", "010", "10", "a", "é", "～", "\U0001f600"],
        [None, 0.0, -0.0, -1.5, 2.0, float("nan"), -float("nan"), float("inf")],
        [None, 1, 2],
        [None, NOON, NOON + timedelta(microseconds=1)],
        [None, -1, 1],
    )
    rows = [tuple(map(rng.choice, values)) for _ in range(450)]
    schema = "name string, amount double, n int, first timestamp_ntz, flag int"
    return materialize(
        spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema), "odd"
    )


def aggregate_with_spark(df):
    totals = df.groupBy("name", "amount").agg(F.sum("n"), F.min("first"), F.max("flag"))
    return collect_reprs(
        totals.orderBy(asc_nulls_last("name"), asc_nulls_last("amount"))
    )


def collect_reprs(df):
    return [repr(tuple(row)) for row in df.collect()]


def test_grouping_matches_spark_for_edge_case_keys(odd_rows):
    assert sorted(
        collect_reprs(folding.aggregate_by_key(odd_rows, AGGREGATIONS, ["amount"]))
    ) == sorted(aggregate_with_spark(odd_rows))


@pytest.mark.parametrize("most_buckets", [1, 3])
def test_sort_order_matches_spark_for_edge_case_keys(
    odd_rows, monkeypatch, most_buckets
):
    monkeypatch.setattr(folding, "_MOST_BUCKETS", most_buckets)
    partitioned_df = folding.aggregate_sorted(
        odd_rows, AGGREGATIONS, ["name", "amount"]
    )
    assert collect_reprs(
        assign_global_row_numbers(partitioned_df, "place")
        .orderBy("place")
        .drop("place")
    ) == aggregate_with_spark(odd_rows)


def test_skewed_leading_key_is_spread_across_range_partitions(spark):
    df = spark.range(450, numPartitions=2).select(
        lit("same").alias("name"), "id", lit(1).alias("n")
    )
    sizes = dict(
        folding.aggregate_sorted(df, {"n": "sum"}, ["name", "id"])
        .groupBy(PARTITION_ID)
        .count()
        .collect()
    )
    assert sum(sizes.values()) == 450
    assert max(sizes.values()) < 225


def test_empty_input_returns_no_groups(odd_rows):
    empty_df = odd_rows.where("n > 2")
    assert folding.aggregate_by_key(empty_df, AGGREGATIONS, ["name"]).collect() == []
    assert (
        folding.aggregate_sorted(empty_df, AGGREGATIONS, ["name", "amount"]).collect()
        == []
    )


@pytest.mark.parametrize("most_buckets", [1, 3])
def test_full_join_by_key_preserves_edge_case_values(spark, monkeypatch, most_buckets):
    monkeypatch.setattr(folding, "_MOST_BUCKETS", most_buckets)
    amounts = table(
        spark,
        "key int, amount string",
        *enumerate([None, "-0.0", "NaN", "-Infinity", "1.5"]),
    )
    amounts = amounts.withColumn("amount", col("amount").cast("double"))
    names = table(
        spark,
        "key int, name string, flag boolean",
        (1, "", False),
        (2, None, True),
        (9, "é", None),
    )
    actual = folding.full_join_by_key([amounts, names], "key", size=5)
    assert sorted(collect_reprs(actual)) == sorted(
        collect_reprs(amounts.join(names, "key", "full"))
    )


def test_many_buckets_add_little_serialization_overhead():
    rng, rows = random.Random(1), range(27_000)
    columns = {
        "name": [f"{rng.getrandbits(48):X}" for _ in rows],
        "amount": [rng.random() for _ in rows],
    }
    columns |= {f"n{i}": [rng.getrandbits(1) for _ in rows] for i in range(6)}

    def measure_packed_bytes(num_buckets: int) -> int:
        batch = pa.record_batch(
            columns | {pieces.BUCKET: [row % num_buckets for row in rows]}
        )
        [packed_batch] = pieces.deal(
            {"amount": "sum"}, pieces.cut_by_number, len(rows), [batch]
        )
        return packed_batch["piece"].nbytes

    assert measure_packed_bytes(30) < 1.15 * measure_packed_bytes(1)
