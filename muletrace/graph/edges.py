"""The account graph's edge table and the non-iterative metrics derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.functions.transfers import is_between_distinct_accounts
from muletrace.operators.folding import aggregate_by_key, fold_unpacked

DEGREE_COLUMNS = (
    "account_id",
    "in_degree",
    "out_degree",
    "in_usd",
    "out_usd",
    "passthrough_ratio",
)


def account_edges(
    clean_transfers: DataFrame, *split_by: str, packed: bool = False
) -> DataFrame:
    """Aggregate transfers into one edge per ordered pair of distinct accounts and any ``split_by`` values.

    ``packed`` greatly reduces shuffle size but counts the input first, so it is intended for materialized transfers.
    """
    payments = clean_transfers.where(is_between_distinct_accounts()).select(
        col("from_account").alias("src"),
        col("to_account").alias("dst"),
        *split_by,
        lit(1).alias("tx_count"),
        col("amount_usd").alias("total_usd"),
        col("is_laundering").alias("any_laundering"),
    )
    aggregations = {"tx_count": "sum", "total_usd": "sum", "any_laundering": "max"}
    return (
        aggregate_by_key(payments, aggregations, ["src", "dst"])
        if packed
        else fold_unpacked(payments, aggregations)
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Merge both directions of each account pair into one undirected edge, with the smaller id as ``account_a``."""
    is_a_to_b = col("src") < col("dst")
    return edges.groupBy(
        least("src", "dst").alias("account_a"),
        greatest("src", "dst").alias("account_b"),
    ).agg(
        total("tx_count").alias("tx_count"),
        total("tx_count", is_a_to_b).alias("tx_a_to_b"),
        total("tx_count", ~is_a_to_b).alias("tx_b_to_a"),
        (count("*") == 2).alias("is_reciprocal"),
    )


def passthrough_ratio(out_usd: Column, in_usd: Column, cap: float = 100.0) -> Column:
    """Return outflow divided by inflow, capped at ``cap``. Adding one dollar of inflow handles send-only accounts."""
    return when(in_usd + 1 != 0, least(try_divide(out_usd, in_usd + 1), lit(cap)))


def compute_degrees(edges: DataFrame, packed: bool = False) -> DataFrame:
    """Compute ``DEGREE_COLUMNS``, the outgoing transfer count and a labelled-edge flag per account in ``edges``."""
    is_incoming = col("end") == 1
    is_outgoing = col("end") == 0
    sum_columns = {
        "in_degree": is_incoming.cast("int"),
        "out_degree": is_outgoing.cast("int"),
        "in_usd": when(is_incoming, col("total_usd")),
        "out_usd": when(is_outgoing, col("total_usd")),
        "out_tx": when(is_outgoing, col("tx_count")),
    }
    aggregations = dict.fromkeys(sum_columns, "sum") | {"any_laundering": "max"}
    endpoints = edges.select(
        "*", posexplode(array("src", "dst")).alias("end", "account_id")
    )
    endpoints = endpoints.withColumns(sum_columns).select("account_id", *aggregations)
    totals = (
        aggregate_by_key(endpoints, aggregations, ["account_id"])
        if packed
        else fold_unpacked(endpoints, aggregations)
    )
    return totals.select(
        "account_id",
        *(zero_if_null(name).alias(name) for name in sum_columns),
        col("any_laundering").eqNullSafe(1).alias("on_labelled_edge"),
    ).withColumn("passthrough_ratio", passthrough_ratio(col("out_usd"), col("in_usd")))
