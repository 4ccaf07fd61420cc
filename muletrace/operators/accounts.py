"""Transfer aggregates per account and per bank pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    left,
    length,
    lit,
    struct,
    when,
)

from muletrace.functions.arithmetic import zero_if_null, percent, total
from muletrace.functions.transfers import is_between_distinct_accounts, is_labelled

STATEMENT_SCHEMA = (
    "account_id string, tx_id bigint, ts timestamp_ntz, direction string, counterparty string, amount_usd double, "
    "payment_format string"
)


def sides(transfers: DataFrame) -> DataFrame:
    """Explode transfers into one row per non-null sender and receiver, adding ``account_id``, ``bank`` and ``sent``.

    Grouping these rows gives an account's outgoing and incoming totals in one scan and one shuffle, with no outer join.
    """

    def build_side(prefix: str) -> Column:
        return struct(
            col(f"{prefix}_account").alias("account_id"),
            col(f"{prefix}_bank").alias("bank"),
            lit(prefix == "from").alias("sent"),
        )

    return transfers.select(
        "*", inline(array(build_side("from"), build_side("to")))
    ).where(col("account_id").isNotNull())


def account_totals(clean_transfers: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Build the Silver account table from a batch or stream, with any ``extra_aggs``. Self-loops count twice."""
    is_sender = col("sent")
    # Every bank code used to build an account key is a prefix of it, so the shortest is also the minimum. Aggregating
    # the length instead of the string lets Spark use a hash aggregate rather than a sort aggregate.
    return (
        sides(clean_transfers)
        .groupBy("account_id")
        .agg(
            F.min(length("bank")).alias("bank"),
            count_if(is_sender).alias("out_tx"),
            count_if(~is_sender).alias("in_tx"),
            total("amount_usd", is_sender).alias("out_usd"),
            total("amount_usd", ~is_sender).alias("in_usd"),
            zero_if_null(F.max("is_laundering")).alias("is_laundering_account"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .withColumn("bank", left("account_id", "bank"))
    )


def prevalence(accounts: DataFrame, label_col: str, **extra_aggs: Column) -> DataFrame:
    """Return one row with the account count, the count and percentage where ``label_col`` is 1, and ``extra_aggs``."""
    positives = count_if(col(label_col) == 1)
    return accounts.agg(
        count("*").alias("accounts"),
        positives.alias("positives"),
        percent(positives, count("*")).alias("positive_pct"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def aggregate_bank_corridors(clean_transfers: DataFrame) -> DataFrame:
    """Aggregate transfers per ordered bank pair. Pre-aggregating by account pair avoids a distinct count."""
    aggregates = {
        "total_usd": total("amount_usd"),
        "sub_threshold_tx": count_if("is_sub_threshold"),
        "cross_currency_tx": count_if("is_cross_currency"),
        "laundering_tx": count_if(is_labelled()),
        "laundering_usd": total("amount_usd", is_labelled()),
    }
    return (
        clean_transfers.where(is_between_distinct_accounts())
        .groupBy("from_bank", "to_bank", "from_account", "to_account")
        .agg(
            count("*").alias("tx_count"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .groupBy("from_bank", "to_bank")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            count("*").alias("account_pairs"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )


def build_statement_lines(transfers: DataFrame) -> DataFrame:
    """Return a statement line per Silver transfer and non-null account: ``out``, ``in``, or a single ``self`` line."""

    def build_side(account_col: str, direction: str, counterparty_col: str) -> Column:
        fields = {
            "account_id": col(account_col),
            "direction": lit(direction),
            "counterparty": col(counterparty_col),
        }
        return struct(*(expr.alias(name) for name, expr in fields.items()))

    both_sides = array(
        build_side("from_account", "out", "to_account"),
        build_side("to_account", "in", "from_account"),
    )
    entries = when(
        col("is_self_loop"), array(build_side("from_account", "self", "to_account"))
    ).otherwise(both_sides)
    lines = transfers.select(
        "tx_id", "ts", "amount_usd", "payment_format", inline(entries)
    )
    return lines.where(isnotnull("account_id"))
