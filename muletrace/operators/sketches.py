"""Sketch-based approximate aggregations for screening and sizing.

A sketch has a bounded size and is merged from per-task partial sketches, so a hot key costs no more than any other.
Distinct-count sketches ignore duplicates, so they need no deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.functions.reasons import FAN_COUNTERPARTY_THRESHOLD
from muletrace.functions.transfers import (
    build_account_key_columns,
    is_between_distinct_accounts,
)
from muletrace.operators.accounts import sides
from muletrace.schemas import FEED_COLUMNS

# Theta sketches with 2^13 entries are exact up to that many values, and have a standard error of 1.1% beyond.
_THETA_LG_ENTRIES = 13
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LG_REGISTERS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 4_000

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def estimate_degrees(enriched_transfers: DataFrame) -> DataFrame:
    """Estimate each account's distinct senders and receivers, and flag fan-in and fan-out."""

    def estimate_distinct(counterparty: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(counterparty, _THETA_LG_ENTRIES))

    return (
        sides(enriched_transfers.where(is_between_distinct_accounts()))
        .groupBy("account_id")
        .agg(
            estimate_distinct(when(~col("sent"), xxhash64("from_account"))).alias(
                "est_in_degree"
            ),
            estimate_distinct(when(col("sent"), xxhash64("to_account"))).alias(
                "est_out_degree"
            ),
        )
        .withColumns(
            {
                f"fan_{direction}": col(f"est_{direction}_degree")
                >= FAN_COUNTERPARTY_THRESHOLD
                for direction in ("in", "out")
            }
        )
    )


def estimate_amount_quantiles(clean_transfers: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` of USD amounts per payment currency, along with their exact count, min and max."""
    estimates = percentile_approx(
        "amount_usd", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        clean_transfers.where(col("amount_usd").isNotNull())
        .groupBy("payment_currency")
        .agg(
            count("*").alias("n"),
            F.min("amount_usd").alias("min_usd"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("amount_usd").alias("max_usd"),
        )
    )


def estimate_feed_cardinality(transfers: DataFrame) -> DataFrame:
    """Count rows and estimate distinct transfers, accounts and account pairs, per load and across ``all`` loads."""

    def build_sketch(column: Column | str) -> Column:
        return hll_sketch_agg(column, _HLL_LG_REGISTERS)

    # xxhash64 skips nulls, so hash the null flags too in order to distinguish which columns are null.
    row_hash = xxhash64(*FEED_COLUMNS, *map(isnull, FEED_COLUMNS))
    pair_hash = when(
        col("from_account") != col("to_account"), xxhash64("from_account", "to_account")
    )
    sketches = {
        "est_transfers": build_sketch(row_hash),
        "est_accounts": hll_union(
            build_sketch("from_account"), build_sketch("to_account")
        ),
        "est_pairs": build_sketch(pair_hash),
    }
    load_sketches = (
        transfers.withColumns(build_account_key_columns())
        .groupBy("ingest_date")
        .agg(
            count("*").alias("n_rows"),
            *(expr.alias(name) for name, expr in sketches.items()),
        )
    )
    agg_exprs = [
        total("n_rows").alias("n_rows"),
        *(
            zero_if_null(hll_sketch_estimate(hll_union_agg(name))).alias(name)
            for name in sketches
        ),
    ]
    load_estimates = load_sketches.groupBy(
        col("ingest_date").cast("string").alias("load_name")
    ).agg(*agg_exprs)
    return load_estimates.union(load_sketches.agg(lit("all"), *agg_exprs))


def find_heavy_hitter_accounts(
    transfers: DataFrame, min_share: float = 0.001, merge_groups: int = 64
) -> DataFrame:
    """Find accounts that send or receive at least ``min_share`` of all rows, with their estimated row counts.

    The estimation error is below a quarter of ``min_share``. The cutoff is three quarters of it, so every qualifying
    account is reported and none with less than half that share. Sketches are first merged in ``merge_groups``
    groups, so that no task has to read one from every input partition.
    """
    # The sketch's error is at most 3.5 / (4/3 * max_items_tracked) of all rows.
    max_items_tracked = round(12 / min_share)
    account_cols = {"sender": "from_account", "receiver": "to_account"}
    partial_sketches = (
        transfers.withColumns(
            {
                **build_account_key_columns(),
                "group": spark_partition_id() % merge_groups,
            }
        )
        .groupBy("group")
        .agg(
            count("*").alias("n_rows"),
            *(
                call_function(
                    "approx_top_k_accumulate", col(account_col), lit(max_items_tracked)
                ).alias(side)
                for side, account_col in account_cols.items()
            ),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    frequent_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / min_share) + 1)
    )
    return (
        partial_sketches.unpivot("n_rows", list(account_cols), "side", "sketch")
        .groupBy("side")
        .agg(F.sum("n_rows").alias("n_rows"), merged_sketch.alias("sketch"))
        .select(
            "side", "n_rows", inline(frequent_items).alias("account_id", "est_rows")
        )
        .where(
            col("account_id").isNotNull()
            & (col("est_rows") >= col("n_rows") * (0.75 * min_share))
        )
        .drop("n_rows")
    )


def daily_bank_sketches(enriched_transfers: DataFrame) -> DataFrame:
    """Build a mergeable ``sketch`` of active accounts per ``bank`` and ``activity_date``."""
    return (
        sides(enriched_transfers.where(col("ts").isNotNull()))
        .groupBy("bank", col("ts").cast("date").alias("activity_date"))
        .agg(
            theta_sketch_agg(xxhash64("account_id"), _THETA_LG_ENTRIES).alias("sketch")
        )
    )


def estimate_active_accounts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate active accounts per date and over the trailing ``days``, using only :func:`daily_bank_sketches`."""
    lag = col("lag")
    return (
        sketches.withColumn("lag", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("bank", date_add("activity_date", lag).alias("activity_date"))
        .agg(
            F.max(when(lag == 0, theta_sketch_estimate("sketch"))).alias("est_day"),
            theta_sketch_estimate(theta_union_agg("sketch", _THETA_LG_ENTRIES)).alias(
                "est_week"
            ),
        )
        .where(col("est_day").isNotNull())
    )
