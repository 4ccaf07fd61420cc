"""Per-account behaviour features and the model's feature table.

Features are computed in two steps. :func:`tally` aggregates transfers into mergeable counters, and
:func:`features_from_counters` derives rates from them. The batch job chains the two, while the daily and streaming
jobs persist the intermediate counters, so all three share the same feature definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from muletrace.functions.arithmetic import zero_if_null
from muletrace.functions.clock import count_hour_boundaries
from muletrace.operators.accounts import prevalence
from muletrace.operators.folding import (
    aggregate_by_key,
    fold_unpacked,
    full_join_by_key,
)

# Keying counters by outgoing payment format turns the distinct count of formats into a row count.
COUNTER_KEY = ("account_id", "sent_format")

_COUNT_COLUMNS = (
    "n_out",
    "n_in",
    "n_self",
    "priced_out",
    "priced_in",
    "sub_threshold_out",
    "sub_threshold_in",
    "cross_bank_out",
    "currencies_known_out",
    "cross_currency_out",
)
_AMOUNT_COLUMNS = ("usd_out", "usd_in", "usd_self")
_FIRST_TIME_COLUMNS = ("first_out", "first_in")
_LAST_TIME_COLUMNS = ("last_out", "last_in")

COUNTER_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in COUNTER_KEY),
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in _AMOUNT_COLUMNS),
        *(f"{name} timestamp_ntz" for name in _FIRST_TIME_COLUMNS + _LAST_TIME_COLUMNS),
        "label int",
    ]
)

# Default graph features for accounts that have only self-transfers.
GRAPH_DEFAULTS = {
    "in_degree": 0,
    "out_degree": 0,
    "pagerank": 0.0,
    "scc_size": 1,
    "in_cycle_component": False,
    "community_size": 1,
}


def legs(clean_transfers: DataFrame) -> DataFrame:
    """Explode each transfer between non-null accounts into one row per ``account_id``. A self-loop yields one row."""
    as_sender = explode(
        when(col("is_self_loop"), lit([True])).otherwise(lit([True, False]))
    )
    return (
        clean_transfers.where(col("is_self_loop").isNotNull())
        .withColumn("as_sender", as_sender)
        .withColumn(
            "account_id",
            when(col("as_sender"), col("from_account")).otherwise(col("to_account")),
        )
    )


def _leg_contributions(clean_transfers: DataFrame) -> DataFrame:
    """Return each leg's ``COUNTER_KEY`` and its input to each counter: a boolean for counts, otherwise a value."""
    is_self_loop = col("is_self_loop")
    amount_usd = col("amount_usd")
    is_outgoing = col("as_sender") & ~is_self_loop
    is_incoming = ~col("as_sender")
    exprs = {
        "sent_format": when(is_outgoing, col("payment_format")),
        "n_self": is_self_loop,
        "usd_self": when(is_self_loop, amount_usd),
        "cross_bank_out": is_outgoing & col("is_cross_bank"),
        "currencies_known_out": is_outgoing & col("is_cross_currency").isNotNull(),
        "cross_currency_out": is_outgoing & col("is_cross_currency"),
        "label": col("is_laundering"),
    }
    for direction, condition in (("out", is_outgoing), ("in", is_incoming)):
        exprs |= {
            f"n_{direction}": condition,
            f"usd_{direction}": when(condition, amount_usd),
            f"priced_{direction}": condition & col("is_sub_threshold").isNotNull(),
            f"sub_threshold_{direction}": condition & col("is_sub_threshold"),
            f"first_{direction}": when(condition, col("ts")),
            f"last_{direction}": when(condition, col("ts")),
        }
    return legs(clean_transfers).select(
        "account_id", *(expr.alias(name) for name, expr in exprs.items())
    )


def tally(
    clean_transfers: DataFrame, packed: bool = False, per_account: bool = False
) -> DataFrame:
    """Aggregate a batch or stream of clean transfers into counters per ``COUNTER_KEY``.

    For materialized transfers, ``packed`` shuffles compressed columnar batches, which greatly reduces shuffle size
    but requires a row count first. With ``per_account``, ``n_formats_out`` replaces ``sent_format``, so the result
    can no longer be merged with other counters.
    """
    contributions = _leg_contributions(clean_transfers)
    aggs = dict.fromkeys(contributions.drop(*COUNTER_KEY).columns, "sum")
    aggs |= dict.fromkeys(_FIRST_TIME_COLUMNS, "min") | dict.fromkeys(
        (*_LAST_TIME_COLUMNS, "label"), "max"
    )
    rollup = aggs | {"sent_format": "count"} if per_account else None
    if packed:
        indicators = {
            name: col(name).eqNullSafe(True).cast("byte") for name in _COUNT_COLUMNS
        }
        counters = aggregate_by_key(
            contributions.withColumns(indicators), aggs, ["account_id"], rollup
        )
    else:
        aggs |= dict.fromkeys(_COUNT_COLUMNS, "count_if")
        agg_exprs = (
            call_function(func, col(name)).alias(name) for name, func in aggs.items()
        )
        counters = contributions.groupBy(*COUNTER_KEY).agg(*agg_exprs)
        counters = fold_unpacked(counters, rollup) if rollup else counters
    if per_account:
        counters = counters.withColumnRenamed("sent_format", "n_formats_out")
    return counters.withColumns(
        {name: zero_if_null(name) for name in (*_AMOUNT_COLUMNS, "label")}
    )


def _counter_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS + _AMOUNT_COLUMNS),
        *(F.min(name).alias(name) for name in _FIRST_TIME_COLUMNS),
        *(F.max(name).alias(name) for name in (*_LAST_TIME_COLUMNS, "label")),
    ]


def merge_counters(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge the counters of two disjoint sets of transfers."""
    return existing.unionByName(new).groupBy(*COUNTER_KEY).agg(*_counter_aggregates())


def flow_imbalance(usd_out: Column, usd_in: Column) -> Column:
    """Return the flow imbalance, from 0 (outflow equals inflow) to 1 (the account only sends or only receives)."""
    return F.abs(usd_out - usd_in) / greatest(usd_out + usd_in, lit(1.0))


def features_from_counters(df: DataFrame) -> DataFrame:
    """Compute each account's 14 behaviour features and label from its complete set of counters."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return zero_if_null(try_divide(numerator, denominator))

    def hourly_rate(direction: str) -> Column:
        hours = count_hour_boundaries(
            col(f"first_{direction}"), col(f"last_{direction}")
        )
        return col(f"n_{direction}") / greatest(hours, lit(1))

    if "sent_format" in df.columns:
        df = df.groupBy("account_id").agg(
            *_counter_aggregates(), count("sent_format").alias("n_formats_out")
        )
    return df.select(
        "account_id",
        "n_out",
        "n_in",
        "usd_out",
        "usd_in",
        "n_self",
        "usd_self",
        safe_ratio("sub_threshold_out", "priced_out").alias("sub_thr_rate_out"),
        safe_ratio("sub_threshold_in", "priced_in").alias("sub_thr_rate_in"),
        safe_ratio("cross_bank_out", "n_out").alias("cross_bank_rate"),
        safe_ratio("cross_currency_out", "currencies_known_out").alias(
            "cross_ccy_rate"
        ),
        "n_formats_out",
        hourly_rate("out").alias("out_per_hr"),
        hourly_rate("in").alias("in_per_hr"),
        flow_imbalance(col("usd_out"), col("usd_in")).alias("flow_imbalance"),
        "label",
    )


def behaviour_features(clean_transfers: DataFrame, packed: bool = False) -> DataFrame:
    """Compute each account's volumes, structuring and cross-border rates, velocity, flow imbalance and label."""
    return features_from_counters(tally(clean_transfers, packed, per_account=packed))


def with_graph_features(
    behaviour: DataFrame, graph_features: DataFrame, accounts: int | None = None
) -> DataFrame:
    """Build the model's feature table by joining ``behaviour`` to the model features present in ``graph_features``.

    If ``accounts`` (an approximate account count) is given, both tables use a packed shuffle, and ``account_id`` must
    be unique in each.
    """
    defaults = {
        name: value
        for name, value in GRAPH_DEFAULTS.items()
        if name in graph_features.columns
    }
    graph_df = graph_features.select(
        "account_id", *defaults, lit(False).alias("graph_isolated")
    )
    filled = {
        name: coalesce(name, lit(value))
        for name, value in (defaults | {"graph_isolated": True}).items()
    }
    if accounts is None:
        return behaviour.join(graph_df, "account_id", "left").withColumns(filled)
    return (
        full_join_by_key([behaviour, graph_df], "account_id", accounts)
        .where(isnotnull("n_out"))
        .withColumns(filled)
    )


def population_summary(features: DataFrame) -> DataFrame:
    """Return one row with the total, positive and self-transfer-only account counts, and the percent positive."""
    return prevalence(
        features, "label", selfloop_only=count_if(col("n_out") + col("n_in") == 0)
    )
