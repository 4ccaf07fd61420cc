"""Evaluate graph signals, alert reasons and the alert queue against known laundering activity.

An account can be positive in two ways: it appears in a labelled transfer, or it is listed in the pattern file.
Functions that take ``members`` (the result of ``truth.get_attempt_accounts``) use the second definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    median,
    stack,
    struct,
    try_divide,
    when,
)

from muletrace.functions.arithmetic import zero_if_null
from muletrace.functions.reasons import count_reasons, build_reason_rules
from muletrace.functions.transfers import is_labelled
from muletrace.operators.joins import lookup, cross_join_summaries
from muletrace.operators.truth import get_attempt_accounts

SIGNALS = (
    "in_cycle_component",
    "pagerank",
    "in_degree",
    "out_degree",
    "passthrough_ratio",
)

# Keeps the lift finite when a signal's mean is zero outside the confirmed attempts.
_MEAN_EPSILON = 1e-12


def _with_truth_flag(graph_features: DataFrame, members: DataFrame) -> DataFrame:
    flags = members.groupBy("account_id").agg(
        bool_or(col("typology").contains("CYCLE")).alias("in_cycle_attempt")
    )
    return graph_features.join(flags, "account_id", "left").withColumn(
        "is_truth", isnotnull("in_cycle_attempt")
    )


def _signal_lift(signal: str) -> Column:
    value = col(signal).cast("double")
    is_truth = col("is_truth")
    truth_mean = avg(when(is_truth, value))
    rest_mean = avg(when(~is_truth, value))
    lift = when(
        rest_mean.isNotNull(), truth_mean / greatest(rest_mean, lit(_MEAN_EPSILON))
    )
    return struct(
        lit(signal).alias("signal"),
        truth_mean.alias("truth_mean"),
        rest_mean.alias("rest_mean"),
        lift.alias("lift"),
    )


def signal_lift(
    graph_features: DataFrame, members: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Compute each signal's mean for accounts in confirmed attempts, its mean for all others, and their ratio."""
    lifts = _with_truth_flag(graph_features, members).agg(
        array(*map(_signal_lift, signals)).alias("lifts")
    )
    return lifts.select(inline("lifts"))


def attempt_spread(members: DataFrame, graph_features: DataFrame) -> DataFrame:
    """Count each attempt's accounts in the graph and the distinct components and communities they span."""
    return (
        lookup(members, graph_features, "account_id", "left")
        .groupBy("attempt_id", "typology")
        .agg(
            count("*").alias("accounts"),
            count("scc_id").alias("in_graph"),
            count_if("in_cycle_component").alias("in_cycle"),
            count_distinct("wcc_id").alias("weak_components"),
            count_distinct("scc_id").alias("strong_components"),
            count_distinct("community_id").alias("communities"),
        )
    )


def detection_summary(truth: DataFrame, graph_features: DataFrame) -> DataFrame:
    """Return one row with graph coverage of confirmed attempts, signal lift, cycle recall and concentration."""
    members = get_attempt_accounts(truth)
    cycle_indicator = col("in_cycle_component").cast("double")
    in_cycle_attempt = col("in_cycle_attempt")
    attempt_metrics = attempt_spread(members, graph_features).agg(
        count("*").alias("attempts"),
        median("communities").alias("median_communities"),
        avg((col("communities") == 1).cast("double")).alias("single_community_share"),
    )
    account_metrics = _with_truth_flag(graph_features, members).agg(
        count_if("is_truth").alias("covered_accounts"),
        *(_signal_lift(signal)["lift"].alias(f"lift_{signal}") for signal in SIGNALS),
        count_if(in_cycle_attempt).alias("cycle_accounts"),
        avg(when(in_cycle_attempt, cycle_indicator)).alias("cycle_recall"),
        avg(cycle_indicator).alias("cycle_base_rate"),
    )
    transfer_count = truth.agg(count("*").alias("truth_transfers"))
    account_count = members.agg(count_distinct("account_id").alias("truth_accounts"))
    return cross_join_summaries(
        attempt_metrics, account_metrics, transfer_count, account_count
    ).select(
        "attempts",
        "truth_transfers",
        "truth_accounts",
        *account_metrics.columns,
        "median_communities",
        "single_community_share",
    )


def label_agreement(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return accounts that are positive by either definition, with flags for presence in Silver and in the graph.

    ``activity`` is the Silver account table with an ``in_graph`` column.
    """
    attempt_counts = members.groupBy("account_id").agg(count("*").alias("attempts"))
    return (
        attempt_counts.join(activity, "account_id", "full")
        .select(
            "account_id",
            col("attempts").isNotNull().alias("is_truth"),
            col("is_laundering_account").eqNullSafe(1).alias("is_labeled"),
            zero_if_null("attempts").alias("attempts"),
            col("is_laundering_account").isNotNull().alias("in_silver"),
            col("in_graph").eqNullSafe(True).alias("in_graph"),
        )
        .where(col("is_truth") | col("is_labeled"))
    )


def match_transfers(truth: DataFrame, silver: DataFrame) -> DataFrame:
    """Match each ground-truth transfer to Silver transfers on timestamp, sender and receiver.

    Returns the match counts and the lowest matching ``tx_id``. The right side of each join is reduced to one row per
    join key, so duplicate keys on both sides do not cause fan-out.
    """
    join_keys = ["ts", "src", "dst"]
    transfers = silver.withColumnsRenamed({"from_account": "src", "to_account": "dst"})
    matches = (
        lookup(transfers, truth.select(join_keys).distinct(), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(
            count("*").alias("n_matches"),
            count_if(is_labelled()).alias("n_labeled"),
            F.min("tx_id").alias("tx_id"),
        )
    )
    counts = [zero_if_null(name).alias(name) for name in ("n_matches", "n_labeled")]
    return lookup(truth, matches, join_keys, "left").select(
        "line_no", "attempt_id", "typology", "ts", *counts, "tx_id"
    )


def reason_precision(features: DataFrame) -> DataFrame:
    """Backtest each reason, and the case where none applies, as a standalone rule against the account labels."""
    rules = {name: reason.applies for name, reason in build_reason_rules().items()} | {
        "none": count_reasons() == 0
    }
    is_positive = col("label") == 1

    def build_metrics(name: str) -> Column:
        n_flagged = count_if(name)
        true_positives = count_if(col(name) & is_positive)
        return struct(
            lit(name).alias("reason"),
            n_flagged.alias("accounts"),
            true_positives.alias("positives"),
            count_if(col(name) & is_positive & (col("n_reasons") <= 1)).alias(
                "sole_positives"
            ),
            try_divide(true_positives, n_flagged).alias("rule_precision"),
            try_divide(true_positives, count_if(is_positive)).alias("rule_recall"),
        )

    flagged_accounts = features.withColumns(rules | {"n_reasons": count_reasons()})
    return flagged_accounts.agg(
        array(*map(build_metrics, rules)).alias("outcomes")
    ).select(inline("outcomes"))


def reason_recall_by_typology(members: DataFrame, features: DataFrame) -> DataFrame:
    """Compute attempt recall and the number of flagged attempts and accounts per typology and reason."""
    rules = {name: reason.applies for name, reason in build_reason_rules().items()}
    flagged = lookup(
        members,
        features.withColumns(rules).select("account_id", *rules),
        "account_id",
        "left",
    )
    # Unpivot each membership into two rows, so it counts once towards its attempt and once towards its account.
    unpivot_expr = stack(
        lit(2), lit(True), col("attempt_id").cast("string"), lit(False), "account_id"
    )
    entity_flags = (
        flagged.select("typology", unpivot_expr.alias("is_attempt", "unit"), *rules)
        .groupBy("typology", "is_attempt", "unit")
        .agg(*(bool_or(name).alias(name) for name in rules))
    )
    is_attempt = col("is_attempt")

    def build_metrics(name: str) -> Column:
        attempts = count_if(is_attempt)
        attempts_hit = count_if(is_attempt & col(name))
        return struct(
            lit(name).alias("reason"),
            attempts.alias("attempts"),
            attempts_hit.alias("attempts_hit"),
            (attempts_hit / attempts).alias("attempt_recall"),
            count_if(~is_attempt).alias("accounts"),
            count_if(~is_attempt & col(name)).alias("accounts_hit"),
        )

    metrics = entity_flags.groupBy("typology").agg(
        array(*map(build_metrics, rules)).alias("outcomes")
    )
    return metrics.select("typology", inline("outcomes"))


def alert_recall_by_typology(
    members: DataFrame, scores: DataFrame, queue: DataFrame
) -> DataFrame:
    """Compute recall per typology, with counts of the attempts that have an account in ``scores`` and in ``queue``."""
    ranks = scores.select("account_id", lit(True).alias("scorable")).join(
        queue.select("account_id", "place"), "account_id", "left"
    )
    return (
        lookup(members, ranks, "account_id", "left")
        .groupBy("typology", "attempt_id")
        .agg(bool_or("scorable").alias("scorable"), F.min("place").alias("place"))
        .groupBy("typology")
        .agg(
            count("*").alias("attempts"),
            count_if("scorable").alias("scorable_attempts"),
            count("place").alias("alerted_attempts"),
            (count("place") / count("*")).alias("attempt_recall"),
            F.min("place").alias("best_place"),
        )
    )
