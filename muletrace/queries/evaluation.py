"""Queries that describe the confirmed laundering attempts and evaluate how well signals and rules detect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from muletrace.functions.transfers import is_between_distinct_accounts
from muletrace.graph import typologies
from muletrace.graph.features import graph_features
from muletrace.graph.typologies import SchemeRules
from muletrace.model import metrics
from muletrace.operators import evaluation, truth
from muletrace.operators.accounts import account_totals
from muletrace.operators.behaviour import behaviour_features
from muletrace.plans import detection
from muletrace.queries import upstream
from muletrace.session import run_concurrently
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import Lake
from muletrace.sources.scratch import materialize

# Behaviour features used as standalone scores to provide baselines for the model.
BASELINE_SIGNALS = (
    "n_out",
    "n_in",
    "sub_thr_rate_out",
    "sub_thr_rate_in",
    "cross_ccy_rate",
    "out_per_hr",
    "in_per_hr",
)


def truth_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth transfers in the pattern file, each with its attempt and typology."""
    return detection.load_truth(
        Lake.scratch(spark), InputTables(spark, data_dir).pattern_lines
    ).drop("ts")


def attempts_by_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the confirmed attempts, their transfers and their accounts per typology."""
    return truth.attempts_by_typology(upstream.truth(spark, data_dir))


def pattern_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every block in the pattern file to identify empty, unclosed and malformed blocks."""
    return truth.audit_blocks(
        truth.assign_blocks(InputTables(spark, data_dir).pattern_lines)
    )


def truth_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the accounts listed in the pattern file with those labelled in the feed."""
    transfers = upstream.load_transfers_with_duplicates(spark, data_dir)
    activity = account_totals(
        transfers, in_graph=bool_or(is_between_distinct_accounts())
    )
    return evaluation.label_agreement(
        upstream.load_attempt_members(spark, data_dir), activity
    )


def truth_transfer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ground-truth transfer to Silver to identify missing, ambiguous and unlabelled transfers."""
    silver = upstream.load_transfers_with_ids(
        spark, data_dir, ("ts", "from_account", "to_account", "is_laundering")
    )
    return evaluation.match_transfers(
        materialize(upstream.truth(spark, data_dir), "truth"), silver
    )


def detection_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of how well the graph covers, distinguishes and clusters the confirmed attempts."""
    return detection.evaluate_detection(
        upstream.build_lake_with_graph(spark, data_dir),
        InputTables(spark, data_dir).pattern_lines,
    )


def signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each graph signal's lift for accounts in confirmed attempts relative to all other accounts."""
    signals = graph_features(upstream.graph(spark, data_dir), ["pagerank", "scc"])
    return evaluation.signal_lift(
        signals, upstream.load_attempt_members(spark, data_dir)
    )


def attempt_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected components and communities that each confirmed attempt spans."""
    cluster_assignments = graph_features(
        upstream.graph(spark, data_dir), ["wcc", "scc", "community"]
    )
    return evaluation.attempt_spread(
        upstream.load_attempt_members(spark, data_dir), cluster_assignments
    )


def signal_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of individual behaviour features as baselines for the model."""
    accounts = behaviour_features(upstream.load_clean_transfers(spark, data_dir))
    return metrics.average_precision(accounts, BASELINE_SIGNALS).select(
        "signal", "auprc", "baseline", "lift"
    )


def signal_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of individual behaviour features for their top 100, 500 and 1,000 accounts."""
    accounts = behaviour_features(upstream.load_clean_transfers(spark, data_dir))
    scores = materialize(
        accounts.select("account_id", "label", *BASELINE_SIGNALS), "scores"
    )
    return metrics.precision_at_k(scores, BASELINE_SIGNALS)


def reason_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each alert reason as a standalone rule: flagged accounts, true positives and positives unique to it."""
    features, _ = upstream.build_rule_features(
        upstream.materialize_clean_transfers(spark, data_dir)
    )
    return evaluation.reason_precision(features)


def typology_reason_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alert reason's recall per typology to reveal gaps in rule coverage."""
    features, _ = upstream.build_rule_features(
        upstream.materialize_clean_transfers(spark, data_dir)
    )
    return evaluation.reason_recall_by_typology(
        upstream.load_attempt_members(spark, data_dir), features
    )


def _materialize_schemes_and_truth(
    spark: SparkSession, data_dir: str, rules: SchemeRules
) -> list[DataFrame]:
    columns = ("ts", "from_account", "to_account", "amount_usd", "is_self_loop")
    silver = upstream.load_transfers_with_ids(spark, data_dir, columns)
    return run_concurrently(
        spark,
        lambda: materialize(typologies.find_schemes(silver, rules), "schemes"),
        lambda: materialize(upstream.truth(spark, data_dir), "truth"),
    )


def typology_detection(
    spark: SparkSession, data_dir: str, rules: SchemeRules = SchemeRules()
) -> DataFrame:
    """Return the groups of transfers that match a typology, each with the confirmed attempt it overlaps."""
    return typologies.describe_schemes(
        *_materialize_schemes_and_truth(spark, data_dir, rules), rules
    )


def typology_detection_scores(
    spark: SparkSession, data_dir: str, rules: SchemeRules = SchemeRules()
) -> DataFrame:
    """Compute the precision and recall of :func:`typology_detection` for each typology."""
    return typologies.score_schemes(
        *_materialize_schemes_and_truth(spark, data_dir, rules), rules
    )
