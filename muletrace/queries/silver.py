"""Queries for cleaned transfers and their accounts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from muletrace.functions.clock import timestamp_ntz_literal
from muletrace.model.drift import compute_feature_drift
from muletrace.operators import accounts, behaviour, cleaning
from muletrace.plans import incremental, silver
from muletrace.queries import upstream
from muletrace.queries.upstream import DEFAULT_QUERY_BATCHES
from muletrace.schemas import BEHAVIOUR_FEATURES
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import Lake
from muletrace.streaming.replay import split_into_batches


def _run_incremental_job(
    job: Callable[[Lake, DataFrame, DataFrame], DataFrame],
    inputs: InputTables,
    batches: int | None,
) -> DataFrame:
    """Run an incremental ``job`` over all loads, one at a time or in ``batches``, and return the final table."""
    lake = Lake.scratch(inputs.spark)
    *_, final_table = (
        job(lake, batch, inputs.fx_rates)
        for batch in split_into_batches(inputs.transfers, batches)
    )
    return final_table


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated Silver transfer table with account keys, USD amounts, five flags and consecutive IDs."""
    inputs = InputTables(spark, data_dir)
    return silver.build_transactions(
        Lake.scratch(spark), inputs.transfers, inputs.fx_rates
    )


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver account table: transfer counts and USD totals sent and received, plus the laundering label."""
    return silver.build_accounts(
        Lake.scratch(spark), upstream.load_clean_transfers(spark, data_dir)
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality rule on the stored Silver transfers."""
    return silver.check_silver(upstream.build_lake_with_silver(spark, data_dir))


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by payment currency: duplicates, rows with no FX rate and rows loaded to Silver."""
    inputs = InputTables(spark, data_dir)
    return cleaning.reconcile(inputs.transfers, inputs.fx_rates)


def silver_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers with each flag set and how many of them are labelled as laundering."""
    return cleaning.flag_counts(upstream.load_clean_transfers(spark, data_dir))


def silver_daily_merge(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Incrementally merge daily loads into Silver, keeping IDs stable and tracking each transfer's load history."""
    return _run_incremental_job(
        incremental.merge_silver, InputTables(spark, data_dir), batches
    )


def account_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and laundering-labelled accounts in the Silver and model populations."""
    transfers = upstream.load_transfers_with_duplicates(spark, data_dir)
    silver_prevalence = accounts.prevalence(
        accounts.account_totals(transfers), "is_laundering_account"
    )
    model_prevalence = behaviour.population_summary(
        behaviour.behaviour_features(transfers)
    )
    return silver_prevalence.select(lit("silver").alias("population"), "*").unionByName(
        model_prevalence.withColumn("population", lit("model")),
        allowMissingColumns=True,
    )


def bank_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total, flagged and labelled transfer volumes for each ordered pair of banks."""
    return accounts.aggregate_bank_corridors(
        upstream.load_clean_transfers(spark, data_dir)
    )


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's volumes, structuring and cross-bank rates, velocity, flow imbalance and label."""
    return behaviour.behaviour_features(upstream.load_clean_transfers(spark, data_dir))


def behaviour_daily_upsert(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Incrementally upsert behaviour features from daily loads, tracking each account's load history."""
    return _run_incremental_job(
        incremental.upsert_behaviour, InputTables(spark, data_dir), batches
    )


def behaviour_drift(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2022, 9, 6)
) -> DataFrame:
    """Measure drift in each behaviour feature since ``cut`` to detect a stale model before labels are available."""
    transfers = upstream.load_clean_transfers(spark, data_dir)
    is_before_cutoff = col("ts") < timestamp_ntz_literal(cut)
    baseline, current = (
        behaviour.behaviour_features(transfers.where(condition))
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    return compute_feature_drift(baseline, current, BEHAVIOUR_FEATURES)
