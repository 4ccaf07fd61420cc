"""Approximate queries that trade a little accuracy for a single low-cost pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import sketches
from muletrace.queries import upstream
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import Lake

BANK_SKETCHES = "features/daily_bank_sketches"


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transfers, accounts and account pairs per load and overall, to size the graph in advance."""
    return sketches.estimate_feed_cardinality(InputTables(spark, data_dir).transfers)


def approx_account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all accounts for fan-in and fan-out using approximate counterparty counts."""
    return sketches.estimate_degrees(
        upstream.load_transfers_with_duplicates(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate USD amount quantiles per currency, to check the amount thresholds against actual transfers."""
    return sketches.estimate_amount_quantiles(
        upstream.load_clean_transfers(spark, data_dir)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that send or receive at least 0.1% of the transfers in the raw feed."""
    return sketches.find_heavy_hitter_accounts(InputTables(spark, data_dir).transfers)


def approx_bank_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bank's active accounts per day and trailing week from stored daily sketches."""
    daily_sketches = sketches.daily_bank_sketches(
        upstream.load_transfers_with_duplicates(spark, data_dir)
    )
    return sketches.estimate_active_accounts(
        Lake.scratch(spark).write(BANK_SKETCHES, daily_sketches)
    )
