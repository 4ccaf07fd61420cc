"""Build the Silver tables and run their quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from muletrace.operators.accounts import account_totals, prevalence
from muletrace.operators.cleaning import clean_and_count, flag_counts
from muletrace.operators.quality import SilverLimits, enforce_silver_gate, silver_gate
from muletrace.session import run_concurrently
from muletrace.sources.lake import ACCOUNTS, SILVER_GATE, TRANSACTIONS, Lake


def build_transactions(
    lake: Lake, transfers: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Publish the cleaned transfers, and report counts of the rows removed and the rows with each flag set."""
    clean_transfers, row_counts = clean_and_count(transfers, fx_rates)
    silver, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(TRANSACTIONS, clean_transfers),
        lambda: lake.report("silver_rows", row_counts),
    )
    lake.report("silver_flags", flag_counts(silver))
    return silver


def build_accounts(lake: Lake, clean_transfers: DataFrame) -> DataFrame:
    """Publish the account totals, and report how many accounts are labelled."""
    accounts = lake.write(ACCOUNTS, account_totals(clean_transfers))
    lake.report("silver_accounts", prevalence(accounts, "is_laundering_account"))
    return accounts


def check_silver(lake: Lake, limits: SilverLimits = SilverLimits()) -> DataFrame:
    """Write and return the quality gate report on the stored transfers, whether or not they pass."""
    return lake.write(SILVER_GATE, silver_gate(lake.read(TRANSACTIONS), limits))


def require_valid_silver(
    lake: Lake, limits: SilverLimits = SilverLimits()
) -> DataFrame:
    """Run :func:`check_silver` and return its report, raising ``QualityGateError`` if any rule failed."""
    report = check_silver(lake, limits)
    enforce_silver_gate(report)
    return report
