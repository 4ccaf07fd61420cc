"""Row-level expressions for transfers: account keys, flags and filter predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, datediff, lit

# Payments from 8,000 up to the reporting threshold of 10,000 US dollars are a sign of structuring.
STRUCTURING_FLOOR_USD = 8_000
REPORTING_THRESHOLD_USD = 10_000

# A transfer is on time if it is loaded on its transaction date or within this many days after it.
GRACE_DAYS = 2


def build_account_key(bank: Column | str, account_number: Column | str) -> Column:
    """Build the composite key ``BANK_NUMBER`` that uniquely identifies an account. Null if either part is null."""
    return concat(bank, lit("_"), account_number)


def build_account_key_columns() -> dict[str, Column]:
    """Build the ``from_account`` and ``to_account`` keys for a raw transfer."""
    return {
        "from_account": build_account_key("from_bank", "from_acct"),
        "to_account": build_account_key("to_bank", "to_acct"),
    }


def is_round_amount(amount: Column, multiple: int = 100) -> Column:
    """Return whether ``amount`` is a positive multiple of ``multiple``, regardless of currency."""
    return (amount > 0) & (amount % multiple == 0)


def is_sub_threshold(
    amount_usd: Column,
    lower_bound: float = STRUCTURING_FLOOR_USD,
    threshold: float = REPORTING_THRESHOLD_USD,
) -> Column:
    """Return whether the amount is just under the reporting threshold, excluding the threshold itself."""
    return (amount_usd >= lower_bound) & (amount_usd < threshold)


def build_flag_columns() -> dict[str, Column]:
    """Build the five flags for a transfer with account keys and ``amount_usd``. Null inputs produce null flags."""
    return {
        "is_self_loop": col("from_account") == col("to_account"),
        "is_cross_bank": col("from_bank") != col("to_bank"),
        "is_cross_currency": col("payment_currency") != col("receiving_currency"),
        "is_round_amount": is_round_amount(col("amount_paid")),
        "is_sub_threshold": is_sub_threshold(col("amount_usd")),
    }


def is_between_distinct_accounts() -> Column:
    """Return whether a cleaned transfer has a distinct sender and receiver. Null if either is unknown."""
    return ~col("is_self_loop")


def is_labelled() -> Column:
    """Return whether a transfer is labelled as laundering."""
    return col("is_laundering") == 1


def load_delay_days() -> Column:
    """Return the number of calendar days from the transaction date to ``ingest_date``."""
    return datediff("ingest_date", col("ts").cast("date"))


def is_timely(grace_days: int = GRACE_DAYS) -> Column:
    """Return whether the load delay is between 0 and ``grace_days`` inclusive. False for a null timestamp."""
    return coalesce(load_delay_days().between(0, grace_days), lit(False))
