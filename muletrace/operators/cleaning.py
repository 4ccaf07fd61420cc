"""Clean raw transfers: deduplicate them and add account keys, USD amounts, flags and IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from muletrace.functions.arithmetic import total
from muletrace.functions.transfers import (
    build_account_key_columns,
    build_flag_columns,
    is_labelled,
)
from muletrace.operators.folding import aggregate_sorted
from muletrace.operators.ordering import (
    ROW_POSITION,
    PARTITION_ID,
    assign_global_row_numbers,
)
from muletrace.schemas import CLEAN_COLUMNS, FEED_COLUMNS, FLAG_COLUMNS
from muletrace.sources.scratch import materialize


def deduplicate(transfers: DataFrame) -> DataFrame:
    """Drop duplicate transfers. The feed has no primary key, so all columns are compared, including the label."""
    return transfers.select(*FEED_COLUMNS).distinct()


def _count_duplicates(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy(*FEED_COLUMNS).agg(count("*").alias("copies"))


def _count_duplicates_sorted(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct row as ``copies`` and sort by ``sort_cols`` in a single shuffle."""
    return aggregate_sorted(
        df.withColumn("copies", lit(1)), {"copies": "sum"}, sort_cols
    )


def _select_fx_rates(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.select(col("currency").alias("payment_currency"), "to_usd")


def enrich(transfers: DataFrame, fx_rates: DataFrame, how: str = "inner") -> DataFrame:
    """Add account keys, ``to_usd``, ``amount_usd`` and the five flags to a batch or stream of raw transfers.

    Transfers whose payment currency has no FX rate are dropped unless ``how`` is ``"left"``. No broadcast hint is
    needed: Spark broadcasts the rate table automatically based on its size.
    """
    return _with_derived_columns(
        transfers.join(_select_fx_rates(fx_rates), "payment_currency", how)
    )


def _with_derived_columns(df: DataFrame) -> DataFrame:
    amount_usd = col("amount_paid") * col("to_usd")
    return df.withColumns(
        {**build_account_key_columns(), "amount_usd": amount_usd}
    ).withColumns(build_flag_columns())


def find_transfers_without_rate(transfers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the raw transfers that :func:`enrich` drops because they have no FX rate."""
    return transfers.join(
        _select_fx_rates(fx_rates), "payment_currency", "left_anti"
    ).select(transfers.columns)


def clean(transfers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Clean transfers in one shuffle, without assigning IDs. Aggregations and the graph do not need them."""
    return enrich(deduplicate(transfers), fx_rates).select(*CLEAN_COLUMNS)


def clean_and_store(
    transfers: DataFrame, fx_rates: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Like :func:`clean`, but materialize the result sorted by sender and receiver, still in one shuffle.

    All transfers of an account pair are colocated, so partial aggregation by account or by pair reduces downstream
    shuffles at any table size. Only ``columns`` are stored, but deduplication uses all feed columns.
    """
    account_cols = ["from_acct", "from_bank", "to_acct", "to_bank"]
    sort_cols = [
        *account_cols,
        *(column for column in FEED_COLUMNS if column not in account_cols),
    ]
    with_rates = transfers.select(*FEED_COLUMNS).join(
        _select_fx_rates(fx_rates), "payment_currency"
    )
    deduped = _count_duplicates_sorted(with_rates, sort_cols)
    return materialize(_with_derived_columns(deduped).select(*columns), "transfers")


def transfer_order() -> list[Column]:
    """Return the ``tx_id`` sort keys: timestamp, then the other feed columns for a deterministic total order."""
    return [asc_nulls_last(column) for column in FEED_COLUMNS]


def clean_and_number(
    transfers: DataFrame, fx_rates: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Build the Silver transfer table: a consecutive ``tx_id`` starting at 1, plus the cleaned ``columns``."""
    with_rates = transfers.select(*FEED_COLUMNS).join(
        _select_fx_rates(fx_rates), "payment_currency"
    )
    deduped = _with_derived_columns(_count_duplicates_sorted(with_rates, FEED_COLUMNS))
    return assign_global_row_numbers(
        materialize(deduped.select(*columns, PARTITION_ID, ROW_POSITION), "sorted"),
        "tx_id",
    )


def clean_and_count(
    transfers: DataFrame, fx_rates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`clean_and_number` table and a one-row summary of kept and removed rows.

    Both results share a single shuffle of ``transfers``.
    """
    has_rate = isnotnull("to_usd")
    with_rates = transfers.select(*FEED_COLUMNS).join(
        _select_fx_rates(fx_rates), "payment_currency", "left"
    )
    # Sort transfers without a rate last, so they can be counted and then filtered out without leaving gaps in tx_id.
    deduped = _count_duplicates_sorted(
        with_rates.withColumn("lacks_rate", ~has_rate), ["lacks_rate", *FEED_COLUMNS]
    )
    numbered = _with_derived_columns(assign_global_row_numbers(deduped, "tx_id"))
    counts = numbered.agg(
        total("copies").alias("raw_rows"),
        count_if(has_rate).alias("kept_rows"),
        (total("copies") - count_if(has_rate)).alias("removed_rows"),
        (total("copies") - count("*")).alias("repeated_rows"),
        count_if(~has_rate).alias("no_rate_rows"),
    )
    return numbered.where(has_rate).select("tx_id", *CLEAN_COLUMNS), counts


def reconcile(transfers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Reconcile raw row counts per payment currency into duplicates, rows without an FX rate and Silver rows."""
    has_rate = col("to_usd").isNotNull()
    return (
        _count_duplicates(transfers)
        .groupBy("payment_currency")
        .agg(
            total("copies").alias("raw_rows"),
            count("*").alias("unique"),
            count_if(is_labelled()).alias("bad"),
        )
        .join(_select_fx_rates(fx_rates), "payment_currency", "left")
        .select(
            "payment_currency",
            has_rate.alias("has_rate"),
            "raw_rows",
            (col("raw_rows") - col("unique")).alias("repeated_rows"),
            when(has_rate, 0).otherwise(col("unique")).alias("no_rate_rows"),
            when(has_rate, col("unique")).otherwise(0).alias("silver_rows"),
            when(has_rate, 0).otherwise(col("bad")).alias("lost_positives"),
        )
    )


def flag_counts(clean_transfers: DataFrame) -> DataFrame:
    """Count each flag's true, false and null values, and the flagged transfers that are labelled as laundering."""
    flag_stats = [
        struct(
            lit(flag).alias("flag"),
            count_if(flag).alias("n_true"),
            count_if(~col(flag)).alias("n_false"),
            count_if(isnull(flag)).alias("n_null"),
            count_if(col(flag) & is_labelled()).alias("n_true_laundering"),
        )
        for flag in FLAG_COLUMNS
    ]
    return clean_transfers.agg(array(*flag_stats).alias("tallies")).select(
        inline("tallies")
    )
