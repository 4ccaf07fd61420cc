"""Detection of temporal payment patterns: structuring, bursts, pass-through and round trips.

No detector enumerates pairs of transfers. Transfers with the same timestamp are aggregated first, and a sliding window
is computed as a running sum over entry and exit events. Time is split into buckets of the window's length, and
transfers still active at the end of a bucket are carried into the next. A window partition therefore holds only one
account's distinct timestamps in one bucket, even for a clearing account with a third of all transfers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    min_by,
    stack,
    struct,
    try_divide,
    when,
)

from muletrace.functions.arithmetic import total
from muletrace.functions.clock import (
    DAY,
    to_epoch_micros,
    floor_micros,
    from_epoch_micros,
    to_whole_minutes,
)
from muletrace.functions.reasons import is_structuring
from muletrace.functions.transfers import is_between_distinct_accounts
from muletrace.operators.joins import lookup
from muletrace.operators.ordering import with_running_aggregates
from muletrace.sources.scratch import materialize


def select_timed_payments(clean_transfers: DataFrame) -> DataFrame:
    """Select timestamped transfers between distinct accounts, adding the time in epoch microseconds as ``at``."""
    payments = clean_transfers.where(
        is_between_distinct_accounts() & col("ts").isNotNull()
    )
    return payments.withColumn("at", to_epoch_micros(col("ts")))


def _running_bucket_window(
    keys: Sequence[str], time_col: str, period: int
) -> WindowSpec:
    return Window.partitionBy(*keys, floor_micros(col(time_col), period)).orderBy(
        time_col
    )


def find_structuring_accounts(clean_transfers: DataFrame) -> DataFrame:
    """Return senders that trigger the structuring rule, with their transfer counts, USD totals and receiver counts."""
    is_sub_threshold = col("is_sub_threshold")
    metrics = {
        "n_out": count("*"),
        "n_priced": count("amount_usd"),
        "n_sub_threshold": count_if(is_sub_threshold),
        "sub_threshold_usd": total("amount_usd", is_sub_threshold),
    }
    return (
        clean_transfers.where(is_between_distinct_accounts())
        .groupBy(
            col("from_account").alias("account_id"),
            when(is_sub_threshold, col("to_account")).alias("receiver"),
        )
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .groupBy("account_id")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            try_divide(F.sum("n_sub_threshold"), F.sum("n_priced")).alias(
                "sub_thr_rate_out"
            ),
            count("receiver").alias("sub_threshold_receivers"),
        )
        .where(is_structuring())
    )


def peak_velocity(clean_transfers: DataFrame, period: int = DAY) -> DataFrame:
    """Find each sender's busiest ``period`` (in microseconds) ending at one of its transfers; the earliest on a tie."""
    at, n_tx = col("at"), col("n_tx")
    activity = (
        select_timed_payments(clean_transfers)
        .groupBy(col("from_account").alias("account_id"), at)
        .agg(
            count("*").alias("n_tx"),
            count_if("is_sub_threshold").alias("n_sub"),
            total("amount_usd").alias("usd"),
        )
    )
    activity = materialize(activity, "ticks")
    events = stack(
        lit(3), at, n_tx, floor_micros(at, period) + period, n_tx, at + period, -n_tx
    )
    deltas = activity.select("account_id", events.alias("moment", "change"))
    rolling_counts = deltas.withColumn(
        "level",
        F.sum("change").over(_running_bucket_window(["account_id"], "moment", period)),
    )
    # The rolling count only increases at a transfer, so its first peak always falls on a transfer timestamp.
    peaks = rolling_counts.groupBy("account_id").agg(
        min_by("moment", struct(-col("level"), "moment")).alias("end")
    )
    return (
        lookup(activity, peaks, "account_id")
        .where((at > col("end") - period) & (at <= col("end")))
        .groupBy("account_id", from_epoch_micros(col("end")).alias("peak_end"))
        .agg(
            F.sum(n_tx).alias("peak_tx"),
            F.sum("n_sub").alias("peak_sub_threshold"),
            F.sum("usd").alias("peak_usd"),
        )
    )


def with_latest_receipt(
    payments: DataFrame, receipts: DataFrame, keys: Sequence[str], max_hold: int
) -> DataFrame:
    """As-of join each payment to the latest earlier receipt with the same ``keys``, at most ``max_hold`` old.

    Both sides must have ``at``. Unmatched payments are dropped. The added ``receipt`` struct holds the receipt's
    ``at``, ``tx_id`` and ``amount_usd``; timestamp ties are broken by the largest id.
    """
    at, join_keys = col("at"), [*keys, "at"]
    # Funds can be forwarded from one microsecond after arrival. Replicate each receipt into the next time bucket too.
    available_times = explode(
        array(at + 1, floor_micros(at + 1, max_hold) + max_hold)
    ).alias("moment")
    receipt_events = receipts.select(
        *keys, available_times, struct(at, "tx_id", "amount_usd")
    ).toDF(*join_keys, "arrived")
    matches = (
        receipt_events.unionByName(payments.select(join_keys), allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(
            F.max("arrived").alias("arrived"), bool_or(isnull("arrived")).alias("pays")
        )
        .withColumn(
            "receipt",
            F.max("arrived").over(_running_bucket_window(keys, "at", max_hold)),
        )
        .where(col("pays") & (at - col("receipt.at") <= max_hold))
    )
    return lookup(payments, matches.select(*join_keys, "receipt"), join_keys)


def find_rapid_pass_through(
    silver: DataFrame, max_hold: int = DAY, min_share: float = 0.9
) -> DataFrame:
    """Find payments forwarding ``min_share`` to 100% of the sender's latest receipt within ``max_hold`` microseconds."""
    transfers = select_timed_payments(silver).where(col("amount_usd") > 0)
    payments, receipts = (
        transfers.withColumnRenamed(column, "account_id")
        for column in ("from_account", "to_account")
    )
    return (
        with_latest_receipt(payments, receipts, ["account_id"], max_hold)
        .where(
            col("amount_usd").between(
                col("receipt.amount_usd") * min_share, col("receipt.amount_usd")
            )
        )
        .select(
            col("tx_id").alias("out_tx_id"),
            col("receipt.tx_id").alias("in_tx_id"),
            "account_id",
            col("receipt.amount_usd").alias("in_usd"),
            col("amount_usd").alias("out_usd"),
            to_whole_minutes(col("at") - col("receipt.at")).alias("held_minutes"),
        )
    )


def count_daily_round_trips(transfer_counts: DataFrame) -> DataFrame:
    """Count outbound and return transfer pairs within 24 hours, per ``origin``, ``counterparty`` and ``return_day``.

    ``transfer_counts`` has ``n_tx`` per ``from_account``, ``to_account`` and ``at``. Days and times are in microseconds.
    """
    at = col("at")
    pair_keys = ["origin", "counterparty"]
    event = col("event")
    # A transfer matches returns from just after it until a day later, and is itself a return for the reverse pair.
    events = stack(
        lit(3),
        *(lit("opened"), "from_account", "to_account", at + 1),
        *(lit("expired"), "from_account", "to_account", at + DAY + 1),
        *(lit("returned"), "to_account", "from_account", at),
    )
    event_counts = (
        transfer_counts.select(events.alias("event", *pair_keys, "moment"), "n_tx")
        .groupBy(*pair_keys, "moment")
        .agg(
            *(
                total("n_tx", event == name).alias(name)
                for name in ("opened", "expired", "returned")
            )
        )
    )
    event_time = col("moment")
    running = with_running_aggregates(
        event_counts,
        pair_keys,
        floor_micros(event_time, DAY),
        [event_time],
        sums={"open": col("opened") - col("expired")},
        maxima={"last_sent": when(col("opened") > 0, event_time - 1)},
    )
    return (
        running.where((col("returned") > 0) & (col("open") > 0))
        .groupBy(*pair_keys, floor_micros(event_time, DAY).alias("return_day"))
        .agg(
            F.sum(col("returned") * col("open")).alias("round_trips"),
            from_epoch_micros(F.min(event_time)).alias("first_return_ts"),
            to_whole_minutes(F.min(event_time - col("last_sent"))).alias(
                "shortest_minutes"
            ),
        )
    )


def sessionize_daily_activity(daily_activity: DataFrame) -> DataFrame:
    """Merge each account's daily summaries (``first_ts``, ``last_ts``, ``n_tx``, ``total_usd``) into sessions.

    A session ends after more than 24 hours of inactivity. Such a gap cannot occur within one day, so daily summaries
    are sufficient, and each window partition holds at most one row per calendar day.
    """
    account_window = Window.partitionBy("account_id").orderBy("first_ts")
    gap = to_epoch_micros(col("first_ts")) - to_epoch_micros(
        lag("last_ts").over(account_window)
    )
    return (
        daily_activity.withColumn("after_gap", gap > DAY)
        .withColumn("run", count_if("after_gap").over(account_window))
        .groupBy("account_id", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_tx").alias("n_tx"),
            F.sum("total_usd").alias("total_usd"),
        )
        .drop("run")
    )
