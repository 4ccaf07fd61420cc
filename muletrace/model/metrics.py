"""Exact ranking metrics for any account score. ``accounts`` must have ``account_id``, ``label`` and score columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from muletrace.functions.arithmetic import total
from muletrace.operators.ordering import (
    ROW_POSITION,
    PARTITION_ID,
    top_n_per_group,
    sort_into_partitions,
    with_running_aggregates,
)
from muletrace.sources.literal import create_literal_df

# Plausible review capacities for investigators, in accounts.
ALERT_BUDGETS = (100, 500, 1000)


def _count_positives() -> Column:
    return count_if(col("label") == 1)


def _unpivot_signals(accounts: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Unpivot the score columns to one row per account and ``signal``, dropping null scores."""
    scores = accounts.select(
        "account_id", "label", *(col(signal).cast("double") for signal in signals)
    )
    return scores.unpivot(
        ["account_id", "label"], list(signals), "signal", "score"
    ).where(col("score").isNotNull())


def _pad_missing_signals(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    placeholder_rows = create_literal_df(df.sparkSession, zip(signals), "signal string")
    return df.unionByName(placeholder_rows, allowMissingColumns=True)


def average_precision(
    accounts: DataFrame, signals: Sequence[str] = ("risk_score",)
) -> DataFrame:
    """Return ``accounts``, ``positives``, ``auprc``, ``baseline`` and ``lift`` for each score column in ``signals``.

    ``auprc`` averages the precision at each distinct score, weighted by the number of positives with that score. Tied
    accounts share one threshold. MLlib's ``areaUnderPR`` bins the scores and interpolates, so its result differs.
    """
    return average_precision_by_signal(_unpivot_signals(accounts, signals), signals)


def average_precision_by_signal(scores: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Compute :func:`average_precision` for each of ``signals`` from rows of ``signal``, ``score`` and ``label``."""
    score_counts = scores.groupBy("signal", "score").agg(
        count("*").alias("n"), _count_positives().alias("hits")
    )
    ranked = with_running_aggregates(
        sort_into_partitions(score_counts, ["signal", desc("score")]),
        ["signal"],
        col(PARTITION_ID),
        [ROW_POSITION],
        sums={"n_so_far": col("n"), "hits_so_far": col("hits")},
    )
    auprc = try_divide(
        F.sum(col("hits_so_far") / col("n_so_far") * col("hits")), F.sum("hits")
    )
    baseline = try_divide(F.sum("hits"), F.sum("n"))
    return (
        _pad_missing_signals(ranked, signals)
        .groupBy("signal")
        .agg(
            total("n").alias("accounts"),
            total("hits").alias("positives"),
            auprc.alias("auprc"),
            baseline.alias("baseline"),
            try_divide(auprc, baseline).alias("lift"),
        )
    )


def precision_at_k(
    accounts: DataFrame,
    signals: Sequence[str] = ("risk_score",),
    budgets: Sequence[int] = ALERT_BUDGETS,
) -> DataFrame:
    """Compute precision and recall at ``k`` per score column and budget. Ties go to the smaller ``account_id``."""
    top_accounts = top_n_per_group(
        _unpivot_signals(accounts, signals),
        ["signal"],
        [desc("score"), "account_id"],
        max(budgets),
    )
    in_top_k = col("place") <= col("k")
    return (
        _pad_missing_signals(top_accounts, signals)
        .withColumn("k", explode(lit(list(budgets))))
        .groupBy("signal", "k")
        .agg(
            count_if(in_top_k).alias("reviewed"),
            count_if(in_top_k & (col("label") == 1)).alias("hits"),
        )
        .withColumn("precision_at_k", try_divide("hits", "reviewed"))
        .withColumn(
            "recall_at_k", try_divide("hits", accounts.agg(_count_positives()).scalar())
        )
    )


def queue_size_curve(accounts: DataFrame, step: int = 100) -> DataFrame:
    """Compute ``risk_score`` precision and recall at queue sizes in multiples of ``step``, and for all accounts."""
    sorted_df = sort_into_partitions(
        accounts, [desc("risk_score"), "account_id"], keep=["risk_score", "label"]
    )
    num_accounts, positives = sorted_df.agg(count("*"), _count_positives()).first()
    ranked = with_running_aggregates(
        sorted_df,
        [],
        col(PARTITION_ID),
        [ROW_POSITION],
        sums={"k": lit(1), "hits": col("label")},
    )
    return ranked.where((col("k") % step == 0) | (col("k") == num_accounts)).select(
        "k",
        col("risk_score").alias("cut_score"),
        "hits",
        lit(positives).cast("long").alias("positives"),
        (col("hits") / col("k")).alias("precision_at_k"),
        try_divide("hits", lit(positives)).alias("recall_at_k"),
    )


def queue_precision(accounts: DataFrame, queue: DataFrame) -> DataFrame:
    """Compute the precision of the alert ``queue`` on the training set, the test set and all accounts.

    The figure for all accounts is optimistic, because the model was trained on 80% of them.
    """
    with_alerts = accounts.join(
        queue.select("account_id", lit(True).alias("alerted")), "account_id", "left"
    )
    is_alerted = col("alerted")
    is_positive = col("label") == 1

    def build_metrics(population: str) -> Column:
        is_member = lit(True) if population == "all" else col("split") == population
        alerts = count_if(is_member & is_alerted)
        true_alerts = count_if(is_member & is_alerted & is_positive)
        return struct(
            lit(population).alias("population"),
            count_if(is_member).alias("accounts"),
            count_if(is_member & is_positive).alias("positives"),
            alerts.alias("alerts"),
            true_alerts.alias("true_alerts"),
            try_divide(true_alerts, alerts).alias("queue_precision"),
        )

    return with_alerts.agg(
        array(*map(build_metrics, ("train", "test", "all"))).alias("outcomes")
    ).select(inline("outcomes"))
