"""Feature drift between a model's training accounts and the accounts it currently scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log,
    log2,
    rint,
    signum,
    try_divide,
)

from muletrace.functions.arithmetic import total

# Added to every bin count so that PSI stays finite when a bin is empty in one period.
_SMOOTHING = 0.5


def compute_feature_drift(
    earlier: DataFrame, later: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's mean per period and population stability index (``psi``). PSI over 0.25 is a large shift.

    Values are binned by sign and nearest power of two. This avoids a quantile pass and keeps bins stable across runs.
    It also bounds the number of bins, and therefore the window partition size, by the range of a double.
    """
    periods = {"earlier": earlier, "later": later}
    earlier, later = (
        accounts.select(
            lit(period).alias("period"),
            *(col(name).cast("double") for name in features),
        )
        for period, accounts in periods.items()
    )
    value, aggregates = col("value"), []
    for period in periods:
        in_period = col("period") == period
        aggregates += [
            count_if(in_period).alias(f"n_{period}"),
            total(value, in_period).alias(f"sum_{period}"),
        ]
    bins = (
        earlier.union(later)
        .unpivot("period", list(features), "feature", "value")
        .groupBy("feature", signum(value), rint(log2(F.abs(value))))
        .agg(*aggregates)
    )
    for period in periods:
        smoothed = col(f"n_{period}") + _SMOOTHING
        bins = bins.withColumn(
            f"share_{period}",
            smoothed / F.sum(smoothed).over(Window.partitionBy("feature")),
        )
    earlier_share = col("share_earlier")
    later_share = col("share_later")
    return bins.groupBy("feature").agg(
        *(
            try_divide(F.sum(f"sum_{period}"), F.sum(f"n_{period}")).alias(
                f"{period}_mean"
            )
            for period in periods
        ),
        F.sum((later_share - earlier_share) * log(later_share / earlier_share)).alias(
            "psi"
        ),
    )
