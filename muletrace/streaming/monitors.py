"""Streaming monitors for the feed's data quality and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, count, count_if, isnull, window
from pyspark.sql.streaming import StreamingQuery

from muletrace.functions.arithmetic import total
from muletrace.functions.clock import from_instant
from muletrace.functions.transfers import GRACE_DAYS, load_delay_days, is_timely
from muletrace.operators.cleaning import enrich
from muletrace.operators.quality import SilverLimits, null_percent
from muletrace.schemas import TRANSFERS
from muletrace.sources.lake import Lake
from muletrace.sources.versioned import VersionedTable
from muletrace.streaming.job import TransferStreamJob

_FLAG_COUNTS = {
    "self_loops": "is_self_loop",
    "cross_bank": "is_cross_bank",
    "cross_currency": "is_cross_currency",
    "round_amount": "is_round_amount",
    "sub_threshold": "is_sub_threshold",
}


class QualityMonitor(TransferStreamJob):
    """Records each load's results for the Silver null, amount and timestamp checks. Failures are non-blocking."""

    name = "quality_monitor"

    def __init__(
        self,
        lake: Lake,
        fx_rates: DataFrame,
        interval: str | None = None,
        limits: SilverLimits = SilverLimits(),
    ):
        super().__init__(lake, fx_rates, interval)
        self.limits = limits

    @property
    def _verdicts(self) -> VersionedTable:
        schema = (
            "ingest_date date, n_rows bigint, no_rate_rows bigint, late_rows bigint, worst_null_pct double, "
            "bad_amounts bigint, bad_times bigint, passed boolean"
        )
        return self._table("verdicts", schema, "ingest_date")

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        enriched_df = enrich(source_df, self.fx_rates, "left")
        required_columns = [
            column
            for column in self.limits.required_columns
            if column in enriched_df.columns
        ]
        metrics_df = enriched_df.groupBy("ingest_date").agg(
            count("*").alias("n_rows"),
            count_if(isnull("to_usd")).alias("no_rate_rows"),
            count_if(load_delay_days() > GRACE_DAYS).alias("late_rows"),
            array_max(array(*map(null_percent, required_columns))).alias(
                "worst_null_pct"
            ),
            count_if(self.limits.is_bad_amount()).alias("bad_amounts"),
            count_if(self.limits.is_bad_time()).alias("bad_times"),
        )
        within_null_limit = col("worst_null_pct") <= self.limits.max_null_pct
        passed = within_null_limit & (col("bad_amounts") == 0) & (col("bad_times") == 0)
        return [
            self._on_change(
                metrics_df.withColumn("passed", passed), self._verdicts.commit
            )
        ]

    def result(self) -> DataFrame:
        return self._verdicts.read()


class HourlyFlags(TransferStreamJob):
    """Aggregates volume and flag counts in hourly tumbling windows, and quarantines rows that are not on time."""

    name = "hourly_flags"

    @property
    def _hours(self) -> VersionedTable:
        counts = ", ".join(f"{name} bigint" for name in _FLAG_COUNTS)
        return self._table(
            "hours",
            f"hour_start timestamp_ntz, n_tx bigint, total_usd double, {counts}",
            "hour_start",
        )

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        hourly_df = (
            self._clean_timely(source_df)
            .groupBy(window("event_time", "1 hour"))
            .agg(
                count("*").alias("n_tx"),
                total("amount_usd").alias("total_usd"),
                *(count_if(flag).alias(name) for name, flag in _FLAG_COUNTS.items()),
            )
            .withColumn("hour_start", from_instant(col("window.start")))
        )
        return [
            self._on_change(hourly_df, self._hours.commit),
            self._append(source_df.where(~is_timely()), "untimely"),
        ]

    def result(self) -> DataFrame:
        return self._hours.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined raw rows, which arrived too late, too early or without a timestamp."""
        return self.lake.spark.read.schema(TRANSFERS).parquet(self._path("untimely"))
