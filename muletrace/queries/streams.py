"""Queries that replay the input through a streaming job and return the job's final output table.

Daily loads are grouped into ``batches`` batches, or replayed one at a time if it is ``None``. The result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.queries import upstream
from muletrace.queries.upstream import DEFAULT_QUERY_BATCHES, DEFAULT_QUERY_TREES
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import Lake
from muletrace.streaming.alerts import (
    FanAlerts,
    RoundTrips,
    StructuringRuns,
    VelocityAlerts,
)
from muletrace.streaming.ingest import AccountTotals, FeedIngest, SilverTransactions
from muletrace.streaming.job import TransferStreamJob
from muletrace.streaming.monitors import HourlyFlags, QualityMonitor
from muletrace.streaming.replay import replay_deliveries, replay_loads
from muletrace.streaming.scoring import RiskScores


def _replay_stream_job(
    job: type[TransferStreamJob], lake: Lake, data_dir: str, batches: int | None
) -> DataFrame:
    inputs = InputTables(lake.spark, data_dir)
    return replay_loads(job(lake, inputs.fx_rates), inputs.transfers, batches)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the number of ingested, quarantined and skipped lines for each delivery."""
    inputs = InputTables(spark, data_dir)
    return replay_deliveries(
        FeedIngest(Lake.scratch(spark)),
        inputs.feed_deliveries,
        inputs.feed_lines,
        batches,
    )


def stream_silver_transactions(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the clean transfers, deduplicated across batches."""
    return _replay_stream_job(
        SilverTransactions, Lake.scratch(spark), data_dir, batches
    )


def stream_account_totals(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the Silver account table, maintained by upserts, with each account's latest activity."""
    return _replay_stream_job(AccountTotals, Lake.scratch(spark), data_dir, batches)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the results of the null, amount and timestamp quality checks for each daily load."""
    return _replay_stream_job(QualityMonitor, Lake.scratch(spark), data_dir, batches)


def stream_hourly_flags(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the volume and flag counts of on-time transfers per one-hour tumbling window."""
    return _replay_stream_job(HourlyFlags, Lake.scratch(spark), data_dir, batches)


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the one-hour sliding windows in which an account sent more than five transfers."""
    return _replay_stream_job(VelocityAlerts, Lake.scratch(spark), data_dir, batches)


def stream_structuring_runs(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the runs of payments just under the reporting threshold."""
    return _replay_stream_job(StructuringRuns, Lake.scratch(spark), data_dir, batches)


def stream_fan_alerts(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the accounts that reached ten distinct receivers or senders, with the load date of each alert."""
    return _replay_stream_job(FanAlerts, Lake.scratch(spark), data_dir, batches)


def stream_round_trips(
    spark: SparkSession, data_dir: str, batches: int | None = DEFAULT_QUERY_BATCHES
) -> DataFrame:
    """Return the account pairs where a payment was followed by one in the opposite direction within 24 hours."""
    return _replay_stream_job(RoundTrips, Lake.scratch(spark), data_dir, batches)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    batches: int | None = DEFAULT_QUERY_BATCHES,
    trees: int = DEFAULT_QUERY_TREES,
) -> DataFrame:
    """Return each account's score from the saved model, recomputed whenever the account has a new transfer."""
    return _replay_stream_job(
        RiskScores,
        upstream.build_lake_with_graph_and_model(spark, data_dir, trees),
        data_dir,
        batches,
    )
