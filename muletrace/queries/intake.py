"""Queries for the raw feed, delivered files and Bronze layer, plus pipeline runs that ingest delivered files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from muletrace.errors import QualityGateError
from muletrace.model.risk_model import BoostingParams
from muletrace.operators import quality
from muletrace.operators.headed_csv import TIME_FORMATS
from muletrace.operators.inference import infer_columns
from muletrace.plans import corrections, daily, end_to_end, ingest
from muletrace.plans.incremental import issued_transfers
from muletrace.plans.profile import profile_feed
from muletrace.queries.upstream import DEFAULT_QUERY_TREES
from muletrace.sources.bronze import BronzeStore
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import Lake
from muletrace.sources.text_files import export_deliveries, read_delivery_folder

# The default quality thresholds assume one large file per day. These are for a feed of many small files.
SMALL_FEED = end_to_end.RunSettings(
    bronze=quality.BronzeLimits(min_bytes=500),
    silver=quality.SilverLimits(min_rows=100),
    boosting=BoostingParams(DEFAULT_QUERY_TREES),
    run_date=date(2022, 9, 15),
)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed: volume, time range, class balance, currencies and payment formats."""
    inputs = InputTables(spark, data_dir)
    return profile_feed(Lake.scratch(spark), inputs.transfers, inputs.pattern_lines)


def feed_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived deliveries to CSV files and parse them into typed transfers."""
    lake = Lake.scratch(spark)
    delivery_dir = lake.path("deliveries")
    export_deliveries(InputTables(spark, data_dir).feed_lines, delivery_dir)
    return ingest.read_transfers(
        lake, read_delivery_folder(spark, delivery_dir), "delivery_id"
    )


def feed_import_by_header(
    spark: SparkSession, data_dir: str, time_formats: Sequence[str] = TIME_FORMATS
) -> DataFrame:
    """Parse deliveries into one typed feed, accepting any column order, quoted fields and any of ``time_formats``."""
    return ingest.import_by_header(
        Lake.scratch(spark), InputTables(spark, data_dir).feed_lines, time_formats
    )


def feed_schema_inference(
    spark: SparkSession, data_dir: str, share: float = 0.95
) -> DataFrame:
    """Infer each delivery's schema and count the values that do not match their column's inferred type."""
    return infer_columns(InputTables(spark, data_dir).feed_lines, "delivery_id", share)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines with their location and rejection reason so the sender can fix them."""
    return ingest.quarantine(
        Lake.scratch(spark), InputTables(spark, data_dir).feed_lines
    )


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries in Bronze and return the resulting manifest."""
    inputs = InputTables(spark, data_dir)
    bronze = BronzeStore(Lake.scratch(spark))
    bronze.land(inputs.feed_deliveries, inputs.feed_lines)
    return bronze.manifest()


def bronze_gate(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2022, 9, 11),
    limits: quality.BronzeLimits = quality.BronzeLimits(),
) -> DataFrame:
    """Check the size and freshness of each listed Bronze object as of ``now`` (UTC)."""
    return quality.bronze_gate(InputTables(spark, data_dir).bronze_objects, now, limits)


def bronze_ingest_run(
    spark: SparkSession, data_dir: str, limits: quality.BronzeLimits = SMALL_FEED.bronze
) -> DataFrame:
    """Land each delivery, run the quality gate on it and return the recorded outcomes."""
    inputs = InputTables(spark, data_dir)
    return ingest.ingest(
        Lake.scratch(spark), inputs.feed_deliveries, inputs.feed_lines, limits
    )


def daily_feed_load(
    spark: SparkSession, data_dir: str, limits: quality.BronzeLimits = SMALL_FEED.bronze
) -> DataFrame:
    """Run the daily load for each delivery date in order on the same lake and return the run log."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    for run_date in sorted(
        inputs.feed_deliveries.agg(
            collect_set(col("delivered_at").cast("date"))
        ).first()[0]
    ):
        # A failed run records its exit status in the run log and does not block later dates.
        with suppress(QualityGateError):
            daily.load_day(
                lake,
                run_date,
                inputs.feed_deliveries,
                inputs.feed_lines,
                inputs.fx_rates,
                limits,
            )
    return daily.daily_runs(lake).read()


def feed_correction_merge(
    spark: SparkSession, data_dir: str, limits: quality.BronzeLimits = SMALL_FEED.bronze
) -> DataFrame:
    """Apply deliveries in order to one lake and return each issued ID with the deliveries that added or withdrew it."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    tables = inputs.feed_deliveries, inputs.feed_lines, inputs.fx_rates
    for delivery in (
        inputs.feed_deliveries.orderBy("delivered_at", "delivery_id")
        .select("delivery_id")
        .collect()
    ):
        # A file that fails the quality gate still replaces the previous version and does not block later deliveries.
        with suppress(QualityGateError):
            corrections.apply_delivery(lake, delivery.delivery_id, *tables, limits)
    return issued_transfers(lake).drop("is_withdrawn")


def feed_to_silver_run(
    spark: SparkSession, data_dir: str, settings: end_to_end.RunSettings = SMALL_FEED
) -> DataFrame:
    """Run deliveries through Bronze and both quality gates and return the Silver transfers with the gate result."""
    inputs = InputTables(spark, data_dir)
    return end_to_end.run_to_silver(
        Lake.scratch(spark),
        inputs.feed_deliveries,
        inputs.feed_lines,
        inputs.fx_rates,
        settings,
    )


def feed_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    settings: end_to_end.RunSettings = SMALL_FEED,
    trees: int | None = None,
) -> DataFrame:
    """Run the pipeline from deliveries to Gold and return each table's status and control totals."""
    settings = replace(
        settings,
        boosting=replace(settings.boosting, trees=trees or settings.boosting.trees),
    )
    inputs = InputTables(spark, data_dir)
    return end_to_end.run_to_gold(
        Lake.scratch(spark),
        inputs.feed_deliveries,
        inputs.feed_lines,
        inputs.fx_rates,
        settings,
    )
