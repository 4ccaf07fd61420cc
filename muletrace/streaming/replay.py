"""Backfill a streaming job by replaying archived data as new arrivals.

The archive is replayed one load at a time, or in a given number of larger batches. The job runs to completion on each
batch and restarts from its checkpoint for the next, as it would on a schedule.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit

from muletrace.operators.joins import lookup
from muletrace.session import choose_partition_count
from muletrace.sources import files
from muletrace.sources.scratch import new_scratch_path
from muletrace.sources.text_files import export_deliveries, watch_delivery_folder
from muletrace.streaming.job import StreamJob, build_stream_session, watch_transfers

_MIN_ROWS_PER_STATE_STORE = 50_000
_MAX_ROWS_PER_STATE_STORE = 50_000_000


def split_into_batches(
    archive_df: DataFrame, max_batches: int | None = None
) -> Iterator[DataFrame]:
    """Yield ``archive_df`` in ``ingest_date`` order, one load per batch or up to ``max_batches`` of whole loads."""
    if max_batches is not None and max_batches < 1:
        raise ValueError("There must be at least one batch.")
    # Safe to collect to the driver: there is at most one value per calendar day.
    dates = sorted(archive_df.agg(collect_set("ingest_date")).first()[0])
    num_batches = min(max_batches or len(dates), len(dates))
    if not num_batches:
        yield archive_df
    for i in range(num_batches):
        start_date = dates[i * len(dates) // num_batches]
        end_date = dates[(i + 1) * len(dates) // num_batches - 1]
        yield archive_df.where(col("ingest_date").between(start_date, end_date))


def replay_loads(
    job: StreamJob, transfers_df: DataFrame, max_batches: int | None = None
) -> DataFrame:
    """Replay ``transfers_df`` through a new ``job`` in ``ingest_date`` order and return the job's result."""
    spark = transfers_df.sparkSession
    row_count = transfers_df.count()
    num_partitions = choose_partition_count(
        spark, row_count, _MIN_ROWS_PER_STATE_STORE, _MAX_ROWS_PER_STATE_STORE
    )
    session = build_stream_session(spark, num_partitions)
    input_dir = new_scratch_path(spark, "inbox")
    for batch_df in split_into_batches(transfers_df, max_batches):
        batch_df.write.option(
            "maxRecordsPerFile", row_count // (2 * num_partitions)
        ).parquet(input_dir, "append", compression="zstd")
        job.run(watch_transfers(session, input_dir))
    return job.result()


def replay_deliveries(
    job: StreamJob,
    deliveries_df: DataFrame,
    lines_df: DataFrame,
    max_batches: int | None = None,
) -> DataFrame:
    """Replay archived deliveries through a new ``job`` as CSV files in date order and return the job's result.

    Lines with no match in ``deliveries_df`` are replayed first.
    """
    spark = lines_df.sparkSession
    session = build_stream_session(spark)
    input_dir = new_scratch_path(spark, "inbox")
    files.make_folder(spark, input_dir)
    ingest_date = coalesce(col("delivered_at").cast("date"), lit(date(1970, 1, 1)))
    for batch_df in split_into_batches(
        lookup(lines_df, deliveries_df, "delivery_id", "left").withColumn(
            "ingest_date", ingest_date
        ),
        max_batches,
    ):
        export_deliveries(batch_df, input_dir)
        job.run(watch_delivery_folder(session, input_dir))
    return job.result()
