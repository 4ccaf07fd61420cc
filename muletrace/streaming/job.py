"""Shared components for streaming jobs: session setup, source, deduplication and sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from muletrace.functions.clock import to_instant
from muletrace.functions.transfers import GRACE_DAYS, is_timely
from muletrace.operators.cleaning import enrich
from muletrace.schemas import FEED_COLUMNS, TRANSFERS
from muletrace.session import clone_session
from muletrace.sources.lake import Lake
from muletrace.sources.versioned import VersionedTable

_STREAM_SETTINGS = {
    # Per-transfer or per-account state outgrows the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Jobs rewrite a key's row on every update, so use a codec with a high compression ratio.
    "spark.sql.parquet.compression.codec": "zstd",
    # Results are emitted on update, so there is no need to run an empty micro-batch when the watermark advances.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Spark rejects chained aggregations in update mode because they can double count. Disabling the check is safe
    # because deduplicate_stream never updates an emitted row.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def build_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Build the session used to read a job's source. ``state_partitions`` cannot change after the job's first run.

    It defaults to ``spark.sql.shuffle.partitions`` rather than the core count, which may be very low on the first run.
    """
    num_partitions = state_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return clone_session(
        spark, {**_STREAM_SETTINGS, "spark.sql.shuffle.partitions": num_partitions}
    )


def watch_transfers(
    session: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read raw transfers as a stream from the Parquet files that arrive in ``folder``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return session.readStream.schema(TRANSFERS).options(**options).parquet(folder)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys``, emitting each key in its first micro-batch with ``aggregates`` over its rows there.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation merges them before
    the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, so a key is new if it has only one.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(is_new.alias("_is_new"), *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for jobs whose streaming queries incrementally update a lake table.

    Checkpoints are stored in the lake and every sink is idempotent, so a job can be stopped and restarted at any time
    without losing or duplicating rows. With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped;
    without one, it processes the available data and terminates.
    """

    name: str

    def __init__(self, lake: Lake, interval: str | None = None):
        self.lake = lake
        self.interval = interval

    @abstractmethod
    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        """Start the job's streaming queries on ``source_df``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def run(self, source_df: DataFrame) -> None:
        """Start the job and block until it terminates. If one query fails, stop the others."""
        queries = self.start(source_df)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _path(self, output_name: str) -> str:
        return self.lake.path(f"streams/{self.name}/{output_name}")

    def _table(
        self, output_name: str, schema: str, *key_columns: str, **options: object
    ) -> VersionedTable:
        return VersionedTable(
            self.lake,
            f"streams/{self.name}/{output_name}",
            schema,
            key_columns,
            **options,
        )

    def _writer(self, df: DataFrame, output_name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", self._path(f"progress/{output_name}")
        ).trigger(**trigger)

    def _append(self, df: DataFrame, output_name: str) -> StreamingQuery:
        """Append a stream to the Parquet table ``output_name``."""
        return (
            self._writer(df, output_name)
            .format("parquet")
            .start(self._path(output_name))
        )

    def _on_change(
        self,
        df: DataFrame,
        batch_handler: Callable[[int, DataFrame], object],
        cached: bool = False,
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch's ID and its new or updated rows.

        Set ``cached`` if the handler reads the rows more than once, which also happens in a sorted write.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                batch_handler(batch_id, batch_df.persist() if cached else batch_df)
            finally:
                batch_df.unpersist()

        return (
            self._writer(df, "main")
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


class TransferStreamJob(StreamJob):
    """Base class for jobs that consume the raw transfer stream."""

    def __init__(self, lake: Lake, fx_rates: DataFrame, interval: str | None = None):
        super().__init__(lake, interval)
        self.fx_rates = fx_rates

    def _clean(self, transfers_df: DataFrame) -> DataFrame:
        """Deduplicate and enrich transfers, allowing arbitrarily late rows and duplicates. State is unbounded."""
        return enrich(deduplicate_stream(transfers_df, FEED_COLUMNS), self.fx_rates)

    def _clean_timely(
        self, transfers_df: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Deduplicate and enrich on-time transfers that match ``condition``, adding a watermarked ``event_time``.

        State holds only the last few days of matching transfers. Loads must arrive in date order. Rows that are not on
        time are filtered out first, so a future timestamp cannot advance the watermark. An on-time row lags any other
        by less than one day plus the grace period, so the watermark never drops it.
        """
        on_time_df = transfers_df.where(is_timely())
        if condition is not None:
            on_time_df = enrich(on_time_df, self.fx_rates).where(condition)
        events_df = on_time_df.withColumn("event_time", to_instant(col("ts")))
        watermarked_df = events_df.withWatermark("event_time", f"{GRACE_DAYS + 1} days")
        return enrich(
            deduplicate_stream(watermarked_df, ["event_time", *FEED_COLUMNS]),
            self.fx_rates,
        )
