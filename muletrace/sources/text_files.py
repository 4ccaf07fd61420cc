"""Text file I/O: reading numbered lines and CSV delivery folders, and exporting archived deliveries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    substring_index,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from muletrace.functions.clock import timestamp_ntz_literal
from muletrace.functions.text import BYTE_ORDER_MARK, remove_prefix
from muletrace.sources import files
from muletrace.sources.listing import decode_uri, file_name, list_objects
from muletrace.sources.literal import create_literal_df
from muletrace.sources.scratch import materialize, materialize_measured

# Spark's text source strips a byte-order mark (BOM) at the start of a file. Exported lines that start with a BOM or
# with this sentinel are therefore escaped with the sentinel, a code point that Unicode reserves for internal use.
_SENTINEL_CHAR = "\ufdd0"


def read_lines(
    spark: SparkSession, path: str, per_file: bool = False, only: Column | None = None
) -> DataFrame:
    """Read a text file, such as the pattern file, as ``file_path``, ``line_no`` (1-based) and ``line``.

    For a folder, numbering continues across files in name order, or restarts in each file if ``per_file`` is set. Large
    files are read in parallel splits. Each split numbers its own lines, then offsets them by the line counts of the
    preceding splits. Files whose ``_metadata`` does not match the predicate ``only`` are not opened.
    """
    split_cols = ["file_path", "split_start"]
    raw_lines = (
        spark.read.text(path)
        .where(lit(True) if only is None else only)
        .select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    lines = materialize(raw_lines, "lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(split_cols[:1] if per_file else []).orderBy(split_cols)
    )
    offsets = (
        lines.groupBy(split_cols)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_cols, (cumulative_lines - col("last_position")).alias("shift"))
    )
    lines_with_offsets = lines.join(materialize(offsets, "shifts"), split_cols)
    return lines_with_offsets.select(
        "file_path", (col("position") + col("shift")).alias("line_no"), "line"
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_path`` and ``line``. Omitting line numbers keeps this a plain lazy scan."""
    return spark.read.text(path).select(
        "_metadata.file_path", col("value").alias("line")
    )


def _list_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``length`` and ``modified`` (epoch milliseconds) for each file in a drop folder."""
    listing = materialize(
        list_objects(spark, path).withColumn("modified", unix_millis("modified")),
        "listing",
    )
    # Empty files have no modification time in the listing. They are accidental and rare enough to look up one by one.
    empty_files = (
        listing.where(isnull("modified"))
        .select("uri", decode_uri(col("uri")))
        .collect()
    )
    empty_listing = create_literal_df(
        spark,
        [
            (uri, 0, files.get_modified_millis(spark, file_path))
            for uri, file_path in empty_files
        ],
        listing.schema,
    )
    return (
        listing.dropna()
        .union(empty_listing)
        .select(file_name("uri").alias("file_name"), "length", "modified")
    )


def read_drop_folder(
    spark: SparkSession, path: str, ingested: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or a drop folder of CSV files, and return the deliveries and their lines.

    ``delivered_at`` is set to the current time. ``delivery_id`` is a hash of the file's name, modification time and
    size, so a replaced file is a new delivery. Files whose ``delivery_id`` is in ``ingested`` are excluded, and are not
    opened at all if they are older than every new file.
    """
    delivery_id = shiftrightunsigned(xxhash64("file_name", "modified", "length"), 1)
    listing = _list_drop_folder(spark, path).withColumn("delivery_id", delivery_id)
    if ingested is not None:
        listing = listing.join(ingested, "delivery_id", "left_anti")
    listing, metrics = materialize_measured(
        listing, "deliveries", earliest=F.min("modified")
    )
    deliveries = listing.select(
        "delivery_id",
        "file_name",
        timestamp_ntz_literal(datetime.now(timezone.utc)).alias("delivered_at"),
    )
    is_recent = col("_metadata.file_modification_time") >= timestamp_millis(
        lit(metrics["earliest"]).cast("long")
    )
    lines = read_lines(spark, files.escape_glob(path), per_file=True, only=is_recent)
    lines = lines.withColumn("file_name", file_name("file_path"))
    return deliveries, lines.join(deliveries, "file_name").select(
        "delivery_id", "line_no", "line"
    )


def export_deliveries(lines: DataFrame, folder: str) -> None:
    """Append archived deliveries to a delivery folder. Each one's part files, in name order, reproduce its source file.

    A global sort spreads a large delivery over many tasks, whereas a single file would be written by one task. The only
    change to the content is that a leading BOM or sentinel is escaped, which the delivery folder readers undo.
    """
    line = col("line")
    escaped = when(
        line.startswith(BYTE_ORDER_MARK) | line.startswith(_SENTINEL_CHAR),
        concat(lit(_SENTINEL_CHAR), line),
    )
    sorted_lines = lines.orderBy("delivery_id", "line_no").select(
        "delivery_id", escaped.otherwise(line).alias("line")
    )
    sorted_lines.write.mode("append").partitionBy("delivery_id").text(folder)


def _read_delivery_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    # Parse the ID from the path, because partition discovery cannot provide it while the folder is empty.
    path_suffix = substring_index("_metadata.file_path", "/delivery_id=", -1)
    delivery_id = substring_index(path_suffix, "/", 1).try_cast("long")
    line = remove_prefix(col("value"), _SENTINEL_CHAR)
    return (
        reader.text(folder, recursiveFileLookup=True)
        .select(delivery_id, line)
        .toDF("delivery_id", "line")
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``delivery_id`` and ``line`` from CSV files stored, whole or in parts, in ``delivery_id=N/`` partitions."""
    return _read_delivery_lines(spark.read, folder)


def watch_delivery_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a delivery folder, picking up files as they arrive. See :func:`read_delivery_folder`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _read_delivery_lines(spark.readStream.options(**options), folder)
