"""Bronze layer: the raw lines of delivered files, partitioned by delivery date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    when,
)

from muletrace.functions.arithmetic import checksum, zero_if_null, total
from muletrace.functions.text import is_full_match
from muletrace.operators.joins import lookup
from muletrace.operators.ordering import top_n_per_group
from muletrace.sources.lake import Lake
from muletrace.sources.listing import decode_uri, list_objects
from muletrace.sources.literal import create_literal_df
from muletrace.sources.scratch import materialize_measured
from muletrace.sources.versioned import VersionedTable

CONTENT_PATH = "bronze/raw_tx"

_CONTENT_SCHEMA = "bronze_key string, delivery_id bigint, ingestion_timestamp timestamp_ntz, line_no bigint, line string"
_RECEIPT_SCHEMA = (
    "bronze_key string, delivery_id bigint, ingest_date date, ingestion_timestamp timestamp_ntz, "
    "n_lines bigint, size_bytes bigint, status string, checksum decimal(30,0), file string, object_bytes bigint"
)
# An object in a date partition is either a part file in a landed file's folder, or a plain file.
_OBJECT_PATH_PATTERN = (
    r"(?s).*/raw_tx/(ingest_date=([^/]*)/(?:file=([^/]+)/[^/]+|.+)|.+)"
)
_INGESTION_ORDER = ("ingestion_timestamp", "delivery_id")


def bronze_key() -> Column:
    """Return a delivery's Bronze key. Deliveries with the same file name and date share a key."""
    return _key(col("delivered_at").cast("date"), col("file_name"))


def _safe_folder_name() -> Column:
    """Return the file name if it is short and needs no escaping on any file system, or else its SHA-256 hash.

    Unhashed names are always shorter than a hash, so the two cannot collide.
    """
    name = col("file_name")
    return when(is_full_match(name, "[A-Za-z0-9][A-Za-z0-9._-]{0,62}"), name).otherwise(
        sha2(name, 256)
    )


def previous_delivery_id() -> Column:
    """Return a window expression over receipts giving the ID of the previous delivery with the same key."""
    return lag("delivery_id").over(
        Window.partitionBy("bronze_key").orderBy(*_INGESTION_ORDER)
    )


def _ingest_date_filter(day: date | None) -> Column:
    return lit(True) if day is None else col("ingest_date") == day


def _content_folder(day: date | None) -> str:
    return CONTENT_PATH if day is None else f"{CONTENT_PATH}/ingest_date={day}"


def _size() -> Column:
    """Return an aggregate expression for the file size in bytes, counting one line feed per line."""
    return total(octet_length("line").cast("long") + 1)


def _add_location_columns(df: DataFrame, uri_col: str) -> DataFrame:
    """Parse ``uri_col`` into ``folder`` for part files of a landed file, or ``plain_key`` for other objects."""
    rel_path, day, file = (
        regexp_extract(decode_uri(col(uri_col)), _OBJECT_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    return df.withColumns(
        {
            "folder": when(file != "", _key(day, file)),
            "plain_key": when(file == "", concat(lit("raw_tx/"), rel_path)),
        }
    )


def _key(day: Column, file: Column) -> Column:
    return concat(lit("raw_tx/ingest_date="), day.cast("string"), lit("/"), file)


def _holders(receipts: DataFrame) -> DataFrame:
    return top_n_per_group(
        receipts, ["bronze_key"], [desc(column) for column in _INGESTION_ORDER], 1
    ).drop("place")


@dataclass(frozen=True)
class BronzeStore:
    """The landing zone of a lake.

    Each key's lines are stored in ``raw_tx/ingest_date=DATE/file=NAME/`` with their line numbers and ingestion
    timestamp. Long or unsafe file names are hashed in the path; the receipt keeps the full name. Large files are split
    into multiple part files so they can be written and read in parallel.
    """

    lake: Lake

    @property
    def receipt_table(self) -> VersionedTable:
        """The versioned table of ingestion receipts."""
        return VersionedTable(self.lake, "bronze/receipts", _RECEIPT_SCHEMA)

    def receipts(self) -> DataFrame:
        """Return one row per landed delivery, including superseded deliveries.

        Each row has the file size, a ``checksum`` of its lines and its size in storage (``object_bytes``).
        """
        return self.receipt_table.read()

    def manifest(self, day: date | None = None) -> DataFrame:
        """Return the latest receipt for each key, optionally filtered to ``day``. No file content is read."""
        return _holders(self.receipts().where(_ingest_date_filter(day))).drop(
            "checksum", "file", "object_bytes"
        )

    def inventory(
        self, day: date | None = None, read_content: bool = False
    ) -> DataFrame:
        """Reconcile storage with the manifest, returning one row per key in either, optionally filtered to ``day``.

        ``state`` is ``lost`` if the file is missing, ``unregistered`` if it has no receipt, ``changed`` if it differs
        from what was landed, and otherwise ``intact``. ``receipt_bytes`` is the recorded size and ``stored_bytes`` the
        current size. Plain files added to a date partition externally are reported with their file size.

        By default, only the storage listing is checked. A file counts as intact if the total size of its part files
        is unchanged since landing; otherwise its size is unknown. With ``read_content``, sizes and checksums are
        computed from the stored lines, and unreadable part files are treated as empty.
        """
        receipts = _holders(
            self.receipts().where(_ingest_date_filter(day))
        ).withColumnRenamed("size_bytes", "receipt_bytes")
        receipts = receipts.withColumn("folder", _key(col("ingest_date"), col("file")))
        objects = self._objects(day)
        joined = receipts.join(
            objects.where(isnotnull("folder")).drop("plain_key"), "folder", "full"
        )
        if read_content:
            joined = joined.join(
                self._measured_content(day), "folder", "left"
            ).withColumns(
                {
                    "bronze_key": coalesce("bronze_key", "own_key"),
                    "ingestion_timestamp": coalesce("own_stamp", "ingestion_timestamp"),
                }
            )
            size = zero_if_null("own_bytes")
            is_unchanged = (size == col("receipt_bytes")) & (
                zero_if_null("own_checksum") == col("checksum")
            )
        else:
            is_unchanged = col("listed_bytes") == col("object_bytes")
            size = when(is_unchanged, col("receipt_bytes"))

        plain_files = (
            objects.where(isnull("folder"))
            .select("plain_key", "listed_bytes")
            .toDF("bronze_key", "plain_bytes")
        )
        joined = joined.withColumn("bronze_key", coalesce("bronze_key", "folder")).join(
            plain_files, "bronze_key", "full"
        )
        has_parts = isnotnull("listed_bytes")
        state = (
            when(~has_parts & isnull("plain_bytes"), "lost")
            .when(isnull("delivery_id"), "unregistered")
            .when(has_parts & is_unchanged, "intact")
            .otherwise("changed")
        )
        stored_bytes = when(has_parts, size).otherwise(col("plain_bytes"))
        receipt_cols = (
            "bronze_key",
            "delivery_id",
            "ingest_date",
            "ingestion_timestamp",
            "checksum",
            "receipt_bytes",
        )
        return joined.select(
            *receipt_cols, stored_bytes.alias("stored_bytes"), state.alias("state")
        )

    def lines(self, manifest: DataFrame, day: date | None = None) -> DataFrame:
        """Return ``delivery_id``, ``line_no`` and ``line`` for the ``manifest`` rows, optionally for one ``day``."""
        content = self._content(day).withColumn(
            "ingest_date", col("ingestion_timestamp").cast("date")
        )
        # Joining on the date excludes orphaned content under another date from a run that never committed its receipts.
        join_keys = ["ingest_date", "delivery_id"]
        lines = lookup(
            content.where(isnotnull("line")),
            manifest.select(join_keys),
            join_keys,
            "left_semi",
        )
        return lines.select("delivery_id", "line_no", "line")

    def land(self, deliveries: DataFrame, lines: DataFrame) -> None:
        """Ingest the ``deliveries`` that have no receipt yet, with the same result as ingesting them sequentially.

        Receipts are committed after the content is written, so a run that fails in between can safely be retried.
        """
        date_aggs = {
            "first_day": F.min("ingest_date").cast("string"),
            "last_day": F.max("ingest_date").cast("string"),
        }
        pending, date_range = materialize_measured(
            self._pending(deliveries), "deliveries", **date_aggs
        )
        if not date_range["first_day"]:
            return
        self._write_content(pending.where("holds_key"), lines)
        metrics = {
            "n_lines": count("*"),
            "size_bytes": _size(),
            "checksum": checksum("line_no", "line"),
        }
        delivery_stats = lines.groupBy("delivery_id").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        is_single_day = date_range["first_day"] == date_range["last_day"]
        objects = self._objects(
            date.fromisoformat(date_range["first_day"]) if is_single_day else None
        )
        self.receipt_table.append(
            pending.join(delivery_stats, "delivery_id", "left")
            .join(
                objects,
                col("holds_key")
                & (_key(col("ingest_date"), col("file")) == col("folder")),
                "left",
            )
            .withColumns({name: zero_if_null(name) for name in metrics})
            .withColumns({"object_bytes": col("listed_bytes"), "status": lit("ok")})
        )

    def _content(self, day: date | None, **options: bool) -> DataFrame:
        if not self.lake.has(_content_folder(day)):
            return create_literal_df(
                self.lake.spark, [], f"{_CONTENT_SCHEMA}, uri string"
            )
        reader = self.lake.spark.read.schema(_CONTENT_SCHEMA).options(
            pathGlobFilter="part-*.parquet", **options
        )
        content = reader.parquet(
            self.lake.path(_content_folder(day)), recursiveFileLookup=True
        )
        return content.withColumn("uri", col("_metadata.file_path"))

    def _objects(self, day: date | None) -> DataFrame:
        """Return the storage size (``listed_bytes``) of each landed file's ``folder`` and each ``plain_key``."""
        if self.lake.has(_content_folder(day)):
            listing = list_objects(
                self.lake.spark, self.lake.path(_content_folder(day)), recursive=True
            )
        else:
            listing = create_literal_df(
                self.lake.spark, [], "uri string, length bigint"
            )
        return (
            _add_location_columns(listing, "uri")
            .groupBy("folder", "plain_key")
            .agg(F.sum("length").alias("listed_bytes"))
        )

    def _measured_content(self, day: date | None) -> DataFrame:
        """Compute the key, ingestion timestamp, size and checksum of each ``folder`` by reading its part files."""
        is_line = isnotnull("line")
        part_stats = (
            self._content(day, ignoreCorruptFiles=True, ignoreMissingFiles=True)
            .groupBy("uri", is_line)
            .agg(
                F.min("bronze_key").alias("key"),
                F.min("ingestion_timestamp").alias("stamp"),
                _size().alias("bytes"),
                when(is_line, checksum("line_no", "line")).alias("checksum"),
            )
        )
        agg_funcs = {"key": F.min, "stamp": F.min, "bytes": F.sum, "checksum": F.sum}
        by_folder = _add_location_columns(part_stats, "uri").groupBy("folder")
        return by_folder.agg(
            *(
                agg_func(name).alias(f"own_{name}")
                for name, agg_func in agg_funcs.items()
            )
        )

    def _pending(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries without a receipt; ``holds_key`` marks those that are the latest for their key."""
        landed = self.receipts().select("bronze_key", *_INGESTION_ORDER)
        pending = deliveries.join(landed, "delivery_id", "left_anti").select(
            bronze_key().alias("bronze_key"),
            "delivery_id",
            col("delivered_at").cast("date").alias("ingest_date"),
            col("delivered_at").alias("ingestion_timestamp"),
            _safe_folder_name().alias("file"),
        )
        next_delivery_id = lead("delivery_id").over(
            Window.partitionBy("bronze_key").orderBy(*_INGESTION_ORDER)
        )
        all_deliveries = pending.unionByName(landed, allowMissingColumns=True)
        return all_deliveries.withColumn("holds_key", next_delivery_id.isNull()).where(
            col("file").isNotNull()
        )

    def _write_content(self, latest_deliveries: DataFrame, lines: DataFrame) -> None:
        # Write a metadata-only row for every file, so that an empty file still overwrites the existing partition.
        metadata = latest_deliveries.select(
            "bronze_key", "delivery_id", "ingestion_timestamp", "ingest_date", "file"
        )
        content = lookup(
            lines.select("delivery_id", "line_no", "line"), metadata, "delivery_id"
        )
        (
            content.unionByName(metadata, allowMissingColumns=True)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "file")
            .parquet(self.lake.path(CONTENT_PATH), mode="overwrite")
        )
