"""Parquet folders for batch key lookups whose cost scales with the batch size, not the folder size.

Rows are range-partitioned and sorted by key hash, so rows with the same key are co-located, while a hot key is spread
over as many tasks and files as it needs. Reads then skip data at two levels:

* A small index of each file's min/max hash is used to prune files.
* Row groups are small, and each has a dictionary or Bloom filter on the key, which Parquet uses to prune row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from muletrace.functions.arithmetic import total
from muletrace.sources import files
from muletrace.sources.literal import create_literal_df

ROWS_PER_FILE_SETTING = "spark.muletrace.keyed.rowsPerFile"
ROWS_PER_GROUP_SETTING = "spark.muletrace.keyed.rowsPerGroup"

# Maximum number of keys pushed down to Parquet as a filter. Larger batches still prune files, then filter with a join.
MAX_PROBE_KEYS = 5000
# Each row group is probed with every key in a batch, so its Bloom filter needs a very low false positive rate.
_FALSE_POSITIVE_RATE = 1e-7
# At this many lookup keys per file, almost no files can be pruned, so the range index is bypassed.
_KEYS_PER_FILE_THRESHOLD = 16

_KEY_RANGE_SCHEMA = "name string, low bigint, high bigint, n_rows bigint"


class FolderStats(NamedTuple):
    """File count, row count and row group size of a folder."""

    files: int
    rows: int
    rows_per_group: int


class ReadCost(NamedTuple):
    """Files and rows scanned by a read, with the stored totals. Excludes rare Bloom filter false positives."""

    files_opened: int
    files_stored: int
    rows_read: int
    rows_stored: int

    @property
    def share_read(self) -> float:
        """The fraction of stored rows that is read, or 0 if there are none."""
        return self.rows_read / max(self.rows_stored, 1)


def write_by_key(
    df: DataFrame, folder: str, key: str, secondary_sort_cols: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new ``folder``, clustered and indexed by ``key`` for :class:`KeyedScan`.

    Rows with the same key are range-partitioned and sorted by ``secondary_sort_cols``.
    """
    spark = df.sparkSession
    sort_cols = [xxhash64(key), key, *secondary_sort_cols]
    rows_per_group = int(spark.conf.get(ROWS_PER_GROUP_SETTING, "10000"))
    options = {
        "maxRecordsPerFile": spark.conf.get(ROWS_PER_FILE_SETTING, "2000000"),
        "parquet.block.row.count.limit": rows_per_group,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": rows_per_group,
        f"parquet.bloom.filter.fpp#{key}": _FALSE_POSITIVE_RATE,
    }
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.write.options(**options).parquet(folder)

    written_df = spark.read.schema(df.schema).parquet(folder)
    observation = Observation()
    ranges = written_df.groupBy(col("_metadata.file_name").alias("name")).agg(
        F.min(sort_cols[0]).alias("low"),
        F.max(sort_cols[0]).alias("high"),
        count("*").alias("n_rows"),
    )
    observed_ranges = ranges.observe(
        observation, count("*").alias("files"), total("n_rows").alias("rows")
    )
    observed_ranges.write.parquet(f"{folder}/_index/ranges")
    files.write_json(
        spark,
        f"{folder}/_index/extent.json",
        {**observation.get, "rows_per_group": rows_per_group},
    )


class KeyedScan:
    """A lookup of the single-column DataFrame ``keys`` in ``folders`` written by :func:`write_by_key`."""

    def __init__(
        self, spark: SparkSession, folders: Sequence[str], schema: str, keys: DataFrame
    ):
        self._spark, self._schema, [self._key] = spark, schema, keys.columns
        self._extents = {
            path: FolderStats(**files.read_json(spark, f"{path}/_index/extent.json"))
            for path in folders
        }
        lookup_keys = keys.dropna().distinct()
        self._probes = [
            key for (key,) in lookup_keys.limit(MAX_PROBE_KEYS + 1).collect()
        ]

        max_unpruned_files = len(self._probes) // _KEYS_PER_FILE_THRESHOLD
        unpruned = {
            path: stats.files
            for path, stats in self._extents.items()
            if stats.files <= max_unpruned_files
        }
        candidate_files = self._files_holding(
            lookup_keys, [path for path in folders if path not in unpruned]
        )
        self._paths = [*unpruned, *candidate_files]
        self._files_opened = sum(unpruned.values()) + len(candidate_files)

    def rows(self) -> DataFrame:
        """Return the rows matching the keys. Above ``MAX_PROBE_KEYS`` keys, return all rows of the candidate files."""
        if not self._paths:
            return create_literal_df(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(*self._paths)
        return (
            df
            if len(self._probes) > MAX_PROBE_KEYS
            else df.where(col(self._key).isin(self._probes))
        )

    def cost(self) -> ReadCost:
        """Return the read cost of :meth:`rows`. A row group is read in full if any of its rows matches."""
        stats, rows_read = self._extents.values(), 0
        if self._paths:
            positions = self.rows().select(
                col("_metadata.file_name").alias("name"), "_metadata.row_index"
            )
            start = col("row_index") - col("row_index") % col("rows_per_group")
            size = least("rows_per_group", col("n_rows") - start).alias("size")
            groups = (
                positions.join(self._ranges(list(self._extents)), "name")
                .select("name", start, size)
                .distinct()
            )
            rows_read = groups.agg(total("size")).first()[0]
        return ReadCost(
            self._files_opened,
            sum(s.files for s in stats),
            rows_read,
            sum(s.rows for s in stats),
        )

    def _shift(self, folder: str) -> int:
        """Return the number of low hash bits to drop to get roughly one bucket per file."""
        return 63 - self._extents[folder].files.bit_length()

    def _ranges(self, folders: Sequence[str]) -> DataFrame:
        def read_range_index(folder: str) -> DataFrame:
            metadata = {
                "folder": folder,
                "shift": self._shift(folder),
                **self._extents[folder]._asdict(),
            }
            index_df = self._spark.read.schema(_KEY_RANGE_SCHEMA).parquet(
                f"{folder}/_index/ranges"
            )
            return index_df.withColumns(
                {name: lit(value) for name, value in metadata.items()}
            )

        return reduce(DataFrame.union, map(read_range_index, folders))

    def _files_holding(
        self, lookup_keys: DataFrame, folders: Sequence[str]
    ) -> list[str]:
        """Return the files whose hash range covers a lookup key. Bucketing turns the range join into an equi-join."""
        if not folders:
            return []

        def to_bucket(hash_col: str) -> Column:
            return call_function("shiftright", col(hash_col), col("shift"))

        shifts = explode(lit(sorted(set(map(self._shift, folders)))))
        probes = lookup_keys.select(
            xxhash64(self._key).alias("digest"), shifts.alias("shift")
        )
        buckets = self._ranges(folders).withColumn(
            "cell", explode(sequence(to_bucket("low"), to_bucket("high")))
        )
        candidates = buckets.join(
            probes.withColumn("cell", to_bucket("digest")), ["shift", "cell"]
        )
        matches = candidates.where(col("digest").between(col("low"), col("high")))
        return [
            f"{folder}/{name}"
            for folder, name in matches.select("folder", "name").distinct().collect()
        ]
