"""Corpus tables, and helpers for working with documents without shuffling their text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, crc32, lit, pmod, size

from muletrace.functions.arithmetic import total
from muletrace.sources.scratch import materialize, materialize_measured

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Maximum row count for broadcasting a narrow table of IDs and a few numeric columns.
BROADCAST_ROWS = 2_000_000

_SMALL_INPUT_BYTES = 16 << 20
_INPUT_BYTES_PER_FILE = 4 << 20


@dataclass(frozen=True)
class Corpus:
    """A folder that holds each table as ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """The ``quality`` and ``toxic`` labels (0, 1 or null) for a subset of documents, keyed by ``doc_id``."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. CRC32 is easy to reproduce in other tools."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df``. Spark reports a huge value for a source of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since a single row group would leave all but one idle."""
    if _estimate_input_bytes(df) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def coalesce_by_size(df: DataFrame, max_partition_bytes: int) -> DataFrame:
    """Coalesce, without a shuffle, to a multiple of the core count, reading up to about ``max_partition_bytes`` each."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        min(
            num_cores
            * (_estimate_input_bytes(df) // (num_cores * max_partition_bytes) + 1),
            2**31 - 1,
        )
    )


def _coalesce_for_write(df: DataFrame) -> DataFrame:
    """Cap partitions at one per core or one per few MB of input, whichever is more, regardless of shuffle partitions."""
    num_files = max(
        df.sparkSession.sparkContext.defaultParallelism,
        _estimate_input_bytes(df) // _INPUT_BYTES_PER_FILE,
    )
    return df.coalesce(min(num_files, 2**31 - 1))


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage, coalescing first to avoid many small files."""
    return materialize(_coalesce_for_write(df), label)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize_table`, but also compute the aggregate ``metrics`` in the same pass."""
    return materialize_measured(_coalesce_for_write(df), label, **metrics)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, label, rows=count("*"))
    return materialized_df, metrics["rows"]


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by the hash column ``lot``. Rows are prefiltered to keep the sort small."""
    modulus = max(1, df.count() // (2 * max_rows + 100))
    return df.where(pmod("lot", lit(modulus)) == 0).orderBy("lot").limit(max_rows)


def materialize_id_table(id_df: DataFrame) -> DataFrame:
    """Materialize a narrow ID table, with a broadcast hint if it is small so that joins avoid shuffling text.

    Each array element counts as an additional row toward the broadcast threshold.
    """
    array_sizes = (
        size(name) for name, dtype in id_df.dtypes if dtype.startswith("array")
    )
    id_df, metrics = materialize_with_metrics(
        id_df, "ids", rows=total(sum(array_sizes, lit(1)))
    )
    return broadcast(id_df) if metrics["rows"] <= BROADCAST_ROWS else id_df


def join_by_id(docs: DataFrame, id_df: DataFrame, how: str = "inner") -> DataFrame:
    """Materialize ``id_df`` with :func:`materialize_id_table` and join ``docs`` to it on ``doc_id``."""
    return docs.join(materialize_id_table(id_df), "doc_id", how)


def skew_safe_join(fact_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on a 64-bit ``key`` so that adaptive query execution can always split skewed partitions.

    This requires a partitioning that no adjacent operator shares. Adding the key's lowest bit as a second join key
    provides one at almost no cost.
    """
    parity = col(key).bitwiseAND(1)
    joined_df = fact_df.withColumn("_parity", parity).join(
        lookup_df.withColumn("_parity", parity), [key, "_parity"]
    )
    return joined_df.drop("_parity")
