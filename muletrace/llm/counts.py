"""Count keys across a corpus, and sum values from a lookup table of any size over each document's keys.

Keys are 64-bit integers extracted from text, such as word hashes or packed byte n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, monotonically_increasing_id

from muletrace.functions.arithmetic import zero_if_null
from muletrace.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    to_list_array,
    segment_sums,
    count_unique,
)
from muletrace.llm.corpus import skew_safe_join, materialize_table
from muletrace.llm.text import Texts, iter_text_chunks

# Returns the concatenated keys of a batch of texts, and the offsets of each text's keys.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_BATCH = 4_000_000


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` in the ``text`` column. Each task pre-aggregates before the shuffle."""

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(count_unique(np.concatenate(buffer))), names=["key", "count"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, texts in iter_text_chunks(batches):
            buffer.append(extract_keys(texts)[0])
            if sum(map(len, buffer)) >= _KEYS_PER_BATCH:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


class KeyIndex:
    """A hash index over ``sorted_keys`` that falls back to binary search on collisions.

    When keys collide, the one that comes last in ``priority`` occupies the slot.
    """

    def __init__(self, sorted_keys: np.ndarray, priority: np.ndarray):
        hash_bits = max(16, len(sorted_keys).bit_length() + 1)
        self._keys = sorted_keys
        self._shift = np.uint64(64 - hash_bits)
        self._slots = np.full(1 << hash_bits, -1, np.int32)
        self._slots[self._slot_of(sorted_keys[priority])] = priority

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each of ``keys``, or -1 if it is not found."""
        indices = self._slots[self._slot_of(keys)].astype(np.int64)
        if len(self._keys):
            collisions = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
            found_at, found = find(self._keys, keys[collisions])
            indices[collisions] = np.where(found, found_at, -1)
        return indices


def _select_hot_keys(lookup_df: DataFrame, max_rows: int) -> DataFrame:
    """Select up to ``max_rows`` of the most frequent keys, using a histogram of counts to avoid a sort.

    A key that occurs only once cannot be hot, and is always left to the join. That saves no time on a small corpus, but
    gives it the same query plan as a large one.
    """
    count_bucket = floor(4 * log2("count"))
    histogram = sorted(
        lookup_df.where(col("count") > 1).groupBy(count_bucket).count().collect(),
        reverse=True,
    )
    hot_buckets = [
        row[0]
        for row, cumulative_rows in zip(
            histogram, accumulate(row[1] for row in histogram)
        )
        if cumulative_rows <= max_rows
    ]
    return lookup_df.where(count_bucket.isin(hot_buckets))


def sum_per_document(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_rows: int,
) -> DataFrame:
    """Return each document's ``doc_id``, key count (``keys``), and the sum of each of ``value_cols`` over its keys.

    ``lookup_df`` has one row per ``key``, with its ``count``. Missing keys contribute zero. Up to
    ``max_broadcast_rows`` of the most frequent keys are broadcast, which keeps hot keys out of the shuffle. The
    remaining keys are joined, so ``max_broadcast_rows`` affects performance but not the result.
    """
    hot_table = (
        _select_hot_keys(lookup_df, max_broadcast_rows)
        .select("key", "count", *value_cols)
        .toArrow()
        .sort_by("key")
    )
    value_arrays = {
        name: np.append(hot_table[name].to_numpy(), 0.0) for name in value_cols
    }
    count_order = np.argsort(hot_table["count"].to_numpy()).astype(np.int32)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (hot_table["key"].to_numpy(), count_order, value_arrays)
    )

    def sum_hot_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys, priority, hot_values = broadcast_lookup.value
        key_index = KeyIndex(hot_keys, priority)
        for rows, texts in iter_text_chunks(batches):
            keys, offsets = extract_keys(texts)
            indices = key_index.places(keys)
            misses = np.flatnonzero(indices < 0)
            cold_keys = to_list_array(keys[misses], np.searchsorted(misses, offsets))
            totals = {
                name: segment_sums(column[indices], offsets)
                for name, column in hot_values.items()
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "keys": np.diff(offsets), "rest": cold_keys}
                | totals
            )

    schema = ", ".join(
        [
            "doc_id long, keys long, rest array<long>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    hot_sums = materialize_table(
        docs.mapInArrow(sum_hot_values, schema).withColumn(
            "row", monotonically_increasing_id()
        ),
        "totals",
    )
    broadcast_lookup.destroy()
    cold_values = skew_safe_join(
        hot_sums.select("row", explode("rest").alias("key")),
        lookup_df.select("key", *value_cols),
        "key",
    )
    cold_sums = cold_values.groupBy("row").agg(
        *(F.sum(name).alias(f"rest_{name}") for name in value_cols)
    )
    totals = (
        (col(name) + zero_if_null(f"rest_{name}")).alias(name) for name in value_cols
    )
    return (
        hot_sums.drop("rest")
        .join(cold_sums, "row", "left")
        .select("doc_id", "keys", *totals)
    )
