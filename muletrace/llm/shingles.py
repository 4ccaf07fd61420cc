"""Represent documents as sets of word shingles for the set-similarity operators."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    count,
    lit,
    max_by,
    size,
    struct,
    to_json,
    xxhash64,
)

from muletrace.llm.arrays import to_list_array, segment_sums
from muletrace.llm.corpus import materialize_with_count, join_by_id
from muletrace.llm.text import Texts, iter_text_chunks, pieces, shingle_sets


def build_shingle_table(
    texts: DataFrame, width: int, with_shingles: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, the ``size`` and ``digest`` of its shingle set, and optionally its ``shingles``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            shingles, offsets = shingle_sets(chunk.words, width)
            summary = {
                "doc_id": rows["doc_id"],
                "size": np.diff(offsets),
                "digest": segment_sums(shingles, offsets),
            }
            yield pa.record_batch(
                summary
                | (
                    {"shingles": to_list_array(shingles, offsets)}
                    if with_shingles
                    else {}
                )
            )

    return texts.mapInArrow(
        compute_shingles,
        "doc_id long, size long, digest long"
        + ", shingles array<long>" * with_shingles,
    )


def meets_jaccard_threshold(
    left_col: str, right_col: str, threshold: Fraction
) -> Column:
    """Check whether the Jaccard similarity of two set columns is at least ``threshold``, using exact arithmetic."""
    intersection_size = size(array_intersect(left_col, right_col)).cast("long")
    total_size = size(left_col).cast("long") + size(right_col)
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _summarize_shingle_sets(texts: Texts, width: int) -> pa.StructArray:
    shingles, offsets = shingle_sets(texts.words, width)
    return pa.StructArray.from_arrays(
        [np.diff(offsets), segment_sums(shingles, offsets)], ["size", "digest"]
    )


def select_representative_rows(
    docs: DataFrame, ids: DataFrame, width: int
) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` in ``ids``.

    For duplicate ids, keep the row with the largest shingle set, since that set represented the id. Ties are broken by
    a hash of the row. Only rows with duplicate ids are shuffled.
    """
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        docs.groupBy("doc_id").agg(count("*").alias("rows")).where("rows > 1"),
        "repeated",
    )
    selected_docs = join_by_id(docs, ids, "left_semi")
    if not num_duplicate_ids:
        return selected_docs.select(docs.columns)

    @arrow_udf("size long, digest long")
    def summarize_shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_summarize_shingle_sets(chunk, width) for _, chunk in pieces(texts)]
        )

    row = struct(*docs.columns)
    rank_key = struct(
        summarize_shingles(coalesce("text", lit(""))), xxhash64(to_json(row))
    )
    duplicates = selected_docs.join(duplicate_ids, "doc_id", "left_semi").select(
        "doc_id", row.alias("row"), rank_key.alias("standing")
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(max_by("row", "standing").alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(
        selected_docs.join(duplicate_ids, "doc_id", "left_anti")
    )
