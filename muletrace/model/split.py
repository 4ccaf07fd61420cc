"""Deterministic, exactly stratified splits and folds of the accounts, and minority class weighting."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, lit, shiftright, when, xxhash64

from muletrace.operators.ordering import with_row_number

SEED = 42
TEST_SHARE = 0.2

# Accounts in each class are bucketed by the leading bits of their hash.
_BUCKET_BITS = 8
_NUM_BUCKETS = 1 << _BUCKET_BITS


def class_sizes(accounts: DataFrame) -> tuple[int, int]:
    """Count the accounts with ``label`` 0 and 1."""
    return tuple(
        accounts.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )


def class_weight(negatives: int, positives: int) -> Column:
    """Return the sample weight that balances the two classes in training."""
    return when(col("label") == 1, negatives / max(positives, 1)).otherwise(1.0)


def _account_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "account_id")


def _with_random_rank(accounts: DataFrame, seed: int) -> DataFrame:
    """Add a 0-based rank as ``lot``: negatives first, with each class in a random order determined by ``seed``."""
    return with_row_number(
        accounts, ["label", _account_hash(seed), "account_id"], "lot", start=0
    )


def _rank_bucket(seed: int) -> Column:
    """Return a bucket id that is non-decreasing in rank. The first and last buckets hold labels other than 0 and 1."""
    label = col("label")
    hash_bucket = shiftright(_account_hash(seed), 64 - _BUCKET_BITS) + _NUM_BUCKETS // 2
    bucket = (
        when(label.isin(0, 1), 1 + label * _NUM_BUCKETS + hash_bucket)
        .when(label > 1, 1 + 2 * _NUM_BUCKETS)
        .otherwise(0)
    )
    return bucket.cast("int")


def _with_approx_random_rank(
    accounts: DataFrame, seed: int, bucket_sizes: np.ndarray, cutoffs: Sequence[int]
) -> DataFrame:
    """Add an approximate rank as ``lot``, on the same side of all ``cutoffs`` as the :func:`_with_random_rank` rank.

    Only buckets that span a cutoff are sorted. In every other bucket, all accounts get the bucket's first rank.
    """
    bucket = _rank_bucket(seed)
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    spans_cutoff = np.any(
        [
            (bucket_starts < cutoff) & (cutoff < bucket_starts + bucket_sizes)
            for cutoff in cutoffs
        ],
        axis=0,
    )
    needs_sort = bucket.isin(np.flatnonzero(spans_cutoff).tolist())
    rank_offset = get(lit(np.cumsum(bucket_sizes * ~spans_cutoff)), bucket)
    ranked = _with_random_rank(accounts.where(needs_sort), seed).withColumn(
        "lot", col("lot") + rank_offset
    )
    return (
        accounts.where(~needs_sort)
        .withColumn("lot", get(lit(bucket_starts), bucket))
        .unionByName(ranked)
    )


def stratified_split(
    accounts: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and ``weight``.

    Exactly ``test_share`` of each class goes to the test set, rounded to the nearest account. ``sampleBy`` would match
    that fraction only on average, and would select different accounts whenever the partitioning changes.

    Very few rows are shuffled. In exchange, ``accounts`` is scanned twice here and again when the result is evaluated,
    so it should be a materialized table.
    """
    counts = dict(accounts.groupBy(_rank_bucket(seed)).count().collect())
    bucket_sizes = np.array(
        [counts.get(bucket, 0) for bucket in range(2 * _NUM_BUCKETS + 2)]
    )
    negatives, positives = (
        bucket_sizes[1:-1].reshape(2, _NUM_BUCKETS).sum(axis=1).tolist()
    )
    test_negatives, test_positives = (
        math.floor(size * test_share + 0.5) for size in (negatives, positives)
    )
    ranked = _with_approx_random_rank(
        accounts,
        seed,
        bucket_sizes,
        [test_negatives, negatives, negatives + test_positives],
    )
    rank = col("lot")
    is_test = (rank < test_negatives) | (
        (rank >= negatives) & (rank < negatives + test_positives)
    )
    weight = class_weight(negatives - test_negatives, positives - test_positives)
    return ranked.withColumns(
        {"split": when(is_test, "test").otherwise("train"), "weight": weight}
    ).drop("lot")


def stratified_folds(
    accounts: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column. Within each class, fold sizes differ by at most one account."""
    return (
        _with_random_rank(accounts, seed)
        .withColumn("fold", (col("lot") % num_folds).cast("int"))
        .drop("lot")
    )


def is_held_out() -> Column:
    """Return a predicate that matches the test accounts from :func:`stratified_split`."""
    return col("split") == "test"
