"""Skew-resistant joins for data where one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from muletrace.sources.scratch import materialize

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
_SCREEN_WORDS = 1 << 18


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed, to ``dimension``, which has few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if the join has its own shuffles. It skips this
    optimization when one side was just grouped by the join key, or when the next step groups by it, which is the
    usual case here. Adding one bit of the key's hash to the join keys gives the join a partitioning that no adjacent
    operator shares, so skew handling always applies. A side that Spark measures as small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_bit = xxhash64(*keys) < 0
    joined = facts.withColumn("_digest", hash_bit).join(
        dimension.withColumn("_digest", hash_bit), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def prefilter_by_keys(facts: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Filter ``facts`` to rows whose ``columns`` may all be in ``keys``, without shuffling ``facts``.

    ``keys`` must have a single column of the same type. Each key sets one bit in a broadcast Bloom filter. There are
    no false negatives, but false positives increase with the number of keys, so an exact join must follow.
    """

    def word_index(name: str) -> Column:
        return pmod(xxhash64(name), lit(_SCREEN_WORDS))

    def bit_mask(name: str) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(name), lit(64))
        )

    [key] = keys.columns
    bloom_filter = broadcast(
        keys.groupBy(word_index(key).alias("_word")).agg(
            bit_or(bit_mask(key)).alias("_bits")
        )
    )
    for name in columns:
        might_contain = (word_index(name) == col("_word")) & (
            bit_mask(name).bitwiseAND(col("_bits")) != 0
        )
        facts = facts.join(bloom_filter, might_contain, "left_semi")
    return facts


def with_group_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-``key`` ``aggregates`` to each row. Uses a join, as a window would send a huge group to one task.

    The totals are materialized first. If they are small, Spark can then broadcast them instead of first shuffling
    ``df`` by a key that nearly all rows may share.
    """
    totals = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(df, materialize(totals, "totals"), key)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))
