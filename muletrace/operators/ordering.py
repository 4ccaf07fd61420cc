"""Distributed row numbers and running aggregates for data too large to sort in one task.

An unpartitioned window, or a window over a hot key, sorts all its rows in a single task. Here the ordered rows are
split into consecutive segments that are processed independently, and only one summary row per segment is carried forward.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from muletrace.functions.arithmetic import zero_if_null
from muletrace.sources.scratch import materialize

PARTITION_ID = "_slice"
ROW_POSITION = "_position"

SortOrder = Sequence[Column | str]


def sort_into_partitions(
    df: DataFrame, order: SortOrder, keep: SortOrder = ("*",)
) -> DataFrame:
    """Sort ``df`` globally and materialize the ``keep`` columns with ``PARTITION_ID`` and ``ROW_POSITION``.

    The sort's range partitions are similar in size even if the leading sort column is skewed. Positions increase in
    sort order and are contiguous within a partition. ``order`` must be a total order, so that a retried task assigns
    the same positions.
    """
    sorted_df = df.orderBy(*order).select(
        *keep,
        spark_partition_id().alias(PARTITION_ID),
        monotonically_increasing_id().alias(ROW_POSITION),
    )
    return materialize(sorted_df, "sorted")


def with_row_number(
    df: DataFrame, order: SortOrder, name: str, start: int = 1, keep: SortOrder = ("*",)
) -> DataFrame:
    """Prepend a row number ``name`` to the ``keep`` columns, counting from ``start`` in the total ``order``."""
    return assign_global_row_numbers(sort_into_partitions(df, order, keep), name, start)


def assign_global_row_numbers(
    partitioned_df: DataFrame, name: str, start: int = 1
) -> DataFrame:
    """Replace ``PARTITION_ID`` and ``ROW_POSITION``, which must be stable across reads, with a row number ``name``."""
    partition_stats = sorted(
        partitioned_df.groupBy(PARTITION_ID)
        .agg(F.min(ROW_POSITION), count("*"))
        .collect()
    )
    offsets = np.zeros(
        partition_stats[-1][PARTITION_ID] + 1 if partition_stats else 1, dtype=np.int64
    )
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    row_number = col(ROW_POSITION) + get(lit(offsets), col(PARTITION_ID))
    return partitioned_df.select(row_number.alias(name), "*").drop(
        PARTITION_ID, ROW_POSITION
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    segment: Column,
    order: SortOrder,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` per ``keys``, up to and including each row in ``order``.

    ``segment`` must be non-decreasing in ``order``, e.g. ``PARTITION_ID`` or a timestamp truncated to the minute. A
    task holds the rows of one key and segment, or one summary row per segment of a key, but never all rows of a key.
    Keys must not be null.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = {name: (F.sum, expr) for name, expr in sums.items()}
    agg_specs |= {name: (F.max, expr) for name, expr in maxima.items()}
    segment_keys = [*keys, "_segment"]
    prior_segments = (
        Window.partitionBy(*keys)
        .orderBy("_segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    segmented = df.withColumn("_segment", segment)
    summaries = segmented.groupBy(*segment_keys).agg(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in agg_specs.items())
    )
    prefix_exprs = [
        agg_fn(name).over(prior_segments).alias(f"_carry_{name}")
        for name, (agg_fn, _) in agg_specs.items()
    ]
    prefix_aggs = summaries.select(*segment_keys, *prefix_exprs)
    results = {
        name: zero_if_null(F.sum(expr).over(running_window))
        + zero_if_null(f"_carry_{name}")
        for name, expr in sums.items()
    }
    results |= {
        name: greatest(F.max(expr).over(running_window), f"_carry_{name}")
        for name, expr in maxima.items()
    }
    return segmented.join(prefix_aggs, segment_keys).select(
        *df.columns, *(expr.alias(name) for name, expr in results.items())
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in column ``name``.

    Spark limits each group to ``n`` rows per input partition before the shuffle, so skewed groups stay cheap.
    This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which defaults to 1000.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).where(col(name) <= n)


def top_k_rows(
    df: DataFrame, order: SortOrder, k: int, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows overall, ranked in column ``name``. The unpartitioned window only sees those rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )
