"""Aggregation for high-cardinality tables, such as transfers, that partial aggregation barely reduces.

A row-based shuffle of such data takes about three times its Parquet size. This module uses a packed shuffle instead:
rows are shuffled as compressed columnar batches, and each task aggregates one bucket. Rows are also combined map-side,
so hot keys stay cheap. The input is counted first to size the buckets, so it should come from a materialized table.

``folds`` maps column names to aggregate functions: ``sum``, ``min``, ``max`` or ``one`` (the single non-null value).
All other columns form the grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    lit,
    nanvl,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muletrace.operators.ordering import (
    ROW_POSITION,
    PARTITION_ID,
    sort_into_partitions,
)
from muletrace.operators.pieces import (
    BUCKET,
    Partitioner,
    AggregationSpec,
    ascending,
    cut_at,
    cut_by_number,
    deal,
    gather,
)
from muletrace.session import choose_partition_count

_ROWS_PER_BUCKET = (40_000, 750_000)
_ROWS_PER_RUN = 400_000
_SAMPLES_PER_RANGE = 50

# Above this limit, batches are too small to benefit from packing, so fall back to a row-based shuffle.
_MOST_BUCKETS = 2_000


def fold_unpacked(rows: DataFrame, folds: AggregationSpec) -> DataFrame:
    """Lazily aggregate to one row per key using Spark's row-based shuffle."""
    functions = {name: "max" if func == "one" else func for name, func in folds.items()}
    agg_exprs = (
        call_function(func, col(name)).alias(name) for name, func in functions.items()
    )
    return rows.groupBy(rows.drop(*folds).columns).agg(*agg_exprs)


def _normalize_float_keys(rows: DataFrame, folds: AggregationSpec) -> DataFrame:
    """Normalize -0.0 and NaN keys to match Spark's grouping, since Arrow groups doubles by bit pattern."""
    double_cols = [
        name for name, dtype in rows.drop(*folds).dtypes if dtype == "double"
    ]
    return rows.withColumns(
        {name: nanvl(col(name) + 0.0, lit(np.nan)) for name in double_cols}
    )


def _shuffle_partial_aggregates(
    rows: DataFrame, folds: AggregationSpec, partitioner: Partitioner, n_buckets: int
) -> DataFrame:
    pieces = rows.mapInArrow(
        partial(deal, folds, partitioner, _ROWS_PER_RUN), f"{BUCKET} int, piece binary"
    )
    return pieces.repartitionById(n_buckets, BUCKET)


def _merge_partial_aggregates(
    pieces: DataFrame,
    steps: Sequence[AggregationSpec],
    schema: StructType,
    order: Sequence[str] = (),
) -> DataFrame:
    return pieces.mapInArrow(
        partial(gather, steps, order, to_arrow_schema(schema)), schema
    )


def aggregate_by_key(
    rows: DataFrame,
    folds: AggregationSpec,
    partition_cols: Sequence[str],
    rollup: AggregationSpec | None = None,
    size: int | None = None,
) -> DataFrame:
    """Aggregate to one row per key, colocating rows that share the key columns ``partition_cols``.

    ``rollup`` is an optional second aggregation in the same task. It groups by a coarser key that must include
    ``partition_cols``, and also supports ``count``. Pass an approximate row count as ``size`` to skip counting.
    """
    steps = [folds, rollup] if rollup else [folds]
    size = rows.count() if size is None else size
    unpacked = reduce(fold_unpacked, steps, rows)
    n_buckets = choose_partition_count(rows.sparkSession, size, *_ROWS_PER_BUCKET)
    if n_buckets > _MOST_BUCKETS:
        return unpacked
    rows = _normalize_float_keys(rows, folds).withColumn(
        BUCKET, pmod(xxhash64(*partition_cols), lit(n_buckets))
    )
    return _merge_partial_aggregates(
        _shuffle_partial_aggregates(rows, folds, cut_by_number, n_buckets),
        steps,
        unpacked.schema,
    )


def full_join_by_key(tables: Sequence[DataFrame], key: str, size: int) -> DataFrame:
    """Full outer join ``tables`` of up to about ``size`` rows each. ``key`` must be unique and non-null in each."""
    rows = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
    return aggregate_by_key(
        rows,
        dict.fromkeys(rows.drop(key).columns, "one"),
        [key],
        size=size * len(tables),
    )


def aggregate_sorted(
    rows: DataFrame, folds: AggregationSpec, order: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key, sorted by the key columns ``order``, ascending with nulls last.

    Adds ``PARTITION_ID`` and ``ROW_POSITION``, which are stable across repeated reads. The rows are shuffled once.
    """
    spark, size = rows.sparkSession, rows.count()
    unpacked = fold_unpacked(rows, folds)
    n_ranges = choose_partition_count(spark, size, *_ROWS_PER_BUCKET)
    if n_ranges > _MOST_BUCKETS:
        return sort_into_partitions(unpacked, list(map(asc_nulls_last, order)))
    rows = _normalize_float_keys(rows, folds)
    sample = (
        rows.select(*order)
        .sample(min(n_ranges * _SAMPLES_PER_RANGE / max(size, 1), 1.0), seed=0)
        .toArrow()
    )
    boundary_indices = np.concatenate(
        [chunk[:1] for chunk in np.array_split(ascending(sample, order), n_ranges)[1:]]
    )
    pieces = _shuffle_partial_aggregates(
        rows, folds, partial(cut_at, sample.take(boundary_indices)), n_ranges
    )
    schema = (
        StructType(list(unpacked.schema))
        .add(PARTITION_ID, "integer", False)
        .add(ROW_POSITION, "long", False)
    )
    # Jobs on the same RDD reuse its shuffle output, whereas each job on a DataFrame reruns the shuffle.
    return _merge_partial_aggregates(
        spark.createDataFrame(pieces.rdd, pieces.schema), [folds], schema, order
    )
