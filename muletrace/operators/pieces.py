"""Map-side and reduce-side Arrow operations for a shuffle of serialized, compressed blocks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

BUCKET = "_bucket"

_ROWS_PER_BATCH = 20_000

AggregationSpec = Mapping[str, str]
# Returns a table's rows sorted by bucket, along with each row's bucket id.
Partitioner = Callable[[pa.Table], tuple[pa.Table, np.ndarray]]


def folded(rows: pa.Table, folds: AggregationSpec) -> pa.Table:
    """Apply the aggregations in ``folds``, grouping by all other columns."""
    keys = [name for name in rows.column_names if name not in folds]
    aggregated = rows.group_by(keys, use_threads=False).aggregate(list(folds.items()))
    return (
        aggregated.select([*keys, *map("_".join, folds.items())])
        .rename_columns([*keys, *folds])
        .combine_chunks()
    )


def ascending(rows: pa.Table, order: Sequence[str]) -> np.ndarray:
    """Return stable sort indices for ``rows``. As with ``asc_nulls_last``, numbers come first, then NaN, then null."""
    return pc.sort_indices(
        rows.combine_chunks(), [(name, "ascending") for name in order]
    ).to_numpy()


def _delta_encoded_columns(rows: pa.Table) -> list[str]:
    """Select the first column for delta encoding if it is int64. Once sorted, deltas take less space than values."""
    return rows.column_names[:1] if pa.types.is_int64(rows.schema.types[0]) else []


def cut_by_number(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Partition ``rows`` by their ``BUCKET`` column. See :data:`Partitioner`."""
    rows = rows.take(ascending(rows, [BUCKET, *_delta_encoded_columns(rows)]))
    return rows.drop_columns(BUCKET), rows[BUCKET].to_numpy()


def cut_at(bounds: pa.Table, rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Range-partition ``rows`` on the columns of ``bounds``; each bound starts a bucket. See :data:`Partitioner`."""
    keys = rows.select(bounds.column_names)
    sort_indices = ascending(
        pa.concat_tables([bounds.cast(keys.schema), keys]), bounds.column_names
    )
    is_bound = sort_indices < len(bounds)
    return (
        rows.take(sort_indices[~is_bound] - len(bounds)),
        np.cumsum(is_bound)[~is_bound],
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _serialize_table(rows: pa.Table) -> bytes:
    # Per-column compression gives small blocks nearly the same compression ratio as large ones. Compressing the whole
    # stream again shrinks the footer and any column that duplicates another.
    string_encodings = {
        field.name: "DELTA_LENGTH_BYTE_ARRAY"
        for field in rows.schema
        if pa.types.is_string(field.type)
    }
    int_encodings = dict.fromkeys(_delta_encoded_columns(rows), "DELTA_BINARY_PACKED")
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        pq.write_table(
            rows,
            stream,
            compression="zstd",
            column_encoding=string_encodings | int_encodings,
            **write_options,
        )
    return sink.getvalue().to_pybytes()


def _deserialize_table(piece: pa.Buffer) -> pa.Table:
    return pq.ParquetFile(pa.CompressedInputStream(piece, "zstd").read_buffer()).read(
        use_threads=False
    )


def deal(
    folds: AggregationSpec,
    cut: Partitioner,
    run_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each chunk of about ``run_rows`` rows and serialize it into one block (``piece``) per bucket."""
    for chunk in _coalesce_batches(batches, run_rows):
        rows, row_buckets = cut(folded(chunk, folds))
        bucket_ids, offsets, sizes = np.unique(
            row_buckets, return_index=True, return_counts=True
        )
        blocks = [
            _serialize_table(rows.slice(offset, size))
            for offset, size in zip(offsets, sizes)
        ]
        yield pa.record_batch({BUCKET: bucket_ids.astype(np.int32), "piece": blocks})


def _sorted_columns_with_position(
    bucket_id: int, rows: pa.Table, order: Sequence[str]
) -> list:
    return [
        *rows.take(ascending(rows, order)).columns,
        np.full(len(rows), bucket_id),
        np.arange(len(rows)),
    ]


def gather(
    steps: Sequence[AggregationSpec],
    order: Sequence[str],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deserialize and merge each bucket's blocks, then apply the aggregations in ``steps`` in sequence.

    If ``order`` is given, sort each bucket and append bucket id and row position columns.
    """
    blocks_by_bucket = defaultdict(list)
    for row in (row for batch in batches for row in batch.to_struct_array()):
        blocks_by_bucket[row[BUCKET].as_py()].append(row["piece"].as_buffer())
    for bucket_id, blocks in blocks_by_bucket.items():
        rows = reduce(folded, steps, pa.concat_tables(map(_deserialize_table, blocks)))
        rows = pa.table(
            (
                _sorted_columns_with_position(bucket_id, rows, order)
                if order
                else rows.columns
            ),
            schema.names,
        )
        yield from rows.cast(schema).to_batches(_ROWS_PER_BATCH)
