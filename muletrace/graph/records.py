"""Task-side functions for ``BlockMessageRouter``. Each RDD record is a ``(block number, (kind, value))`` pair."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from muletrace.graph.blocks import GraphBlock, Columns, Exchange


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _group_by_kind(records: Iterable[tuple]) -> dict[str, list]:
    values = defaultdict(list)
    for _, (kind, value) in records:
        values[kind].append(value)
    return values


def deal(count: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partition each batch by ``id % count``, yielding one serialized ``piece`` per non-empty ``block``."""
    for batch in batches:
        block_ids = batch["id"].to_numpy() % count
        order = np.argsort(block_ids, kind="stable")
        for block_id, start, size in zip(
            *np.unique(block_ids[order], return_index=True, return_counts=True)
        ):
            yield pa.record_batch(
                {
                    "block": [int(block_id)],
                    "piece": [
                        _serialize_batch(batch.take(order[start : start + size]))
                    ],
                }
            )


def concat_batches(serialized_batches: Iterable[bytes], schema: pa.Schema) -> Columns:
    """Deserialize Arrow batches and concatenate them into one NumPy array per column."""
    table = pa.concat_tables(
        [pa.ipc.open_stream(payload).read_all() for payload in serialized_batches]
        or [schema.empty_table()]
    )
    return {name: table[name].to_numpy() for name in schema.names}


def take_steps(
    steps: Sequence[Exchange],
    following: Exchange,
    schema: pa.Schema,
    number: int,
    records: Iterable[tuple],
) -> Iterator[tuple]:
    """Run ``steps`` on one block and yield its new state with the outgoing messages for the ``following`` step.

    If the block has no state yet, it is initialized from the block's input rows.
    """
    inputs = _group_by_kind(records)
    block = GraphBlock(*inputs["block"][0])
    state = (
        inputs["state"][0][0]
        if inputs["state"]
        else block.aligned(concat_batches(inputs["rows"], schema))
    )
    messages = [
        message for _, message in sorted(inputs["message"], key=lambda pair: pair[0])
    ]
    for index, step in enumerate(steps):
        state = step.listen(
            block, state, step.speak(block, state) if index else messages
        )
    yield number, ("state", (state, following.speak(block, state)))


def deserialize_state(record: tuple) -> Columns:
    """Extract the state from a :func:`take_steps` record."""
    _, (_, (state, _)) = record
    return state


def addressed(record: tuple) -> list[tuple]:
    """Extract the outgoing messages from a :func:`take_steps` record, keyed by destination block."""
    sender, (_, (_, messages)) = record
    return [
        (receiver, ("message", (sender, message)))
        for receiver, message in enumerate(messages)
    ]


def packed_rows(
    keep: Sequence[str], records: Iterable[tuple]
) -> Iterator[tuple[bytes]]:
    """Serialize ``id`` and the ``keep`` columns as one batch, for the vertices present in the block's initial state."""
    inputs = _group_by_kind(records)
    state = inputs["state"][0][0] | {"id": GraphBlock(*inputs["block"][0]).ids}
    yield (
        _serialize_batch(
            pa.record_batch(
                {name: state[name][state["present"]] for name in ("id", *keep)}
            )
        ),
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each value of the ``piece`` column into Arrow record batches."""
    for payload in (payload for batch in batches for payload in batch["piece"]):
        yield from pa.ipc.open_stream(payload.as_py())
