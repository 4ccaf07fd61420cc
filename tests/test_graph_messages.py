"""Tests that messages between graph blocks are encoded losslessly and compactly."""

import pickle

import numpy as np
import pytest

from muletrace.graph.blocks import GraphBlock

IDS = np.unique(np.random.default_rng(0).integers(1 << 56, size=20_000))
RANDOM_VALUES = np.random.default_rng(1).integers(200, size=len(IDS))


@pytest.fixture(scope="module")
def blocks():
    src, dst = np.random.default_rng(2).choice(IDS, (2, 60_000))
    from_ids = np.append(src, dst)
    to_ids = np.append(dst, src)
    edges = {
        "id": from_ids,
        "to": to_ids,
        "forward": np.arange(len(from_ids)) < len(src),
        "weight": np.ones(len(from_ids), int),
    }
    return [
        GraphBlock.of(
            block_id,
            2,
            IDS[:0],
            {name: column[from_ids % 2 == block_id] for name, column in edges.items()},
        )
        for block_id in range(2)
    ]


@pytest.mark.parametrize("speaking", [0, 0.5, 1])
@pytest.mark.parametrize(
    ("values", "most_bytes"),
    [
        (IDS, 0.4),
        (IDS[RANDOM_VALUES], 2),
        ((RANDOM_VALUES + 32_000).astype(np.uint16), 1.4),
        (IDS * 12_345, 9),
    ],
    ids=["own ids", "common labels", "round numbers", "any longs"],
)
def test_values_round_trip_within_size_limit(blocks, values, most_bytes, speaking):
    is_active = np.random.default_rng(3).random(len(IDS)) < speaking
    block_indices = [np.searchsorted(IDS, block.ids) for block in blocks]
    sent = [
        block.tell(values[indices], is_active[indices])
        for block, indices in zip(blocks, block_indices)
    ]
    for block, messages in zip(blocks, zip(*sent)):
        indices = np.searchsorted(IDS, block.neighbours)
        received = block.hear(messages, 0)
        assert received.dtype == values.dtype
        assert np.array_equal(received, (values * is_active)[indices])
        assert len(pickle.dumps(messages)) < 400 + most_bytes * is_active[indices].sum()
