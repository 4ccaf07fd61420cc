"""Per-task graph partitions (blocks) stored as NumPy arrays, and the packed messages exchanged between them.

Each vertex and its edges are assigned to block ``id % count``. Any two blocks can therefore list their shared boundary
vertices in the same order, so messages need no ids: each contains a bitmask over those vertices and one value per
active vertex. Hubs are included in every boundary. A hub's edges are stored only in its neighbours' blocks, each of
which pre-aggregates the values it sends to the hub.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from muletrace.graph.messages import decode, encode

Columns = dict[str, np.ndarray]


class GraphBlock(NamedTuple):
    """A graph partition in which arc ``i`` connects ``ids[near[i]]`` to ``neighbours[far[i]]``.

    ``forward`` marks the arcs that point in the same direction as their underlying edge.
    ``border`` holds the indices in ``ids`` of the boundary vertices, grouped by neighbouring block.
    ``spokes`` indexes the arcs to ``hubs[spoke_hubs]``, and ``hub_places`` holds each hub's index in ``neighbours``.
    """

    count: int
    ids: np.ndarray
    neighbours: np.ndarray
    neighbour_starts: np.ndarray
    near: np.ndarray
    far: np.ndarray
    forward: np.ndarray
    weights: np.ndarray
    border: np.ndarray
    border_starts: np.ndarray
    border_directions: np.ndarray
    hubs: np.ndarray
    hub_places: np.ndarray
    owns_hub: np.ndarray
    spokes: np.ndarray
    spoke_hubs: np.ndarray

    @classmethod
    def of(
        cls, block_id: int, num_blocks: int, hubs: np.ndarray, arcs: Columns
    ) -> GraphBlock:
        """Build block ``block_id`` from the graph's ``hubs`` (sorted ascending) and its own ``arcs`` (in any order)."""
        order = np.lexsort((arcs["to"], arcs["id"]))
        local_ids, neighbour_ids, forward, weights = (
            arcs[name][order] for name in ("id", "to", "forward", "weight")
        )
        owns_hub = hubs % num_blocks == block_id
        blocks = np.arange(num_blocks + 1)
        ids = np.union1d(local_ids, hubs[owns_hub])
        local_indices = np.searchsorted(ids, local_ids)
        is_hub_arc = np.isin(neighbour_ids, hubs)

        unique_neighbours, neighbour_indices = np.unique(
            np.append(neighbour_ids, hubs), return_inverse=True
        )
        block_order = np.argsort(unique_neighbours % num_blocks, kind="stable")
        neighbours = unique_neighbours[block_order]
        neighbour_indices = np.argsort(block_order)[neighbour_indices].astype(np.int32)

        stride = max(len(ids), 1)
        arc_keys = (neighbour_ids % num_blocks * stride + local_indices)[~is_hub_arc]
        hub_keys = (
            blocks[:-1, None] * stride + np.searchsorted(ids, hubs[owns_hub])
        ).ravel()
        border_keys, border_indices = np.unique(
            np.append(arc_keys, hub_keys), return_inverse=True
        )
        directions = np.zeros((2, len(border_keys)), bool)
        directions[
            forward[~is_hub_arc].astype(int), border_indices[: len(arc_keys)]
        ] = True
        directions[:, border_indices[len(arc_keys) :]] = True
        return cls(
            count=num_blocks,
            ids=ids,
            neighbours=neighbours,
            neighbour_starts=np.searchsorted(neighbours % num_blocks, blocks),
            near=local_indices.astype(np.int32),
            far=neighbour_indices[: len(neighbour_ids)],
            forward=forward,
            weights=weights.astype(np.min_scalar_type(weights.max(initial=0))),
            border=(border_keys % stride).astype(np.int32),
            border_starts=np.searchsorted(border_keys // stride, blocks),
            border_directions=directions,
            hubs=hubs,
            hub_places=neighbour_indices[len(neighbour_ids) :],
            owns_hub=owns_hub,
            spokes=np.flatnonzero(is_hub_arc),
            spoke_hubs=np.searchsorted(hubs, neighbour_ids[is_hub_arc]),
        )

    def aligned(self, rows: Columns) -> Columns:
        """Align the columns of ``rows`` with ``ids``. Missing vertices are zero-filled, with ``present`` set to false."""
        indices = np.searchsorted(self.ids, rows["id"])
        columns = {}
        for name, values in (rows | {"present": np.ones(len(indices), bool)}).items():
            if name != "id":
                columns[name] = np.zeros(len(self.ids), values.dtype)
                columns[name][indices] = values
        return columns

    def tell(
        self, values: np.ndarray, active_mask: np.ndarray, forward: bool | None = None
    ) -> list[tuple]:
        """Encode, for each block, the ``values`` of active vertices with an arc to it, optionally filtered by direction."""
        send_mask = active_mask[self.border] & (
            True if forward is None else self.border_directions[int(forward)]
        )
        messages = []
        for start, end in pairwise(self.border_starts):
            sender_indices = self.border[start:end][send_mask[start:end]]
            messages.append(
                encode(
                    send_mask[start:end],
                    values[sender_indices],
                    self.ids[sender_indices],
                )
            )
        return messages

    def hear(
        self, messages: Sequence[tuple], fill_value: np.ndarray | int
    ) -> np.ndarray:
        """Decode ``messages`` into an array aligned with ``neighbours``, using ``fill_value`` where nothing was sent."""
        decoded = [
            decode(message, self.neighbours[start:])
            for start, message in zip(self.neighbour_starts, messages)
        ]
        received = np.full(len(self.neighbours), fill_value, decoded[0][1].dtype)
        for start, (indices, values) in zip(self.neighbour_starts, decoded):
            received[start + indices] = values
        return received

    def with_hubs(
        self, vertex_values: np.ndarray, hub_values: np.ndarray
    ) -> np.ndarray:
        """Return a copy of ``vertex_values`` with the entries for this block's hubs taken from ``hub_values``."""
        merged = vertex_values.copy()
        merged[np.searchsorted(self.ids, self.hubs[self.owns_hub])] = hub_values[
            self.owns_hub
        ]
        return merged


class Exchange(NamedTuple):
    """A superstep: ``speak`` builds one message per block, and ``listen`` computes the new state from those received."""

    speak: Callable[[GraphBlock, Columns], Sequence]
    listen: Callable[[GraphBlock, Columns, Sequence], Columns]
