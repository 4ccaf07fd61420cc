"""Standard and personalised PageRank, weighted by transfer count.

Each restart vertex starts with one unit of mass. Each step propagates a ``damping`` fraction of the mass, and
dangling vertices propagate none. PageRank is the expected visit count, normalised to sum to 1. This formulation needs
no global sum over dangling vertices between steps, so many steps can run in a single job.

Outgoing mass is quantized to two bytes per value. The remainder stays in the vertex's residual (``waiting``) for the
next step, so no mass is lost to rounding.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from muletrace.errors import NotConvergedError
from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.graph.blocks import GraphBlock, Columns, Exchange
from muletrace.graph.layout import Graph
from muletrace.graph.relay import BlockMessageRouter

DAMPING = 0.85
TOLERANCE = 1e-6

_STEPS_PER_SWEEP = 13

# Quantization drops this many low bits from a double, leaving the exponent and five mantissa bits.
_DROPPED_BITS = 47


def pagerank(
    graph: Graph,
    restart_at: Column | None = None,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_sweeps: float = math.inf,
) -> DataFrame:
    """Return ``id`` and ``pagerank`` for vertices reachable from those matching ``restart_at`` (default: all).

    ``tolerance`` is relative to each value, so the smallest ranks are as accurate as the largest.
    """
    initial_mass = (
        when(lit(True) if restart_at is None else restart_at, 1.0)
        .otherwise(0.0)
        .alias("waiting")
    )
    out_weight = greatest("out_tx", lit(1)).alias("exits")
    initial_state = graph.vertices.select(
        "id", out_weight, initial_mass, lit(0.0).alias("visits")
    )
    threshold = tolerance * (1 - damping) / 4

    def is_active(state: Columns) -> np.ndarray:
        return _quantize_outgoing_mass(state, threshold) > 0

    with BlockMessageRouter.two_way(graph) as router:
        sweep = [_build_pagerank_exchange(damping, threshold / 100)] * _STEPS_PER_SWEEP
        state, converged = router.iterate(
            initial_state, sweep, is_active, max_sweeps, keep=["visits", "waiting"]
        )
    if not converged:
        raise NotConvergedError(max_sweeps)
    visits = col("visits") + col("waiting")
    total_visits = state.agg(total(visits)).first()[0]
    return state.where(visits > 0).select(
        "id", try_divide(visits, lit(total_visits)).alias("pagerank")
    )


def _quantize_outgoing_mass(state: Columns, threshold: float) -> np.ndarray:
    """Return the quantized mass per outgoing transfer, or 0 where the residual is at most ``threshold * visits``."""
    quantized = (
        (state["waiting"] / state["exits"]).view(np.uint64) >> _DROPPED_BITS
    ).astype(np.uint16)
    return quantized * (state["waiting"] > state["visits"] * threshold)


def _dequantize_mass(quantized: np.ndarray) -> np.ndarray:
    return (quantized.astype(np.uint64) << _DROPPED_BITS).view(np.float64)


def _build_pagerank_exchange(damping: float, threshold: float) -> Exchange:
    """Build one step that pushes residual mass, weighted by transfer count. Most vertices become inactive early."""

    def send_mass(block: GraphBlock, state: Columns) -> list[tuple]:
        outgoing_mass = _quantize_outgoing_mass(state, threshold)
        spokes = block.spokes
        spoke_mass = (
            _dequantize_mass(outgoing_mass[block.near[spokes]])
            * block.weights[spokes]
            * block.forward[spokes]
        )
        hub_mass = np.bincount(block.spoke_hubs, spoke_mass, len(block.hubs))
        return [
            (update, hub_mass)
            for update in block.tell(outgoing_mass, outgoing_mass > 0, forward=True)
        ]

    def receive_mass(
        block: GraphBlock, state: Columns, messages: list[tuple]
    ) -> Columns:
        updates, hub_mass = zip(*messages)
        arc_mass = _dequantize_mass(block.hear(updates, 0))[block.far] * (
            block.weights * ~block.forward
        )
        received = block.with_hubs(
            np.bincount(block.near, arc_mass, len(block.ids)).astype(float),
            sum(hub_mass),
        )
        sent = np.minimum(
            _dequantize_mass(_quantize_outgoing_mass(state, threshold))
            * state["exits"],
            state["waiting"],
        )
        return state | {
            "visits": state["visits"] + sent,
            "waiting": state["waiting"] - sent + damping * received,
        }

    return Exchange(send_mass, receive_mass)


def compute_laundering_exposure(graph: Graph) -> DataFrame:
    """Compute each account's ``exposure``: its personalised PageRank seeded from the accounts on labelled edges."""
    is_source = col("on_labelled_edge")
    return graph.vertices.join(
        pagerank(graph, restart_at=is_source), "id", "left"
    ).select(
        "account_id",
        is_source.alias("is_source"),
        zero_if_null("pagerank").alias("exposure"),
    )
