"""Trace funds downstream from known laundering transfers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct, when

from muletrace.graph.edges import account_edges
from muletrace.graph.layout import Graph, build_account_graph, graph_of
from muletrace.graph.relay import MessageRouter, is_own, repeated
from muletrace.operators.joins import lookup

_STEPS_PER_SWEEP = 6
_SWEEPS_PER_PHASE = 3


def _propagate_frontier(
    graph: Graph,
    edge_cols: Sequence[str],
    seeds: DataFrame,
    agg_exprs: list[Column],
    may_pass: Column,
    may_improve: Column,
) -> DataFrame:
    """Propagate state from ``seeds``. Only reached vertices have state, and only ``changed`` ones message neighbours.

    ``may_pass`` selects arcs that can forward the sender's state; ``may_improve`` selects those that can improve the
    receiver's. Every few sweeps, inactive vertices are dropped from the state and arcs that cannot improve it are
    pruned. The cost of traversing a long chain therefore depends on the chain, not on everything reached so far.
    """
    should_send = is_own() | (col("changed") & may_pass)
    receiver = col("to").alias("id")
    changed = col("changed")

    def step(state: DataFrame) -> DataFrame:
        return router.send(state).where(should_send).groupBy(receiver).agg(*agg_exprs)

    frontier = seeds.withColumn("changed", lit(True))
    phase_states = []
    while True:
        with MessageRouter(graph, edge_cols) as router:
            max_sweeps = _SWEEPS_PER_PHASE << len(phase_states)
            state, converged = router.advance(
                frontier, repeated(step, _STEPS_PER_SWEEP), changed, max_sweeps
            )
        if converged and not phase_states:
            return state.drop("changed")
        phase_states.append(state.withColumn("phase", lit(len(phase_states))))
        if converged:
            latest = max_by(struct(*seeds.columns), "phase").alias("latest")
            return (
                reduce(DataFrame.union, phase_states)
                .groupBy("id")
                .agg(latest)
                .select("latest.*")
            )
        arcs = lookup(
            graph.edges, state.withColumnRenamed("id", "dst_id"), "dst_id", "left"
        )
        graph = graph_of(
            arcs.where(isnull(changed) | may_improve).select(
                "src_id", "dst_id", *edge_cols
            )
        )
        frontier = state.where(changed)


def compute_laundering_distance(graph: Graph) -> DataFrame:
    """Compute each account's shortest distance in ``hops`` from any account on a labelled edge.

    ``nearest_source`` is the closest such account, with ties broken by the smallest account id.
    """
    seeds = graph.vertices.where("on_labelled_edge").select(
        "id", lit(0).alias("hops"), col("account_id").alias("nearest_source")
    )
    nearest = F.min(
        struct((col("hops") + (~is_own()).cast("int")).alias("hops"), "nearest_source")
    )
    agg_exprs = [
        nearest["hops"].alias("hops"),
        nearest["nearest_source"].alias("nearest_source"),
        (~bool_or(is_own())).alias("changed"),
    ]
    return graph.named(
        _propagate_frontier(
            graph, [], seeds, agg_exprs, may_pass=lit(True), may_improve=lit(False)
        ),
        "left",
    )


def trace_funds(clean_transfers: DataFrame) -> DataFrame:
    """Find the accounts reachable from labelled transfers along paths with strictly increasing timestamps.

    ``reached_at`` is the earliest arrival time, and ``is_direct`` is true if a labelled transfer arrived at that time.
    Only the earliest arrival is propagated, since it permits every onward transfer that a later arrival would.
    """
    graph = build_account_graph(
        account_edges(clean_transfers.where(col("ts").isNotNull()), "ts")
    )
    seeds = (
        graph.edges.where(col("any_laundering") == 1)
        .groupBy(col("dst_id").alias("id"))
        .agg(F.min("ts").alias("reached_at"), lit(True).alias("is_direct"))
    )
    is_self_loop = is_own()
    earliest = F.min(when(is_self_loop, col("reached_at")).otherwise(col("ts")))
    unchanged = earliest.eqNullSafe(F.min(when(is_self_loop, col("reached_at"))))
    agg_exprs = [
        earliest.alias("reached_at"),
        (unchanged & bool_or(is_self_loop & col("is_direct"))).alias("is_direct"),
        (~unchanged).alias("changed"),
    ]
    ts, reached_at = col("ts"), col("reached_at")
    return graph.named(
        _propagate_frontier(
            graph,
            ["ts"],
            seeds,
            agg_exprs,
            may_pass=ts > reached_at,
            may_improve=ts < reached_at,
        )
    )
