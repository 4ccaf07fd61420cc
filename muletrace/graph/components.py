"""Weakly and strongly connected components using minimum-label propagation."""

from __future__ import annotations

import math
from collections.abc import Mapping
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    shiftleft,
    stack,
)

from muletrace.errors import NotConvergedError
from muletrace.graph.blocks import GraphBlock, Columns, Exchange
from muletrace.graph.layout import ID_BITS, Graph, build_account_graph, graph_of
from muletrace.graph.relay import BlockMessageRouter
from muletrace.operators.joins import lookup, prefilter_by_keys, with_group_totals
from muletrace.sources.scratch import materialize

_STEPS_PER_SWEEP = 6
_SWEEPS_BEFORE_SHORTCUTS = 4

# A label holds the id of its origin vertex in the low bits and an optional priority in the high bits.
_ID_MASK = (1 << ID_BITS) - 1
_NO_LABEL = (1 << 63) - 1


def _add_shortcut_edges(
    graph: Graph, state: DataFrame, from_label: str, to_label: str
) -> Graph:
    """Add shortcut edges along label propagation paths to shorten long chains without changing reachability.

    Each call shrinks a chain by a factor of roughly the number of steps run, so n vertices need about log n sweeps.
    The global minimum label is never replaced, so the many vertices that already have it need no shortcut.
    """
    min_label = state.agg(F.min(from_label)).first()[0]
    upstream_id, downstream_id = (
        col(label).bitwiseAND(_ID_MASK) for label in (from_label, to_label)
    )
    shortcuts = (
        state.where(greatest(from_label, to_label) != min_label)
        .select(
            stack(
                lit(3),
                upstream_id,
                "id",
                "id",
                downstream_id,
                upstream_id,
                downstream_id,
            ).alias("src_id", "dst_id")
        )
        .where(col("src_id") != col("dst_id"))
    )
    return graph_of(graph.edges.select("src_id", "dst_id").union(shortcuts.distinct()))


def _build_label_exchange(directions: Mapping[str, bool | None]) -> Exchange:
    """Build one propagation step, in which ``changed`` vertices send their labels to their neighbours."""

    def min_by_receiver(
        size: int, receivers: np.ndarray, labels: np.ndarray, mask: np.ndarray | bool
    ) -> np.ndarray:
        min_labels = np.full(size, _NO_LABEL)
        np.minimum.at(min_labels, receivers, np.where(mask, labels, _NO_LABEL))
        return min_labels

    def send_labels(block: GraphBlock, state: Columns) -> list[tuple]:
        messages_by_column = []
        for name, forward in directions.items():
            mask = forward is None or block.forward[block.spokes] == forward
            hub_labels = min_by_receiver(
                len(block.hubs),
                block.spoke_hubs,
                state[name][block.near[block.spokes]],
                mask,
            )
            messages_by_column.append(
                [
                    (update, hub_labels)
                    for update in block.tell(state[name], state["changed"], forward)
                ]
            )
        return list(zip(*messages_by_column))

    def receive_labels(
        block: GraphBlock, state: Columns, messages: list[tuple]
    ) -> Columns:
        new_state = state | {"changed": np.zeros(len(block.ids), bool)}
        for (name, forward), column_messages in zip(directions.items(), zip(*messages)):
            updates, hub_labels = zip(*column_messages)
            mask = forward is None or block.forward != forward
            min_labels = min_by_receiver(
                len(block.ids),
                block.near,
                block.hear(updates, _NO_LABEL)[block.far],
                mask,
            )
            min_labels = block.with_hubs(min_labels, np.min(hub_labels, axis=0))
            should_update = state["present"] & (min_labels < state[name])
            new_state[name] = np.where(should_update, min_labels, state[name])
            new_state["changed"] |= should_update
        return new_state

    return Exchange(send_labels, receive_labels)


def _propagate_min_labels(
    graph: Graph,
    state: DataFrame,
    directions: Mapping[str, bool | None],
    max_sweeps: float,
) -> DataFrame:
    """Assign each vertex in ``state`` the minimum labels that reach it through vertices in ``state``.

    ``directions`` maps each label column to its propagation direction: forward (``True``), backward (``False``) or
    both (``None``). The first column must propagate at least forward, and the last at least backward.
    """
    label_columns = list(directions)
    sweep = [_build_label_exchange(directions)] * _STEPS_PER_SWEEP
    state = state.withColumn("changed", lit(True))
    sweeps_left = max_sweeps
    while True:
        sweeps = min(sweeps_left, _SWEEPS_BEFORE_SHORTCUTS)
        with BlockMessageRouter.two_way(graph) as router:
            state, converged = router.iterate(
                state,
                sweep,
                itemgetter("changed"),
                sweeps,
                keep=[*directions, "changed"],
            )
        if converged:
            return state.drop("changed")
        sweeps_left -= sweeps
        if not sweeps_left:
            raise NotConvergedError(max_sweeps)
        graph = _add_shortcut_edges(graph, state, label_columns[0], label_columns[-1])


def weak_components(graph: Graph, max_sweeps: float = math.inf) -> DataFrame:
    """Return each vertex's ``id`` and ``wcc_id``, the smallest id reachable when edge direction is ignored."""
    initial_state = graph.vertices.select("id", col("id").alias("wcc_id"))
    return _propagate_min_labels(graph, initial_state, {"wcc_id": None}, max_sweeps)


def strong_components(
    graph: Graph, max_sweeps: float = math.inf, sparse: bool = False
) -> DataFrame:
    """Return ``id`` and ``scc_id`` per vertex. Vertices share an ``scc_id`` if and only if mutually reachable.

    In each pass, every vertex with both incoming and outgoing edges finds its best upstream and downstream pivots.
    If they match, the vertex belongs to that pivot's component. An edge whose endpoints differ on either pivot cannot
    be on a cycle and is dropped, so the remaining graph decomposes quickly. High-degree vertices are preferred as
    pivots, which removes the giant component in the first pass. ``max_sweeps`` applies to each pass.

    With ``sparse``, the result may omit singleton components, whose ``scc_id`` equals their ``id``.
    """
    degree_product = col("in_degree").cast("double") * col("out_degree")
    label = shiftleft(126 - floor(log2(degree_product)), ID_BITS).bitwiseOR(col("id"))
    directions = {"upstream": True, "downstream": False}
    pivots_match = col("upstream") == col("downstream")

    assignments = graph.vertices.select("id", col("id").alias("scc_id")).limit(0)
    remaining = graph
    while remaining.edge_count:
        initial_state = remaining.vertices.where(degree_product > 0).select(
            "id", *(label.alias(name) for name in directions)
        )
        pivots = _propagate_min_labels(remaining, initial_state, directions, max_sweeps)
        assignments = assignments.union(
            pivots.where(pivots_match).select(
                "id", col("upstream").bitwiseAND(_ID_MASK)
            )
        )
        senders, receivers = (
            pivots.where(~pivots_match).withColumnRenamed("id", endpoint)
            for endpoint in ("src_id", "dst_id")
        )
        candidate_edges = prefilter_by_keys(
            remaining.edges, senders.select("src_id"), "src_id", "dst_id"
        )
        unresolved_edges = lookup(
            lookup(candidate_edges, senders, "src_id"),
            receivers,
            ["dst_id", *directions],
            "left_semi",
        )
        remaining = graph_of(
            unresolved_edges.select("src_id", "dst_id"), degree_product > 0
        )
    if sparse:
        return assignments
    return graph.vertices.join(assignments, "id", "left").select(
        "id", coalesce("scc_id", "id").alias("scc_id")
    )


def add_group_summary(members: DataFrame, group: str, size: str) -> DataFrame:
    """Replace the ``group`` id column with the group's ``first_account`` and a member count named by ``size``."""
    return with_group_totals(
        members, group, first_account=F.min("account_id"), **{size: count("*")}
    ).drop(group)


def merge_weak_components(existing: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update the ``existing`` components (``account_id``, ``first_account``) with ``new_edges``.

    Each existing component is contracted to one vertex, so the old edges are not needed and the iteration runs on a
    graph the size of the new batch. The result also includes each account's ``old_first_account`` and the number of
    previous components that make up its current one.
    """
    previous = existing.select(
        "account_id", col("first_account").alias("old_first_account")
    )
    for endpoint in ("src", "dst"):
        new_edges = lookup(
            new_edges,
            previous.withColumnRenamed("account_id", endpoint),
            endpoint,
            "left",
        )
        new_edges = new_edges.withColumn(
            endpoint, coalesce("old_first_account", endpoint)
        ).drop("old_first_account")
    graph = build_account_graph(new_edges.where(col("src") != col("dst")))
    merged = add_group_summary(graph.named(weak_components(graph)), "wcc_id", "parts")
    merged = materialize(
        merged.select(col("account_id").alias("part"), "first_account"), "merged"
    )

    accounts = previous.join(
        merged.select(col("part").alias("account_id")), "account_id", "full"
    )
    members = lookup(
        accounts.withColumn("part", coalesce("old_first_account", "account_id")),
        merged,
        "part",
        "left",
    )
    members = members.withColumn("first_account", coalesce("first_account", "part"))
    old_component_count = count_if(col("account_id") == col("old_first_account"))
    with_counts = with_group_totals(
        members,
        "first_account",
        wcc_size=count("*"),
        merged_components=old_component_count,
    )
    return with_counts.select(
        "account_id",
        "first_account",
        "wcc_size",
        "old_first_account",
        "merged_components",
    )
