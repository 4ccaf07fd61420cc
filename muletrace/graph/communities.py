"""Community detection using weighted label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from itertools import count
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, nvl

from muletrace.errors import NotConvergedError
from muletrace.graph.blocks import GraphBlock, Columns, Exchange
from muletrace.graph.draws import hash_priorities, lots
from muletrace.graph.layout import Graph, graph_of
from muletrace.graph.relay import BlockMessageRouter
from muletrace.sources.scratch import materialize, materialize_measured

_STEPS_PER_SWEEP = 4

# After this many steps, each vertex skips one in four updates on average to break oscillations.
_EAGER_STEPS = 16


def _aggregate_votes(votes: np.ndarray) -> np.ndarray:
    """Sum vote weights by vertex and community. The three rows of ``votes`` are vertex, community and weight."""
    votes = votes[:, np.lexsort((votes[1], votes[0]))]
    group_starts = np.flatnonzero(np.diff(votes[:2], prepend=-1).any(axis=0))
    return np.vstack((votes[:2, group_starts], np.add.reduceat(votes[2], group_starts)))


def _select_top_communities(
    votes: np.ndarray, current_labels: np.ndarray
) -> np.ndarray:
    """Return the highest vote total per vertex. Ties prefer its current label, then the largest community id."""
    totals = _aggregate_votes(votes)
    vertices, candidates, weights = totals
    totals = totals[
        :,
        np.lexsort((2 * weights + (candidates == current_labels[vertices]), vertices)),
    ]
    return totals[:, np.diff(vertices, append=-1) != 0]


def _send_label_updates(block: GraphBlock, state: Columns) -> list[tuple]:
    """Send changed labels to neighbours, and partition the votes for hubs across all blocks by community."""
    labels = state["community_id"]
    spokes = block.spokes
    hub_votes = _aggregate_votes(
        np.stack(
            (
                block.spoke_hubs,
                labels[block.near[spokes]],
                block.weights[spokes].astype(int),
            )
        )
    )
    target_blocks = hub_votes[1] % block.count
    return [
        (update, hub_votes[:, target_blocks == index])
        for index, update in enumerate(block.tell(labels, state["moved"]))
    ]


def _recount(block: GraphBlock, state: Columns, messages: list[tuple]) -> Columns:
    """Recompute the ``best`` community where a neighbour's label changed, and this block's hub ``nominees``."""
    updates, hub_votes = zip(*messages)
    previous_labels = state.get("heard", -1)
    neighbour_labels = block.hear(updates, previous_labels)
    is_affected = np.zeros(len(block.ids), bool)
    is_affected[block.near[(neighbour_labels != previous_labels)[block.far]]] = True
    arcs = np.flatnonzero((is_affected & state["free"])[block.near])
    votes = np.stack(
        (
            block.near[arcs],
            neighbour_labels[block.far[arcs]],
            block.weights[arcs].astype(int),
        )
    )
    vertices, top_labels, _ = _select_top_communities(votes, state["community_id"])
    best = state.get("best", state["community_id"]).copy()
    best[vertices] = top_labels
    return state | {
        "heard": neighbour_labels,
        "best": best,
        "nominees": _select_top_communities(
            np.hstack(hub_votes), neighbour_labels[block.hub_places]
        ),
    }


def _broadcast_hub_candidates(block: GraphBlock, state: Columns) -> list[np.ndarray]:
    return [state["nominees"]] * block.count


def _select_hub_communities(
    block: GraphBlock, state: Columns, nominees: list[np.ndarray]
) -> Columns:
    _, top_labels, _ = _select_top_communities(
        np.hstack(nominees), state["heard"][block.hub_places]
    )
    return state | {"best": block.with_hubs(state["best"], top_labels)}


def _run_label_propagation(
    graph: Graph, initial_state: DataFrame, first_step: int, sweeps: float
) -> tuple[DataFrame, bool]:
    """Run sweeps that assign each ``free`` vertex to the community it has the most transfers with.

    Updates are synchronous, so neighbours could swap labels indefinitely. To prevent this, a vertex that has just
    moved may move again only to a community with a lower hash priority, recomputed at each step. Exactly one vertex
    of a swapping pair then moves. Randomly skipping updates breaks longer cycles. All randomness is hash-based.
    """

    def update_labels(block: GraphBlock, state: Columns) -> Columns:
        step = state.get("turn", first_step)
        community = state["community_id"]
        best = state["best"]
        is_unstable = state["free"] & (best != community)
        has_lower_priority = hash_priorities(step, best) < hash_priorities(
            step, community
        )
        should_skip = (step >= _EAGER_STEPS) & (lots(block.ids, step) % 4 == 0)
        should_move = (
            is_unstable & (has_lower_priority | ~state["moved"]) & ~should_skip
        )
        flags = {"moved": should_move, "restless": is_unstable, "turn": step + 1}
        return state | flags | {"community_id": np.where(should_move, best, community)}

    with BlockMessageRouter.two_way(graph) as router:
        vote_exchanges = [
            Exchange(_send_label_updates, _recount),
            Exchange(_broadcast_hub_candidates, _select_hub_communities),
        ]
        *earlier, last = vote_exchanges if router.has_hubs else vote_exchanges[:1]
        step_exchanges = [
            *earlier,
            Exchange(
                last.speak,
                lambda block, *args: update_labels(block, last.listen(block, *args)),
            ),
        ]
        initial_state = initial_state.withColumns(
            {"moved": lit(True), "restless": lit(True)}
        )
        output_columns = ["community_id", "moved", "restless"]
        return router.iterate(
            initial_state,
            step_exchanges * _STEPS_PER_SWEEP,
            itemgetter("restless"),
            sweeps,
            output_columns,
        )


def _get_incident_edges(graph: Graph, vertices: DataFrame) -> DataFrame:
    """Return edges incident to the materialized ``vertices``. No edges are shuffled if the vertex set is small."""
    edges = graph.edges
    senders = vertices.toDF("src_id")
    receivers = vertices.toDF("dst_id")
    incoming_edges = edges.join(receivers, "dst_id", "left_semi").join(
        senders, "src_id", "left_anti"
    )
    return (
        edges.join(senders, "src_id", "left_semi")
        .unionByName(incoming_edges)
        .select("src_id", "dst_id", "tx_count")
    )


def _get_endpoint_ids(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src_id", "dst_id")).alias("id")).distinct()


def communities(
    graph: Graph, max_sweeps: float = 2_500, whole_sweeps: int = 8
) -> DataFrame:
    """Return ``id`` and ``community_id`` per vertex, such that no vertex has more transfers with another community.

    Few labels still change after ``whole_sweeps`` over the full graph, so later sweeps update only a frontier:
    unstable vertices and the neighbours of changed vertices. Each frontier runs to convergence with all other labels
    fixed, and the neighbours of its changed vertices form the next frontier. The result is deterministic for a graph.
    """
    initial_state = graph.vertices.select(
        "id", col("id").alias("community_id"), lit(True).alias("free")
    )
    state, converged = _run_label_propagation(
        graph, initial_state, 0, min(whole_sweeps, max_sweeps)
    )
    labels = state.select("id", "community_id")
    if converged:
        return labels

    affected_ids = _get_endpoint_ids(
        _get_incident_edges(
            graph, materialize(state.where("restless OR moved").select("id"), "moved")
        )
    )
    changes = labels.limit(0).withColumnRenamed("community_id", "new")
    for sweeps in count(whole_sweeps):
        current_labels = labels.join(changes, "id", "left").select(
            "id", nvl("new", "community_id").alias("community_id")
        )
        frontier, metrics = materialize_measured(
            affected_ids, "frontier", vertices=F.count("*")
        )
        if not metrics["vertices"]:
            return current_labels
        if sweeps >= max_sweeps:
            raise NotConvergedError(max_sweeps)
        subgraph = graph_of(_get_incident_edges(graph, frontier))
        old_state = current_labels.join(subgraph.vertices, "id", "left_semi")
        old_state = old_state.join(frontier.withColumn("free", lit(True)), "id", "left")
        old_state = materialize(old_state.fillna({"free": False}), "region")
        new_state, converged = _run_label_propagation(
            subgraph, old_state, sweeps * _STEPS_PER_SWEEP, max_sweeps - sweeps
        )
        if not converged:
            raise NotConvergedError(max_sweeps - sweeps)
        updates = materialize(
            new_state.select(labels.columns).join(
                old_state, labels.columns, "left_anti"
            ),
            "moved",
        )
        changes = materialize(
            changes.join(updates, "id", "left_anti").union(updates), "changes"
        )
        affected_ids = _get_endpoint_ids(
            _get_incident_edges(subgraph, updates.select("id"))
        ).join(frontier, "id", "left_anti")
