"""Build Merkle trees using time-forward processing (Chiang et al., 1995).

The algorithm needs no node lookups. Each node is labelled by its level and its index in that level, and messages
addressed to it wait in a priority queue ordered by label. In the forward pass, each node sends its digest to its
parent. In the backward pass, each node sends each child the part of the proof from that child to the root.

The priority queue is external: messages are stored in tables, one for every few levels, and Spark's shuffle sorts them
by label. A task loads the messages for one subtree of bounded size into a heap. Messages addressed to nodes outside
that subtree are written back to the tables.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from muletrace.llm.corpus import materialize_table

# One proof step per level, holding the digests of the left siblings and of the right siblings.
PROOF_SCHEMA = "array<struct<before string, after string>>"

_NODE_SCHEMA = "tree long, index long, width long, digest string"
_INHERITED_COLUMNS = ("subroot", "root", "proof")

NodeLabel = tuple[int, int]


class TreeShape(NamedTuple):
    """Each node has up to ``arity`` children, and each task processes subtrees of ``levels`` levels."""

    arity: int
    levels: int

    @property
    def span(self) -> int:
        """The maximum number of leaves in a task's subtree."""
        return self.arity**self.levels

    def height(self, width: int) -> int:
        """Return the height of a subtree whose bottom level has ``width`` nodes across the whole tree."""
        return next(
            (height for height in range(self.levels) if width <= self.arity**height),
            self.levels,
        )


def _hash_subtree(
    nodes: pa.Table, shape: TreeShape
) -> tuple[NodeLabel, str, dict[NodeLabel, list[str]]]:
    """Hash the subtree over ``nodes``, returning its root label, root digest and each internal node's child digests."""
    height = shape.height(nodes["width"][0].as_py())
    child_digests = {}
    leaves = zip(nodes["index"].to_pylist(), nodes["digest"].to_pylist())
    queue = [((1, index // shape.arity), index, digest) for index, digest in leaves]
    heapq.heapify(queue)
    while (label := queue[0][0])[0] <= height:
        children = child_digests[label] = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        level, index = label
        digest = sha256("".join(children).encode()).hexdigest()
        heapq.heappush(queue, ((level + 1, index // shape.arity), index, digest))
    [(_, index, digest)] = queue
    return (height, index), digest, child_digests


def _compute_subtree_root(nodes: pa.Table, shape: TreeShape) -> pa.Table:
    (_, index), digest, _ = _hash_subtree(nodes, shape)
    width = -(-nodes["width"][0].as_py() // shape.span)
    return pa.table(
        {
            "tree": nodes["tree"][:1],
            "index": [index],
            "width": [width],
            "digest": [digest],
        }
    )


def _propagate_proofs(
    nodes: pa.Table, root_message: pa.Table, shape: TreeShape
) -> pa.Table:
    """Add proofs to ``nodes``, given the single ``root_message`` addressed to the root of their subtree."""
    (height, root_index), _, child_digests = _hash_subtree(nodes, shape)
    queue = [(-height, -root_index, root_message["proof"][0].as_py())]
    proofs = []
    while queue:
        neg_level, neg_index, proof_suffix = heapq.heappop(queue)
        if neg_level == 0:
            proofs.append(proof_suffix)
            continue
        children = child_digests[-neg_level, -neg_index]
        for position in range(len(children)):
            step = {
                "before": "".join(children[:position]),
                "after": "".join(children[position + 1 :]),
            }
            heapq.heappush(
                queue,
                (
                    neg_level + 1,
                    neg_index * shape.arity - position,
                    [step, *proof_suffix],
                ),
            )
    result = nodes.drop_columns("subtree").sort_by([("index", "descending")])
    for name in ("subroot", "root"):
        result = result.append_column(
            name, pa.repeat(root_message[name][0], len(nodes))
        )
    return result.append_column("proof", pa.array(proofs, root_message["proof"].type))


def sweep(
    nodes: DataFrame,
    max_width: int,
    shape: TreeShape,
    annotate_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run both passes over a forest, adding ``subroot``, ``root`` and ``proof`` to its leaf ``nodes``.

    Each node has a ``tree``, a ``digest`` and a zero-based ``index`` below its tree's ``width``, which is at most
    ``max_width``. ``annotate_roots`` receives the root node of every tree and adds the three output columns to them.
    ``nodes`` is read once per pass, so it should be materialized.
    """
    if max_width <= 1:
        return annotate_roots(nodes)
    subtrees = nodes.withColumn("subtree", expr(f"index div {shape.span}")).groupBy(
        "tree", "subtree"
    )
    subtree_roots = materialize_table(
        subtrees.applyInArrow(
            lambda subtree: _compute_subtree_root(subtree, shape), _NODE_SCHEMA
        ),
        "digests",
    )
    roots_with_proofs = sweep(
        subtree_roots, -(-max_width // shape.span), shape, annotate_roots
    )
    # Rename the keys to avoid ambiguous columns, since one side of the cogroup is derived from the other.
    messages = roots_with_proofs.select("tree", "index", *_INHERITED_COLUMNS).toDF(
        "to_tree", "to_subtree", *_INHERITED_COLUMNS
    )
    schema = StructType(
        [
            *nodes.schema,
            *StructType.fromDDL(f"subroot string, root string, proof {PROOF_SCHEMA}"),
        ]
    )
    return subtrees.cogroup(messages.groupBy("to_tree", "to_subtree")).applyInArrow(
        lambda subtree, message: _propagate_proofs(subtree, message, shape),
        schema.toNullable(),
    )
