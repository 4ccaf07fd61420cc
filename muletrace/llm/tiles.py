"""Search cells of candidate documents in tiles of bounded size.

A cell can be arbitrarily large. Large cells are hash-partitioned into parts, and each pair of parts is a tile. Members
already known to match form a group and need no comparison, so no tiles are generated among the parts of a cell's
largest group. The cost of a cell of near-duplicates is therefore its member count times the number of members outside
that group, which is zero if the cell has only one group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from muletrace.operators.joins import lookup


def assign_tile_parts(cell_members: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``doc_id`` in a ``cell`` its ``part`` and the number of ``parts`` it must be compared with.

    Each row has a ``group`` and a ``weight``, and a tile's total weight is about ``capacity``. Cells with only one
    group are dropped.
    """
    group_stats = cell_members.groupBy("cell", "group").agg(
        F.sum("weight").alias("load"), count("*").alias("members")
    )
    cell_stats = group_stats.groupBy("cell").agg(
        F.max(struct("load", "members", "group")).alias("main"),
        F.sum("load").alias("load"),
        F.sum("members").alias("members"),
    )

    def count_parts(load: Column, num_members: Column) -> Column:
        return least(ceil(load * 2 / capacity), num_members)

    fits_in_tile = col("load") <= capacity
    num_other_members = col("members") - col("main.members")
    layouts = cell_stats.where(num_other_members > 0).select(
        "cell",
        when(~fits_in_tile, col("main.group")).alias("main_group"),
        when(fits_in_tile, 0)
        .otherwise(count_parts(col("main.load"), col("main.members")))
        .alias("main_parts"),
        when(fits_in_tile, 1)
        .otherwise(count_parts(col("load") - col("main.load"), num_other_members))
        .alias("other_parts"),
    )
    is_main = col("group") == col("main_group")
    doc_hash = xxhash64("doc_id")
    other_parts = col("other_parts")
    return lookup(cell_members, layouts, "cell").select(
        *cell_members.drop("weight").columns,
        when(is_main, other_parts + pmod(doc_hash, "main_parts"))
        .otherwise(pmod(doc_hash, other_parts))
        .alias("part"),
        when(is_main, other_parts)
        .otherwise(other_parts + col("main_parts"))
        .alias("parts"),
    )


def search_tiles(
    members: DataFrame, search: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``search`` on every tile. ``members`` is the output of :func:`assign_tile_parts` plus any search inputs."""
    return (
        members.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
        )
        .groupBy("cell", "low_part", "high_part")
        .applyInArrow(lambda tile: search(tile), schema)
    )


class DisjointSetForest:
    """A union-find structure over the members of one tile. Each group starts as its own set."""

    def __init__(self, tile: pa.Table):
        self._names, self.groups = np.unique(
            tile["group"].to_numpy(), return_inverse=True
        )
        self.trees = self.groups.copy()
        self._parts = tile["part"].to_numpy()
        self._is_diagonal = tile["low_part"][0] == tile["high_part"][0]

    def strangers(self, member: int, set_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the earlier members that ``member`` must be compared with in this tile.

        ``set_ids`` is ``groups``, or ``trees`` to also skip members that have already been merged with it.
        """
        in_other_set = set_ids[:member] != set_ids[member]
        return (
            in_other_set
            if self._is_diagonal
            else in_other_set & (self._parts[:member] != self._parts[member])
        )

    def join(self, member: int, matches: np.ndarray) -> None:
        """Merge the sets containing ``member`` and its ``matches``."""
        if len(matches):
            is_merged = np.zeros(len(self._names), bool)
            is_merged[self.trees[matches]] = is_merged[self.trees[member]] = True
            self.trees[is_merged[self.trees]] = is_merged.argmax()

    def links(self) -> pa.Table:
        """Return an edge from each group (``high``) to the lowest group ID in its set (``low``), omitting self-loops."""
        roots = np.empty_like(self._names)
        roots[self.groups] = self._names[self.trees]
        return pa.table({"high": self._names, "low": roots}).filter(roots < self._names)
