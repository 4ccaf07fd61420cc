"""Assign node IDs in a trie that is too large for one machine.

The words under a node are contiguous in sorted order, so the trie is partitioned into equal-sized blocks of words,
regardless of prefix skew. Any node that spans multiple blocks lies on the path of some block's first word. These few
boundary words are processed first as a separate trie, and each block reuses the node IDs on its two boundaries.

A node ID encodes the node's depth and the ID of one word under it, so IDs are exact and, unlike hashes, never collide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from muletrace.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from muletrace.llm.corpus import materialize_table

ROOT = 0

_PATHS_SCHEMA = "rank long, word_id long, word string, path array<long>"


def _common_prefix_lengths(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) of each word and the previous word."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[1:], lengths[:-1])
    is_mismatch = (
        code_points[concat_ranges(offsets[1:-1], lcp)]
        != code_points[concat_ranges(offsets[:-2], lcp)]
    )
    np.minimum.at(
        lcp,
        offsets_to_segment_ids(lengths_to_offsets(lcp))[is_mismatch],
        concat_ranges(0, lcp)[is_mismatch],
    )
    return np.append(0, lcp)


def _assign_block_paths(
    block: pa.Table, max_word_length: int, whole_paths: bool
) -> pa.Table:
    """Compute the ``path`` of each word in a block. Boundary words already have their paths."""
    block = block.sort_by("rank")
    lengths = pc.utf8_length(block["word"]).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    is_boundary = block["path"].is_valid().to_numpy()
    lcp = _common_prefix_lengths(
        np.frombuffer("".join(block["word"].to_pylist()).encode("utf-32-le"), "<u4"),
        offsets,
    )

    # At each depth, a word either starts a new node or shares the previous word's node.
    word_indices = offsets_to_segment_ids(offsets)
    depths = concat_ranges(1, lengths)
    depth_order = np.argsort(depths, kind="stable")
    is_new_node = (depths > lcp[word_indices])[depth_order]
    node_indices = np.empty_like(depth_order)
    node_indices[depth_order] = np.cumsum(is_new_node) - 1
    node_ids = (block["word_id"].to_numpy()[word_indices] * max_word_length + depths)[
        depth_order
    ][is_new_node]
    node_ids[node_indices[is_boundary[word_indices]]] = flatten_list_array(
        block["path"].drop_null()
    )[0]

    path_lengths = np.where(
        is_boundary | whole_paths, lengths, np.maximum(lcp, np.append(lcp[1:], 0))
    )
    paths = to_list_array(
        node_ids[node_indices[concat_ranges(offsets[:-1], path_lengths)]],
        lengths_to_offsets(path_lengths),
    )
    return (
        block.select(["rank", "word_id", "word"])
        .append_column("path", paths)
        .filter(block["is_own"])
    )


def with_trie_paths(
    ranked: DataFrame,
    num_words: int,
    max_word_length: int,
    block_words: int = 50_000,
    whole_paths: bool = False,
) -> DataFrame:
    """Add a ``path`` with the node IDs of each word's prefixes of length 1, 2, ... The empty prefix is ``ROOT``.

    ``ranked`` must contain ``num_words`` distinct, non-empty ``word`` values of at most ``max_word_length`` code points,
    each with its zero-based ``rank`` in sorted order and a unique ``word_id`` below ``num_words``. Unless
    ``whole_paths`` is set, a path may be truncated after the last node it shares with another word.
    """
    if block_words < 2 or num_words * max_word_length >= 2**63:
        raise ValueError(
            "A block needs two words at least, and the node numbers must fit in 64 bits."
        )
    words = ranked.select(
        "rank", "word_id", "word", expr(f"rank div {block_words}").alias("block")
    )
    block_rows = words.withColumns(
        {"path": lit(None).cast("array<long>"), "is_own": lit(True)}
    )
    if num_words > block_words:
        is_block_start = col("rank") % block_words == 0
        first_words = words.where(is_block_start).withColumn("rank", col("block"))
        first_words = materialize_table(
            with_trie_paths(
                first_words,
                -(-num_words // block_words),
                max_word_length,
                block_words,
                whole_paths=True,
            ),
            "borders",
        )
        boundaries = first_words.withColumn(
            "block", explode(array("rank", col("rank") - 1))
        ).where("block >= 0")
        boundaries = boundaries.withColumns(
            {"is_own": col("block") == col("rank"), "rank": col("rank") * block_words}
        )
        block_rows = block_rows.where(~is_block_start).unionByName(boundaries)
    return block_rows.groupBy("block").applyInArrow(
        lambda block: _assign_block_paths(block, max_word_length, whole_paths),
        _PATHS_SCHEMA,
    )
