"""Code lengths under context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of its byte, has a tree of
contexts: the last 0, 1, ... ``depth`` bytes. Each node holds the Krichevsky-Trofimov (KT) estimate of its observed
bits, and its weighted probability is the mean of that estimate and the product of its children's weighted
probabilities. A bit is predicted by mixing the estimates of all depths, each weighted by the posterior probability
that the context ends at that depth.

The estimates depend only on counts, not on the order of the data, so training is a single count of byte n-grams. A
context with too many n-grams for one task is recursively split on the next context byte until every subtree fits.
Those subtrees are independent, so their weights are computed in separate tasks. The weights of the split contexts
above them are computed level by level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, shiftright, when

from muletrace.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from muletrace.llm.corpus import repartition_small_input, materialize_table
from muletrace.llm.counts import count_keys, sum_per_document
from muletrace.llm.text import Texts, select_id_and_text
from muletrace.sources.literal import create_literal_df

_NODE_SCHEMA = "name long, zeros double, ones double, log_weighted double"
_SPACE, _END = 0x20, 0x0A
_SMALL_LOG_GAMMAS = np.array(
    [0.0, *(math.lgamma(halves / 2) for halves in range(1, 128))]
)


def _extract_ngram_keys(depth: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram key per encoded byte, and the offsets of each text's keys.

    A key packs the byte above its ``depth`` context bytes, with the most recent context byte most significant.
    A text is encoded as its lowercased words, each followed by one space, and then an end marker. The context before
    its first byte is padded with end markers.
    """
    words = texts.words
    encoded_lengths = segment_sums(words.lengths + 1, words.offsets) + 1
    text_offsets = lengths_to_offsets(encoded_lengths + depth)
    word_starts = (
        lengths_to_offsets(words.lengths + 1)[:-1]
        + offsets_to_segment_ids(words.offsets) * (depth + 1)
        + depth
    )
    stream = np.full(text_offsets[-1] + 8, _END, np.uint8)
    stream[concat_ranges(word_starts, words.lengths)] = texts.lowered[:-8][
        texts.in_word
    ]
    stream[word_starts + words.lengths] = _SPACE
    windows = np.ndarray(text_offsets[-1], "<u8", stream, strides=(1,))[
        concat_ranges(text_offsets[:-1], encoded_lengths)
    ]
    return (windows & np.uint64((1 << 8 * (depth + 1)) - 1)).view(
        np.int64
    ), lengths_to_offsets(encoded_lengths)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, by table lookup if small and Stirling's series otherwise."""
    series = (
        (x - 0.5) * np.log(x)
        - x
        + 0.5 * math.log(2 * math.pi)
        + (1 / 12 - 1 / (360 * x * x)) / x
    )
    return np.where(
        x < 64, _SMALL_LOG_GAMMAS[np.minimum(2 * x, 127).astype(np.int64)], series
    )


class _Nodes(NamedTuple):
    """The nodes at one depth, sorted by ``name``: an ID packing a decision and its context, most recent byte first."""

    name: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray

    def log_estimate(self) -> np.ndarray:
        """Return the KT log probability of the bits observed at each node."""
        log_numerator = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        return (
            log_numerator - _log_gamma(self.zeros + self.ones + 1.0) - math.log(math.pi)
        )

    def predict(self, node_idx: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Return the KT probability that the next bit at ``node_idx`` is ``bit``."""
        return (np.where(bit, self.ones[node_idx], self.zeros[node_idx]) + 0.5) / (
            self.zeros[node_idx] + self.ones[node_idx] + 1.0
        )

    def summed(self, group_ids: np.ndarray) -> tuple[_Nodes, np.ndarray]:
        """Sum nodes by the sorted ``group_ids``. Return the aggregated nodes and each input node's group index."""
        offsets = find_run_offsets(group_ids)
        return _Nodes(
            group_ids[offsets[:-1]],
            *(segment_sums(column, offsets) for column in self[1:]),
        ), offsets_to_segment_ids(offsets)

    def weighted(self) -> tuple[_Nodes, np.ndarray]:
        """Convert child sums to weighted parent nodes. Also return the posterior that the context ends at each."""
        log_kt = self.log_estimate()
        log_total = np.logaddexp(log_kt, self.log_weighted)
        return self._replace(log_weighted=log_total - math.log(2)), np.exp(
            log_kt - log_total
        )


def _get_bit_decisions(
    ngrams: pa.Table, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node ID and bit value at ``bit_index`` of each n-gram's last byte."""
    keys = ngrams["key"].to_numpy()
    symbol = keys >> 8 * depth
    context = keys & (1 << 8 * depth) - 1
    return (
        symbol | 256
    ) >> 8 - bit_index << 8 * depth | context, symbol >> 7 - bit_index & 1


def _compute_subtree_weights(
    ngrams: pa.Table, leaf_ids: np.ndarray, bit: np.ndarray, num_levels: int
) -> tuple[_Nodes, np.ndarray]:
    """Return the subtree roots ``num_levels`` above ``leaf_ids``, and each ``bit``'s probability under its subtree."""
    order = np.argsort(leaf_ids)
    counts = ngrams["trained"].to_numpy().astype(np.float64)
    observations = _Nodes(
        leaf_ids[order],
        (counts * (1 - bit))[order],
        (counts * bit)[order],
        np.zeros(len(leaf_ids)),
    )
    nodes, leaf_idx = observations.summed(observations.name)
    nodes = nodes._replace(log_weighted=nodes.log_estimate())
    node_idx = np.empty_like(leaf_idx)
    node_idx[order] = leaf_idx
    probability = nodes.predict(node_idx, bit)
    for _ in range(num_levels):
        nodes, parent_idx = nodes.summed(nodes.name >> 8)
        (nodes, stop_prob), node_idx = nodes.weighted(), parent_idx[node_idx]
        probability += stop_prob[node_idx] * (
            nodes.predict(node_idx, bit) - probability
        )
    return nodes, probability


def _compute_parent_contributions(depth: int, ngrams: pa.Table) -> pa.Table:
    """Compute a shard's partial sums for the nodes of its parent split context, which is ``level`` bytes long."""
    level = ngrams["level"][0].as_py()
    roots = (
        _compute_subtree_weights(
            ngrams, *_get_bit_decisions(ngrams, depth, bit_index), depth - level - 1
        )[0]
        for bit_index in range(8)
    )
    contributions = pa.concat_tables(
        pa.table(nodes.summed(nodes.name >> 8)[0]._asdict()) for nodes in roots
    )
    return contributions.append_column("level", pa.repeat(level, len(contributions)))


def _compute_split_context_weights(
    contributions: DataFrame, num_levels: int
) -> DataFrame:
    """Return all split-context nodes with their ``level`` and ``stop``, the posterior that the context ends there."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, stop_prob = _Nodes(
                *(column.to_numpy() for column in batch.columns)
            ).weighted()
            yield pa.record_batch(nodes._asdict() | {"stop": stop_prob})

    weighted_levels = []
    for level in reversed(range(num_levels)):
        children = contributions.where(col("level") == level).select(*_Nodes._fields)
        if weighted_levels:
            children = children.union(
                weighted_levels[-1].select(shiftright("name", 8), *_Nodes._fields[1:])
            )
        nodes = (
            children.groupBy("name")
            .sum(*_Nodes._fields[1:])
            .mapInArrow(compute_weights, f"{_NODE_SCHEMA}, stop double")
        )
        weighted_levels.append(
            materialize_table(nodes.withColumn("level", lit(level)), "contexts")
        )
    return reduce(DataFrame.union, weighted_levels)


def _compute_code_lengths(
    depth: int, ngrams: pa.Table, ancestors: pa.Table
) -> pa.Table:
    """Compute the code lengths (``bits``) of a shard's n-grams, given its split-context ``ancestors``."""
    level, ancestors, code_lengths = (
        ngrams["level"][0].as_py(),
        ancestors.sort_by("name"),
        np.zeros(len(ngrams)),
    )
    # Longer contexts have larger node IDs, so one binary search covers the nodes of all levels.
    nodes = _Nodes(*(ancestors[field].to_numpy() for field in _Nodes._fields))
    stop_prob = ancestors["stop"].to_numpy()
    for bit_index in range(8):
        leaf_ids, bit = _get_bit_decisions(ngrams, depth, bit_index)
        _, probability = _compute_subtree_weights(
            ngrams, leaf_ids, bit, depth - level - 1
        )
        for dropped_bytes in range(depth - level, depth + 1):
            node_idx = np.searchsorted(nodes.name, leaf_ids >> 8 * dropped_bytes)
            probability += stop_prob[node_idx] * (
                nodes.predict(node_idx, bit) - probability
            )
        code_lengths -= np.log2(probability)
    return (
        ngrams.select(["key", "count"])
        .append_column("bits", pa.array(code_lengths))
        .filter(ngrams["count"].to_numpy() > 0)
    )


def _context_prefix(depth: int, length: int) -> Column:
    """Extract the most recent ``length`` context bytes from the ``key`` column."""
    return shiftright("key", 8 * (depth - length)).bitwiseAND((1 << 8 * length) - 1)


def shard_subtrees(
    ngrams: DataFrame, depth: int, ngrams_per_shard: int
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return ``ngrams`` with ``shard`` and ``level`` columns added, and a list of all (shard, level) pairs.

    A shard is a contiguous range of sibling subtrees under one split context of ``level`` bytes, identified by its
    first leaf. It has fewer than ``2 * ngrams_per_shard`` n-grams. Only one row per shard and per split context is
    collected to the driver.
    """
    shards, split_contexts = [], [0]
    for level in range(depth):
        children = ngrams.where(
            _context_prefix(depth, level).isin(split_contexts)
        ).groupBy(_context_prefix(depth, level + 1).alias("child"))
        is_heavy = (col("count") > ngrams_per_shard).alias("is_heavy")
        parent = shiftright("child", 8)
        preceding_count = F.sum("count").over(
            Window.partitionBy(parent, is_heavy).orderBy("child")
        ) - col("count")
        run_id = when(is_heavy, col("child")).otherwise(
            floor(preceding_count / ngrams_per_shard)
        )
        runs = (
            children.count()
            .withColumn("run", run_id)
            .groupBy(parent, is_heavy, "run")
            .min("child")
            .collect()
        )
        shards += [
            (first_child << 8 * (depth - level - 1), level)
            for _, heavy, _, first_child in runs
            if not heavy
        ]
        if not (
            split_contexts := [
                first_child for _, heavy, _, first_child in runs if heavy
            ]
        ):
            break
    shard_starts = [
        np.array(
            sorted(start for start, shard_level in shards if shard_level == level),
            np.int64,
        )
        for level in range(depth)
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context = batch["key"].to_numpy() & (1 << 8 * depth) - 1
            shard_ids, levels = np.zeros((2, len(context)), np.int64)
            for level in np.flatnonzero(list(map(len, shard_starts))):
                start = shard_starts[level][
                    np.searchsorted(shard_starts[level], context, "right") - 1
                ]
                prefix_matches = (start ^ context) >> 8 * (depth - level) == 0
                shard_ids[prefix_matches], levels[prefix_matches] = (
                    start[prefix_matches],
                    level,
                )
            yield batch.append_column("shard", pa.array(shard_ids)).append_column(
                "level", pa.array(levels)
            )

    return (
        ngrams.mapInArrow(
            assign_shards, f"{ngrams.schema.toDDL()}, shard long, level long"
        ),
        shards,
    )


@dataclass(frozen=True)
class ContextTree:
    """A trained model: the ``count`` of each n-gram ``key``. Write ``counts`` to save it; add counts to update it."""

    counts: DataFrame
    depth: int

    @classmethod
    def fit(cls, training_df: DataFrame, depth: int = 5) -> ContextTree:
        """Count the byte n-grams in the ``text`` column. A model fitted on no rows assigns 8 bits to each byte."""
        if not 1 <= depth <= 6:
            raise ValueError("The depth must be from 1 to 6 bytes.")
        return cls(
            materialize_table(
                count_keys(
                    repartition_small_input(training_df),
                    partial(_extract_ngram_keys, depth),
                ),
                "grams",
            ),
            depth,
        )

    def _code_table(self, query_counts: DataFrame, ngrams_per_shard: int) -> DataFrame:
        """Return the n-grams in ``query_counts`` with ``bits``, the code length of each one's last byte."""
        depth = self.depth
        spark = query_counts.sparkSession
        combined_counts = query_counts.unionByName(
            self.counts.withColumnRenamed("count", "trained"), allowMissingColumns=True
        )
        totals = combined_counts.groupBy("key").agg(
            F.sum("count").alias("count"), F.sum("trained").alias("trained")
        )
        ngrams, shards = shard_subtrees(
            materialize_table(totals.fillna(0), "grams"), depth, ngrams_per_shard
        )
        ngrams = ngrams.groupBy("shard")

        contributions = ngrams.applyInArrow(
            lambda shard: _compute_parent_contributions(depth, shard),
            f"{_NODE_SCHEMA}, level long",
        )
        nodes = _compute_split_context_weights(
            materialize_table(contributions, "shares"),
            1 + max((level for _, level in shards), default=0),
        )
        ancestor_keys = [
            (shard_id, prefix_len, shard_id >> 8 * (depth - prefix_len))
            for shard_id, level in shards
            for prefix_len in range(level + 1)
        ]
        ancestors = nodes.withColumn("context", expr("name % shiftleft(1L, 8 * level)"))
        ancestors = ancestors.join(
            create_literal_df(
                spark, ancestor_keys, "below long, level int, context long"
            ),
            ["level", "context"],
        )
        code_lengths = ngrams.cogroup(ancestors.groupBy("below")).applyInArrow(
            lambda shard, shard_ancestors: _compute_code_lengths(
                depth, shard, shard_ancestors
            ),
            "key long, count long, bits double",
        )
        return materialize_table(code_lengths, "code")

    def score(
        self,
        docs: DataFrame,
        max_broadcast_rows: int = 1_000_000,
        ngrams_per_shard: int = 100_000,
        beyond_training: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``doc_id``, encoded ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability`` for each row.

        Scoring does not update the model. A null or blank text is encoded as just the end marker, and rows with
        duplicate or null IDs are scored like any other. At most ``max_broadcast_rows`` n-grams are broadcast, and a
        task holds fewer than ``2 * ngrams_per_shard``. If ``docs`` consists of the training texts plus additional
        ones, pass the additional ones as ``beyond_training`` to avoid recounting the training texts.
        """
        if ngrams_per_shard < 256:
            raise ValueError(
                "A shard must have room for the 256 bytes that can follow one context."
            )
        texts = select_id_and_text(repartition_small_input(docs))
        extract_keys = partial(_extract_ngram_keys, self.depth)
        if beyond_training is None:
            query_counts = count_keys(texts, extract_keys)
        else:
            query_counts = self.counts.union(
                count_keys(repartition_small_input(beyond_training), extract_keys)
            )
        totals = sum_per_document(
            texts,
            extract_keys,
            self._code_table(query_counts, ngrams_per_shard),
            ["bits"],
            max_broadcast_rows,
        )
        return totals.select(
            "doc_id",
            col("keys").alias("n_bytes"),
            "bits",
            (col("bits") / col("keys")).alias("bits_per_byte"),
            (-math.log10(2) * col("bits")).alias("log10_probability"),
        )
