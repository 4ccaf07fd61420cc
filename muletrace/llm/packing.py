"""Pack documents into training sequences of several allowed lengths using variable-capacity best-fit bin packing.

Only document sizes are shuffled. Chunks are hash-partitioned into shards of bounded size, so every shard has the same
size distribution and sharding costs about one underfilled sequence per shard. When sources must stay evenly
interleaved, the shards are consecutive windows of the interleaving schedule instead.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from muletrace.llm.corpus import materialize_with_metrics, materialize_table
from muletrace.llm.mixing import interleave
from muletrace.llm.text import split_words_with_whitespace, word_count
from muletrace.operators.joins import lookup

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

Packing = tuple[list[int], list[int], list[int]]

_ROW_KEY = ("doc_id", "version", "copy")
_LAYOUT_SCHEMA = ", ".join(
    f"{name} long"
    for name in ("sequence_id", "capacity", "offset", *_ROW_KEY, "start", "length")
)


def compute_training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention: float = 2**-16,
) -> dict:
    """Return the cost of each sequence length in tokens: fixed overhead + token count + quadratic attention cost."""
    return {length: overhead + length + attention * length**2 for length in lengths}


def _pack_into_bins(
    lengths: Sequence[int], costs: Mapping[int, float], min_open_capacity: int
) -> Packing:
    bins = []
    offsets = []
    bin_loads = []
    open_bins = []
    remaining, candidates = sum(lengths), [
        (size, cost) for size, cost in costs.items() if size >= min_open_capacity
    ]
    for length in lengths:
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (cost / min(size, remaining), size)
                for size, cost in candidates
                if size >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return (
        bins,
        offsets,
        [
            min((cost, size) for size, cost in costs.items() if size >= used)[1]
            for used in bin_loads
        ],
    )


def pack_best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack items in the given order, returning each item's bin and offset and each bin's capacity.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If none fits, a new bin
    is opened at the capacity with the lowest cost per token, counting only the tokens left to pack. Finally, each bin
    is shrunk to the cheapest capacity that holds its contents.

    Some size distributions leave small, cheap bins half empty. Packing is therefore also tried with the smaller
    capacities available only through shrinking, and the cheapest result is returned. It never costs more than best
    fit using only the maximum length.
    """
    trials = (
        _pack_into_bins(lengths, costs, min_open_capacity)
        for min_open_capacity in sorted(costs)
    )
    return min(
        trials, key=lambda packing: sum(costs[capacity] for capacity in packing[2])
    )


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(compute_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    return costs


def _doc_key_columns() -> list[Column]:
    """Return ``doc_id`` and a ``version`` hash that distinguishes different texts with the same id."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def _prepare_doc_sizes(
    docs: DataFrame,
    size: Column | None,
    max_length: int,
    copies_per_task: int,
    *extra_cols: str,
) -> tuple[DataFrame, int]:
    """Return ``_ROW_KEY``, ``size`` and ``extra_cols`` for each row with tokens, plus the total chunk count."""
    size = word_count("text") if size is None else size.cast("long")
    sizes, metrics = materialize_with_metrics(
        docs.groupBy(*_doc_key_columns(), size.alias("size"), *extra_cols).count(),
        "sizes",
        pieces=F.sum(col("count") * ceil(col("size") / max_length)),
        most_copies=F.max("count"),
    )
    last_copy = col("count") - 1
    copy_ranges = sizes.where("size > 0").withColumn(
        "first", explode(sequence(lit(0), last_copy, lit(copies_per_task)))
    )
    if (metrics["most_copies"] or 0) > copies_per_task:
        copy_ranges = copy_ranges.repartition("doc_id", "size", "first")
    rows = copy_ranges.withColumn(
        "copy",
        explode(
            sequence("first", least(col("first") + copies_per_task - 1, last_copy))
        ),
    )
    return rows.select(*_ROW_KEY, "size", *extra_cols), metrics["pieces"] or 0


def _split_spans(spans: DataFrame, max_length: int) -> DataFrame:
    """Split token spans (``begin``, ``end``) into chunks (``start``, ``length``) of at most ``max_length`` tokens."""
    starts = explode(sequence("begin", col("end") - 1, lit(max_length)))
    length = least(col("end") - col("start"), lit(max_length))
    return spans.withColumn("start", starts).withColumn("length", length)


def _pack_shard(
    shard: pa.Table, costs: Mapping[int, float], shard_stride: int, bin_stride: int
) -> pa.Table:
    """Pack a shard with best-fit decreasing, numbering bins in the ``due`` order of their first chunks."""
    shard = shard.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("due", *_ROW_KEY, "start")),
        ]
    )
    bins, offsets, capacities = map(
        np.array, pack_best_fit(shard["length"].to_pylist(), costs)
    )
    bin_order = np.argsort(shard["due"].to_numpy()[offsets == 0], kind="stable")
    sequence_ids = (
        np.argsort(bin_order) * bin_stride + shard["shard"][0].as_py() * shard_stride
    )
    placements = {
        "sequence_id": sequence_ids[bins],
        "capacity": capacities[bins],
        "offset": offsets,
    }
    return pa.table(
        placements | {name: shard[name] for name in (*_ROW_KEY, "start", "length")}
    )


def pack(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    size: Column | None = None,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign every token of ``docs`` to exactly one sequence. ``costs`` maps each allowed length to its cost.

    Each output row places ``length`` tokens of ``doc_id``, beginning at token ``start``, at ``offset`` in sequence
    ``sequence_id``, whose length is ``capacity``. Only documents that exceed the maximum sequence length are split.
    ``size`` is a document's token count and defaults to its word count.

    Null and empty texts produce no rows. Rows with duplicate ids are all packed and are distinguished by ``version``
    (a hash of the text) and ``copy``; a null id is treated like any other. Chunks of equal length are packed in id
    order, so the result is deterministic for a given set of rows.
    """
    costs = _validate_costs(costs)
    doc_sizes, num_chunks = _prepare_doc_sizes(docs, size, max(costs), shard_pieces)
    num_shards = max(1, math.ceil(num_chunks / shard_pieces))
    spans = doc_sizes.withColumns({"begin": lit(0), "due": lit(0)}).withColumnRenamed(
        "size", "end"
    )
    chunks = _split_spans(spans, max(costs)).withColumn(
        "shard", pmod(xxhash64(*_ROW_KEY, "start"), lit(num_shards))
    )
    return chunks.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs, 1, num_shards), _LAYOUT_SCHEMA
    )


def pack_interleaved(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    size: Column | None = None,
    block_size: int = 2048,
    window_slots: int = 256,
) -> DataFrame:
    """Like :func:`pack`, but preserve each ``source``'s overall share across every range of ``sequence_id``.

    Rows follow the schedule from :func:`muletrace.llm.mixing.interleave`, and each window of ``window_slots`` blocks
    is packed independently. Documents are also split at window boundaries. Sequence ids are not contiguous: those of
    window n start at n times the window's token capacity.
    """
    costs, window_tokens = _validate_costs(costs), block_size * window_slots
    doc_sizes, _ = _prepare_doc_sizes(docs, size, max(costs), window_tokens, "source")
    scheduled = interleave(
        doc_sizes.select(struct(*_ROW_KEY).alias("doc_id"), "source", "size"),
        block_size,
    )
    spans = scheduled.groupBy(
        "doc_id", "source", expr(f"slot div {window_slots}").alias("shard")
    ).agg(
        F.min("start").alias("begin"),
        F.max(col("start") + col("length")).alias("end"),
        F.min("slot").alias("first_slot"),
        ((F.max("slot") + 1 - F.min("slot")) / F.sum("length")).alias(
            "slots_per_token"
        ),
    )
    scheduled_slot = col("first_slot") + (col("start") - col("begin")) * col(
        "slots_per_token"
    )
    chunks = _split_spans(spans, max(costs)).select(
        "doc_id.*", "shard", "start", "length", scheduled_slot.alias("due")
    )
    return chunks.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs, window_tokens, 1), _LAYOUT_SCHEMA
    )


def build_packed_sequences(docs: DataFrame, layout: DataFrame) -> DataFrame:
    """Join a word-based ``layout`` to its texts, returning ``capacity``, ``doc_ids`` and ``texts`` per ``sequence_id``.

    Each chunk preserves the whitespace between and after its words. Rows with duplicate ids each use their own text.
    """
    placement = struct("sequence_id", "capacity", "offset", "start", "length")
    doc_placements = layout.groupBy(struct("doc_id", "version").alias("row"), "copy")
    doc_placements = materialize_table(
        doc_placements.agg(collect_list(placement).alias("pieces")), "placed"
    )
    texts = docs.select(struct(*_doc_key_columns()).alias("row"), "text").distinct()
    chunks = (
        lookup(doc_placements, texts, "row")
        .select(
            "row.doc_id", split_words_with_whitespace("text").alias("words"), "pieces"
        )
        .select("doc_id", "words", inline("pieces"))
        .withColumn(
            "text", array_join(F.slice("words", col("start") + 1, col("length")), "")
        )
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "text")))
    return chunks.groupBy("sequence_id", "capacity").agg(
        sorted_chunks["doc_id"].alias("doc_ids"), sorted_chunks["text"].alias("texts")
    )
