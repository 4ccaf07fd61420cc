"""Mix sources to target weights, interleaved so that any contiguous range has approximately the target proportions.

Each source's documents are shuffled and concatenated once per epoch, then split into fixed-size blocks. Schedule
slots are assigned to sources by mapping van der Corput points through the cumulative source weights. The n-th
slot of a source then gets that source's n-th block. Only DataFrame functions are used, and no source is ever sorted
or ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lpad,
    max_by,
    nullif,
    pmod,
    reverse,
    sequence,
    shiftright,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from muletrace.llm.corpus import (
    materialize_with_count,
    materialize_id_table,
    materialize_with_metrics,
    materialize_table,
)
from muletrace.llm.text import split_words_with_whitespace, word_count
from muletrace.operators.ordering import (
    ROW_POSITION,
    PARTITION_ID,
    SortOrder,
    sort_into_partitions,
    with_row_number,
    with_running_aggregates,
)

_CELL_BITS = 14


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and ``size`` of each document. ``size`` defaults to the word count.

    A null text has size 0, and null is a valid source. Rows with a null ``doc_id`` are dropped, and duplicate ids
    resolve to the largest row.
    """
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    rows = docs.where(isnotnull("doc_id")).select(
        "doc_id", struct(size.alias("size"), "source").alias("row")
    )
    largest_rows = rows.groupBy("doc_id").agg(F.max("row").alias("row"))
    return materialize_table(
        largest_rows.select("doc_id", "row.source", "row.size"), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, period: int = 3) -> DataFrame:
    """Assign each ``source`` a ``weight`` cycling from 1 to ``period``, in code point order with nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "rank", start=0
    )
    return ranked.select("source", (col("rank") % period + 1).alias("weight"))


def join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` using null-safe equality."""
    per_source = per_source.withColumnRenamed("source", "_source")
    return df.join(per_source, col("source").eqNullSafe(col("_source")), how).drop(
        "_source"
    )


def _add_exclusive_prefix_sums(
    df: DataFrame, order: SortOrder, **values: Column
) -> DataFrame:
    """Add a running sum of each of ``values`` in ``order``, excluding the current row."""
    running_sums = with_running_aggregates(
        sort_into_partitions(df, order),
        [],
        col(PARTITION_ID),
        [ROW_POSITION],
        sums=values,
    )
    return running_sums.withColumns(
        {name: col(name) - value for name, value in values.items()}
    ).drop(PARTITION_ID, ROW_POSITION)


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
) -> DataFrame:
    """Return each ``source`` with its ``documents`` count, ``source_size`` and ``target`` size in the mixture.

    ``budget`` defaults to the corpus size and is allocated in proportion to ``weight``. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. A source without a positive
    weight gets a target of 0, and the weights of a source listed more than once are summed.
    """
    weights = (
        weights.where(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_totals = sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources, totals = materialize_with_metrics(
        join_on_source(source_totals, weights, "left").fillna({"weight": 0.0}),
        "sources",
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    # Water-filling: sources saturate in order of cap / weight. The allocation per unit of weight is the maximum
    # obtained by treating each prefix of that order as saturated.
    weight = col("weight")
    cap = col("source_size") * max_epochs
    prefix_sums = _add_exclusive_prefix_sums(
        sources.where(weight > 0), [cap / weight, "source"], used=cap, full=weight
    )
    remaining_budget = lit(totals["size"] if budget is None else budget) - col("used")
    size_per_weight = (
        prefix_sums.agg(
            F.max(try_divide(remaining_budget, lit(totals["weight"]) - col("full")))
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "documents",
        "source_size",
        least(cap, weight * size_per_weight).alias("target"),
    )


def _van_der_corput(index: Column, bits: int) -> Column:
    """Return the van der Corput point at ``index``, in units of ``2 ** -bits``, by reversing the index bits."""
    return conv(reverse(lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _schedule_slots(allocations: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each ``slot`` a source, identified by its ``low`` point, and a ``block`` index within that source.

    The first ``2 ** bits`` points form a complete grid. Each source covers one grid point per block, so it gets
    exactly one slot per block. Slots whose points fall past the last source are left unassigned.
    """
    bits = max(1, (num_blocks - 1).bit_length())
    shift = max(0, bits - _CELL_BITS)
    slot = col("slot")
    point = col("point")
    low = col("low")
    high = col("low") + col("blocks") - 1
    cells = explode(sequence(shiftright(low, shift), shiftright(high, shift)))
    slots = (
        allocations.sparkSession.range(1 << bits)
        .select(
            col("id").alias("slot"), _van_der_corput(col("id"), bits).alias("point")
        )
        .withColumn("cell", shiftright(point, shift))
        .join(allocations.select("low", "blocks", cells.alias("cell")), "cell")
        .where(point.between(low, high))
        .select("slot", "low")
    )
    ranked = with_running_aggregates(
        slots, ["low"], shiftright(slot, (bits + 1) // 2), [slot], sums={"rank": lit(1)}
    )
    return ranked.select("slot", "low", (col("rank") - 1).alias("block"))


def _split_into_blocks(
    sizes: DataFrame, allocations: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return the document segments in each ``block`` of each source, up to the source's ``quota``."""
    size = col("size")
    quota = col("quota")
    source_size = col("source_size")
    epochs = explode(sequence(lit(0), expr("int((quota - 1) div source_size)")))
    doc_epochs = join_on_source(sizes.where(size > 0), allocations).withColumn(
        "epoch", epochs
    )
    shuffle_key = xxhash64(lit(seed), "epoch", "doc_id")
    bucket = pmod(shuffle_key, ceil(sqrt("documents")))
    running_sizes = with_running_aggregates(
        doc_epochs,
        ["low", "epoch"],
        bucket,
        [shuffle_key, "doc_id"],
        sums={"reach": size},
    )

    doc_start = col("epoch") * source_size + col("reach") - size
    within_quota = running_sizes.withColumns(
        {"begin": doc_start, "end": least(doc_start + size, quota)}
    ).where(col("begin") < quota)
    block_ids = sequence(
        expr(f"begin div {block_size}"), expr(f"(`end` - 1) div {block_size}")
    )
    block_start = col("block") * block_size
    segment_start = greatest("begin", block_start)
    return within_quota.withColumn("block", explode(block_ids)).withColumns(
        {
            "offset": segment_start - block_start,
            "start": segment_start - col("begin"),
            "length": least("end", block_start + block_size) - segment_start,
        }
    )


def build_mixture(
    sizes: DataFrame, targets: DataFrame, block_size: int = 2048, seed: int = 0
) -> DataFrame:
    """Build a mixture of the documents in ``sizes`` that meets ``targets``, with one row per document segment.

    Read the result ordered by ``slot`` and ``offset``. Each row covers ``length`` tokens from position ``start`` of
    ``doc_id``, which has ``size`` tokens in total, in the given ``epoch`` of its ``source``. Each source contributes its
    target rounded to a whole token, so its last block may be partial and its last document truncated. Empty documents
    are skipped, and empty input returns no rows. The result is deterministic for the same rows and ``seed``.
    """
    quotas = targets.withColumn("quota", F.round("target").cast("long")).where(
        col("quota") > 0
    )
    quotas = quotas.withColumn(
        "blocks", expr(f"(quota + {block_size - 1}) div {block_size}")
    )
    allocations = _add_exclusive_prefix_sums(quotas, ["source"], low=col("blocks"))
    allocations, totals = materialize_with_metrics(
        allocations, "shares", blocks=F.sum("blocks")
    )
    segments = _split_into_blocks(
        sizes.select("doc_id", "source", "size"), allocations, block_size, seed
    )
    scheduled = segments.join(
        _schedule_slots(allocations, totals["blocks"] or 0), ["low", "block"]
    )
    return scheduled.select(
        "slot", "offset", "source", "doc_id", "size", "epoch", "start", "length"
    )


def interleave(sizes: DataFrame, block_size: int = 2048, seed: int = 0) -> DataFrame:
    """Run :func:`build_mixture` over one full epoch of ``sizes``, for documents already in the target proportions."""
    source_totals = sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    return build_mixture(
        sizes, source_totals.withColumn("target", col("source_size")), block_size, seed
    )


def select_mixture_documents(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Return exactly the text covered by the mixture ``segments``, as one row of ``docs`` per document and epoch.

    If a source's target ends mid-document, that row's ``text`` is truncated and ``n_chars`` is updated. Duplicate ids
    resolve to the row measured by :func:`compute_document_sizes`, with a hash of the row as the tiebreaker.
    """
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        docs.groupBy("doc_id").agg(count("*").alias("rows")).where("rows > 1"),
        "repeated",
    )
    if num_duplicate_ids:
        row = struct(*docs.columns)
        largest_row = max_by(
            row, struct(word_count("text"), "source", xxhash64(to_json(row)))
        ).alias("row")
        deduplicated = (
            docs.join(duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(largest_row)
            .select("row.*")
        )
        docs = deduplicated.unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))

    doc_epochs = segments.groupBy("doc_id", "epoch", "size").agg(
        nullif(F.sum("length"), col("size")).alias("_cut_at")
    )
    selected_docs = docs.join(
        materialize_id_table(doc_epochs.select("doc_id", "_cut_at")), "doc_id"
    )
    is_truncated = isnotnull("_cut_at")
    truncated_text = array_join(
        F.slice(split_words_with_whitespace("text"), 1, col("_cut_at")), ""
    )
    overrides = {"text": truncated_text, "n_chars": length(truncated_text)}
    return selected_docs.select(
        [
            (
                when(is_truncated, overrides[name]).otherwise(col(name)).alias(name)
                if name in overrides
                else name
            )
            for name in docs.columns
        ]
    )
