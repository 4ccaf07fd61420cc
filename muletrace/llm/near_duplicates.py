"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Collapse documents with identical shingle sets into one equivalence class.
2. Prune classes with too many unique shingles to reach the required overlap. Counting only a fixed fraction of the
   hash range is enough to rule out most of a corpus, at a fraction of the shuffle cost.
3. Apply prefix filtering: sort each remaining class's posting lists by length. Two matching classes must share one of
   the few shortest lists of each, so a class is routed to the cell of each of those lists. A cell is keyed by the
   list's minimum id, so a cluster of near-duplicates is grouped only a few times rather than once per shingle.
4. Compare each class with the pivot of its first cell. Jaccard distance obeys the triangle inequality, so all classes
   within half the allowed distance of a pivot match each other. They form a group whose links can be counted without
   a search. If link counts are not needed, matching the pivot is enough to join its group.
5. Split each cell with multiple groups into bounded tiles, then index and search them with DivideSkip. A pair is only
   evaluated in its first shared cell. A tile returns counts and a spanning forest, never the full list of pairs.

Shingles and sets are identified by 64-bit hashes. Nothing else is approximate, and nothing is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from muletrace.functions.arithmetic import zero_if_null
from muletrace.llm.arrays import flatten_list_array, offsets_to_segment_ids
from muletrace.llm.components import find_connected_components
from muletrace.llm.corpus import (
    materialize_id_table,
    join_by_id,
    skew_safe_join,
    materialize_with_metrics,
    repartition_small_input,
    materialize_table,
)
from muletrace.llm.divide_skip import InvertedIndex
from muletrace.llm.shingles import (
    select_representative_rows,
    meets_jaccard_threshold,
    build_shingle_table,
)
from muletrace.llm.text import iter_text_chunks, select_id_and_text, shingle_sets
from muletrace.llm.tiles import DisjointSetForest, assign_tile_parts, search_tiles
from muletrace.operators.joins import lookup

# Step 2 samples shingles at this multiple of the allowed missing fraction, 1 - threshold. It only affects performance.
_SCREEN_FACTOR = 1.75
# Minimum weight of a set, in shingles, when sizing tiles. This also bounds the number of pairs per tile.
_LEAST_WEIGHT = 1000


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be absent from a matching set."""
    return expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _filter_candidate_classes(
    texts: DataFrame, classes: DataFrame, width: int, threshold: Fraction, shingles: int
) -> DataFrame:
    """Filter out classes that provably have no match.

    Hashes are truncated to a few more bits than the total count ``shingles`` needs. Collisions can only add candidates.
    """
    hash_shift = max(0, 64 - shingles.bit_length() - 5)
    sample_rate = float(1 - threshold) * _SCREEN_FACTOR

    def count_sampled_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            hashes, offsets = shingle_sets(chunk.words, width)
            sampled = np.flatnonzero((hashes & 0xFFFF) < sample_rate * 0x10000)
            keys, first_indices, key_counts = np.unique(
                hashes[sampled] >> hash_shift, return_index=True, return_counts=True
            )
            doc_ids = rows["doc_id"].take(
                offsets_to_segment_ids(offsets)[sampled[first_indices]]
            )
            yield pa.record_batch(
                {"key": keys, "holders": key_counts, "doc_id": doc_ids}
            )

    unique_counts = (
        texts.mapInArrow(count_sampled_shingles, "key long, holders long, doc_id long")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    # Never prune an id with multiple rows, since its unique shingles may come from a discarded row.
    is_candidate = (zero_if_null("unshared") <= _max_missing_shingles(threshold)) | (
        col("rows") > 1
    )
    return classes.join(unique_counts, "doc_id", "left").where(
        (col("size") > 0) & is_candidate
    )


def _assign_prefix_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sorted ``cells`` of each ``doc_id``'s shortest posting lists. Singleton lists produce no cell."""
    postings = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    posting_lists = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("doc_id").alias("cell")
    )
    shared_postings = skew_safe_join(
        postings, posting_lists.where(col("length") > 1), "shingle"
    )
    list_counts = shared_postings.groupBy("doc_id", "size", "length", "cell").count()
    longest_first = Window.partitionBy("doc_id").orderBy(desc("length"), desc("cell"))
    num_shorter_lists = col("size") - F.sum("count").over(longest_first)
    prefix_lists = list_counts.withColumn("shorter", num_shorter_lists).where(
        col("shorter") <= _max_missing_shingles(threshold)
    )
    return prefix_lists.groupBy("doc_id", "size").agg(
        sort_array(collect_set("cell")).alias("cells")
    )


def _assign_pivot_groups(
    routes: DataFrame, sets: DataFrame, pivot_threshold: Fraction
) -> DataFrame:
    """Add each class's ``copies`` and ``group``: its pivot if their similarity meets ``pivot_threshold``, else itself."""
    pivot_ids = materialize_id_table(
        routes.select("doc_id", get("cells", 0).alias("pivot"))
    )
    pivots = (
        sets.select("doc_id", "shingles")
        .toDF("pivot", "pivot_shingles")
        .join(pivot_ids, "pivot", "left_semi")
    )
    group = when(
        meets_jaccard_threshold("shingles", "pivot_shingles", pivot_threshold),
        col("pivot"),
    ).otherwise(col("doc_id"))
    groups = lookup(sets.join(pivot_ids, "doc_id"), pivots, "pivot").select(
        "doc_id", "copies", group.alias("group")
    )
    return routes.join(groups, "doc_id")


def _search_tile(tile: pa.Table, threshold: Fraction, count_links: bool) -> pa.Table:
    """Return spanning forest edges from ``high`` to ``low`` ids, and each class's matching document count as ``links``."""
    tile = tile.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("doc_id", "size", "copies")
    )
    shingle_index, earlier_cell_index = (
        InvertedIndex(*flatten_list_array(tile[name]))
        for name in ("shingles", "earlier_cells")
    )
    forest = DisjointSetForest(tile)
    link_counts = np.zeros(len(ids), np.int64)
    overlap_ratio = threshold / (1 + threshold)
    for query, size in enumerate(sizes.tolist()):
        is_eligible = sizes >= math.ceil(threshold * size)
        is_eligible[earlier_cell_index.meeting(query)] = False
        needs_comparison = forest.strangers(
            query, forest.groups if count_links else forest.trees
        )
        candidates = np.flatnonzero(is_eligible[:query] & needs_comparison)
        if not len(candidates):
            continue
        hits, overlaps = shingle_index.search(
            query,
            math.ceil(overlap_ratio * (size + int(sizes[candidates[0]]))),
            candidates,
        )
        matches = hits[
            overlaps * overlap_ratio.denominator
            >= (size + sizes[hits]) * overlap_ratio.numerator
        ]
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        forest.join(query, matches)
    count_table = pa.table({"high": ids, "low": ids, "links": link_counts}).filter(
        link_counts > 0
    )
    return pa.concat_tables([count_table, forest.links()], promote_options="default")


def _find_similarity_links(
    sets: DataFrame, threshold: Fraction, tile_shingles: int, count_links: bool
) -> DataFrame:
    """Return the links within and between pivot groups, in the output format of :func:`_search_tile`."""
    pivot_threshold = (1 + threshold) / 2 if count_links else threshold
    routes = materialize_table(
        _assign_pivot_groups(
            materialize_table(_assign_prefix_cells(sets, threshold), "cells"),
            sets,
            pivot_threshold,
        ),
        "routes",
    )
    cell_assignments = routes.select(
        "doc_id", "group", "size", "cells", posexplode("cells").alias("place", "cell")
    ).select(
        "doc_id",
        "group",
        "cell",
        greatest("size", lit(_LEAST_WEIGHT)).alias("weight"),
        F.slice("cells", 1, col("place")).alias("earlier_cells"),
    )
    tile_members = join_by_id(
        sets.select("doc_id", "size", "copies", "shingles"),
        assign_tile_parts(cell_assignments, tile_shingles),
    )
    search_fn = partial(_search_tile, threshold=threshold, count_links=count_links)
    cross_group_links = search_tiles(
        tile_members, search_fn, "high long, low long, links long"
    )
    with_group_sizes = lookup(
        routes, routes.groupBy("group").agg(F.sum("copies").alias("documents")), "group"
    )
    return cross_group_links.union(
        with_group_sizes.select("doc_id", "group", col("documents") - col("copies"))
    ).hint("rebalance")


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 1_500_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose sets of lowercased ``width``-word shingles have Jaccard similarity >= ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles`` (set size), ``component_id`` (minimum id in its connected
    component) and ``n_links`` (number of other documents it matches). A task indexes about ``tile_shingles`` shingles
    at once. If ``count_links`` is false, ``n_links`` is omitted and already connected documents are not compared.

    A text shorter than ``width`` words is one shingle. A null or blank text has none and matches nothing. Rows with a
    null id are dropped. Rows that share an id count as one document and use the largest of their sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    threshold = Fraction(threshold).limit_denominator(10_000)
    texts = select_id_and_text(repartition_small_input(docs)).where(isnotnull("doc_id"))
    largest_set = F.max(struct("size", "digest"))
    members = build_shingle_table(texts, width, with_shingles=False)
    members = members.groupBy("doc_id").agg(
        largest_set.alias("set"), count("*").alias("rows")
    )
    members = members.select("doc_id", "set.*", "rows")
    members, metrics = materialize_with_metrics(
        members, "members", rows=F.max("rows"), shingles=F.sum("size")
    )
    classes = members.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.max("rows").alias("rows"),
    )
    classes = materialize_table(classes, "classes")

    candidates = _filter_candidate_classes(
        texts, classes, width, threshold, metrics["shingles"] or 0
    )
    candidates = materialize_id_table(
        candidates.select("doc_id", "copies", col("digest").alias("wanted"))
    )
    sets = build_shingle_table(
        texts.join(candidates, "doc_id", "left_semi"), width
    ).join(candidates, "doc_id")
    if metrics["rows"] != 1:
        sets = sets.where(col("digest") == col("wanted")).dropDuplicates(["doc_id"])
    links = materialize_table(
        _find_similarity_links(
            materialize_table(sets, "sets"), threshold, tile_shingles, count_links
        ),
        "found",
    )

    forest = links.select("high", "low").where("high > low")
    linked_classes = links.groupBy(col("high").alias("class_id")).agg(
        F.sum("links").alias("links")
    )
    linked_classes = materialize_id_table(
        linked_classes.join(
            find_connected_components(forest).toDF("class_id", "root"),
            "class_id",
            "left",
        )
    )
    class_results = classes.withColumnRenamed("doc_id", "class_id").join(
        linked_classes, "class_id", "left"
    )
    class_results = materialize_id_table(
        class_results.where(
            (col("size") > 0) & ((col("copies") > 1) | isnotnull("links"))
        )
    )
    components = members.join(class_results, ["digest", "size"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "class_id", "doc_id").alias("component_id"),
        (zero_if_null(col("copies") - 1) + zero_if_null("links")).alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row of ``docs`` with the minimum id in each component from :func:`jaccard_components`.

    If that id has multiple rows, keep the one whose text was used for comparison.
    """
    representatives = jaccard_components(
        docs, width, threshold, count_links=False
    ).where("doc_id = component_id")
    return select_representative_rows(docs, representatives.select("doc_id"), width)
