"""Near-duplicate removal using MinHash LSH, with odd sketches to verify candidates.

1. Compute all signatures in one pass. Documents with identical shingle sets collapse into one equivalence class.
2. Classes that share a band are candidates. Each bucket is keyed by its minimum id, so a cluster of near-duplicates
   is grouped only a few times rather than once per band.
3. Cluster candidates whose odd sketches are close. Texts that only share a passage are filtered out here, so their
   shingle sets are never shuffled.
4. Within each cluster, confirm sketch matches against the full sets, so no edge relies on an estimate.

Steps 3 and 4 first compare each member with its cell's pivot, which resolves a cluster of near-duplicates in linear
time. Only cells that still have multiple groups are searched, in bounded tiles. Nothing is capped, and pairs are never
materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from muletrace.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from muletrace.llm.components import find_connected_components
from muletrace.llm.corpus import (
    materialize_id_table,
    join_by_id,
    skew_safe_join,
    repartition_small_input,
    materialize_table,
)
from muletrace.llm.odd_sketches import Sketcher, hamming_distance
from muletrace.llm.shingles import (
    select_representative_rows,
    meets_jaccard_threshold,
    build_shingle_table,
)
from muletrace.llm.text import iter_text_chunks, select_id_and_text, shingle_sets
from muletrace.llm.tiles import DisjointSetForest, assign_tile_parts, search_tiles
from muletrace.operators.joins import lookup

# Minimum weight of a member, in shingles, when sizing tiles. This also bounds the number of pairs per tile.
_LEAST_WEIGHT = 300


def compute_signatures(
    docs: DataFrame, width: int = 5, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size``, ``digest``, ``bands`` and odd ``sketch`` of its shingle set."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            hashes, offsets = shingle_sets(chunk.words, width)
            columns = {
                "doc_id": rows["doc_id"],
                "size": np.diff(offsets),
                "digest": segment_sums(hashes, offsets),
            }
            for name, matrix in zip(
                ("bands", "sketch"), sketcher.sign(hashes, offsets)
            ):
                columns[name] = to_list_array(
                    matrix.reshape(-1), np.arange(len(matrix) + 1) * matrix.shape[1]
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, size long, digest long, bands array<long>, sketch array<long>"
    )
    return select_id_and_text(docs).mapInArrow(compute_batch_signatures, schema)


class _DeltaEncodedSets:
    """The shingle sets of a tile, delta-encoded against the shingles present in a majority of them."""

    def __init__(self, tile: pa.Table):
        shingles, offsets = flatten_list_array(tile["shingles"])
        _, shingle_ids, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        self.sizes = np.diff(offsets)
        set_ids = offsets_to_segment_ids(offsets)
        majority_ids = np.flatnonzero(doc_freqs * 2 > len(tile))
        is_majority = doc_freqs[shingle_ids] * 2 > len(tile)
        is_missing = np.ones((len(tile), len(majority_ids)), bool)
        is_missing[
            set_ids[is_majority],
            np.searchsorted(majority_ids, shingle_ids[is_majority]),
        ] = False
        self._departures = is_missing.sum(axis=1) + segment_sums(~is_majority, offsets)

        # Shingles unique to one set are already counted and cannot match another set, so they are not stored.
        (missing_rows, missing_cols), is_extra = np.nonzero(
            is_missing
        ), ~is_majority & (doc_freqs[shingle_ids] > 1)
        delta_set_ids = np.concatenate((missing_rows, set_ids[is_extra]))
        self._kinds = np.concatenate(
            (majority_ids[missing_cols], shingle_ids[is_extra])
        )[np.argsort(delta_set_ids, kind="stable")]
        self._counts = np.bincount(delta_set_ids, minlength=len(tile))
        self._starts = lengths_to_offsets(self._counts)
        self._is_marked = np.zeros(len(doc_freqs), bool)

    def linked(
        self, query: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity with ``query`` is at least ``threshold``."""
        query_delta = self._kinds[self._starts[query] : self._starts[query + 1]]
        counts = self._counts[candidates]
        self._is_marked[query_delta] = True
        delta_overlaps = segment_sums(
            self._is_marked[
                self._kinds[concat_ranges(self._starts[candidates], counts)]
            ],
            lengths_to_offsets(counts),
        )
        self._is_marked[query_delta] = False
        sym_diff_sizes = (
            self._departures[query] + self._departures[candidates] - 2 * delta_overlaps
        )
        size_sums = self.sizes[query] + self.sizes[candidates]
        return candidates[
            (size_sums - sym_diff_sizes) * threshold.denominator
            >= (size_sums + sym_diff_sizes) * threshold.numerator
        ]


def _search_tile(
    tile: pa.Table, most_bits: int, threshold: Fraction | None = None
) -> pa.Table:
    """Return a spanning forest of pairs within ``most_bits`` sketch distance that meet the Jaccard ``threshold``, if any."""
    forest = DisjointSetForest(tile)
    sets = _DeltaEncodedSets(tile) if threshold else None
    sketches = np.ascontiguousarray(
        flatten_list_array(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1).T
    )
    for query in range(1, len(tile)):
        candidates = np.flatnonzero(forest.strangers(query, forest.trees))
        xor_words = sketches.take(candidates, axis=1) ^ sketches[:, query, None]
        matches = candidates[
            np.bitwise_count(xor_words).sum(axis=0, dtype=np.int32) <= most_bits
        ]
        forest.join(
            query,
            (
                sets.linked(query, matches, threshold)
                if sets and len(matches)
                else matches
            ),
        )
    return forest.links()


def _cluster_within_cells(
    visits: DataFrame,
    members: DataFrame,
    links: Column,
    search_fn: Callable[[pa.Table], pa.Table],
    capacity: int,
) -> DataFrame:
    """Find matches within each cell and map each ``high`` id to the ``low`` id of its connected component.

    ``members`` holds the ``weight`` and comparison columns of each ``doc_id``. ``links`` is the match condition between
    a member and its cell's pivot, whose columns are prefixed with ``pivot_``. ``search_fn`` finds the edges in a tile.
    """
    features = members.drop("weight")
    pivots = features.toDF(
        *("cell" if name == "doc_id" else f"pivot_{name}" for name in features.columns)
    )
    with_pivots = lookup(
        visits.join(members, "doc_id"),
        pivots.join(visits.select("cell").distinct(), "cell"),
        "cell",
    )
    groups = with_pivots.groupBy("doc_id", "weight").agg(
        least(F.min(when(links, col("cell"))), "doc_id").alias("group")
    )
    groups = materialize_table(groups, "groups")
    tile_members = join_by_id(
        features, assign_tile_parts(visits.join(groups, "doc_id"), capacity)
    )
    tile_edges = search_tiles(tile_members, search_fn, "high long, low long").hint(
        "rebalance"
    )
    pivot_edges = groups.where(col("group") < col("doc_id")).select("doc_id", "group")
    return find_connected_components(
        materialize_table(tile_edges.union(pivot_edges), "forest")
    )


def _assign_lsh_buckets(classes: DataFrame) -> DataFrame:
    """Return distinct (``doc_id``, ``cell``) pairs, where ``cell`` is the minimum id of a non-singleton LSH bucket."""
    doc_bands = classes.select("doc_id", explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("cell"), F.max("doc_id").alias("last")
    )
    shared_buckets = materialize_table(
        buckets.where(col("cell") < col("last")).drop("last").hint("rebalance"),
        "buckets",
    )
    return materialize_table(
        skew_safe_join(doc_bands, shared_buckets, "band")
        .select("doc_id", "cell")
        .distinct(),
        "visits",
    )


def minhash_components(
    docs: DataFrame,
    width: int = 5,
    sketcher: Sketcher = Sketcher(),
    tile_shingles: int = 1_500_000,
) -> DataFrame:
    """Cluster documents whose sets of lowercased ``width``-word shingles meet the Jaccard threshold of ``sketcher``.

    Returns one row per ``doc_id`` with ``n_shingles`` (set size), ``component_id`` (minimum id in its connected
    component) and ``kept`` (whether it has that minimum id). A task holds about ``tile_shingles`` shingles at once.
    Shingles and sets are identified by 64-bit hashes.

    A text shorter than ``width`` words is one shingle. A null or blank text has none, matches nothing and is kept. Rows
    with a null id are dropped. Rows that share an id count as one document and use the largest of their sets. Empty
    input returns no rows.
    """
    threshold = Fraction(sketcher.threshold).limit_denominator(10_000)
    max_distance = sketcher.most_differing_bits
    texts = select_id_and_text(repartition_small_input(docs)).where(isnotnull("doc_id"))
    largest_set = F.max(struct("size", "digest", "bands", "sketch")).alias("set")
    signatures = (
        compute_signatures(texts, width, sketcher).groupBy("doc_id").agg(largest_set)
    )
    signatures = materialize_table(signatures.select("doc_id", "set.*"), "signed")
    non_empty = signatures.where(col("size") > 0)
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("copies")
    )
    duplicates = skew_safe_join(
        non_empty.select("doc_id", "digest"),
        digest_groups.where(col("copies") > 1),
        "digest",
    )
    duplicates = materialize_id_table(
        duplicates.where(col("doc_id") > col("class_id")).select("doc_id", "class_id")
    )
    classes = non_empty.join(duplicates, "doc_id", "left_anti")

    is_sketch_match = hamming_distance("sketch", "pivot_sketch") <= max_distance
    sketches = classes.select("doc_id", "sketch", lit(_LEAST_WEIGHT).alias("weight"))
    search_by_sketch = partial(_search_tile, most_bits=max_distance)
    sketch_clusters = _cluster_within_cells(
        _assign_lsh_buckets(classes),
        sketches,
        is_sketch_match,
        search_by_sketch,
        tile_shingles,
    )
    cell_assignments = sketch_clusters.union(
        sketch_clusters.select("low", "low").distinct()
    ).toDF("doc_id", "cell")

    candidates = materialize_id_table(
        signatures.select("doc_id", "digest").join(cell_assignments, "doc_id")
    )
    sets = build_shingle_table(
        texts.join(candidates, "doc_id", "left_semi"), width
    ).join(candidates, ["doc_id", "digest"])
    sets = materialize_table(
        sets.dropDuplicates(["doc_id"]).join(
            signatures.select("doc_id", "sketch"), "doc_id"
        ),
        "sets",
    )
    members = sets.select(
        "doc_id",
        "sketch",
        "shingles",
        greatest("size", lit(_LEAST_WEIGHT)).alias("weight"),
    )
    is_confirmed = is_sketch_match & meets_jaccard_threshold(
        "shingles", "pivot_shingles", threshold
    )
    search_exact = partial(search_by_sketch, threshold=threshold)
    roots = _cluster_within_cells(
        sets.select("doc_id", "cell"),
        members,
        is_confirmed,
        search_exact,
        tile_shingles,
    )

    doc_classes = signatures.join(duplicates, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )
    component_id = coalesce("root", "class_id")
    return lookup(
        doc_classes, roots.toDF("class_id", "root"), "class_id", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def deduplicate(
    docs: DataFrame, width: int = 5, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return the full row of ``docs`` for each document that :func:`minhash_components` marks as ``kept``."""
    representative_ids = (
        minhash_components(docs, width, sketcher).where("kept").select("doc_id")
    )
    return select_representative_rows(docs, representative_ids, width)
