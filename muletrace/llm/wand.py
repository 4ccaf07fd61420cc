"""One shard of an inverted index, with exact top-k BM25 search using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks at shared document boundaries, and each block of a list has a maximum score. A
query scans the blocks in order with a rising threshold. It starts as a score that k documents in the corpus are known
to reach on a single query term, and later becomes the score of the query's k-th best hit so far.

1. If the block maxima of the query's terms sum to less than the threshold, the block is skipped.
2. Otherwise the term ceilings are summed for each document. A ceiling is a quantized upper bound: the term's score
   rounded up to a small integer. A document is a pivot if that sum reaches the threshold. This is the weighted AND.
3. Only the pivots are scored exactly, which raises the threshold.

The published algorithm advances one cursor at a time. Here each step is vectorized over a group of queries with NumPy,
and each query has its own pivots. Block maxima alone would make almost every document a pivot for a query with hundreds
of terms. Ceilings overestimate by only a few percent, and a dense list stores them as a byte row that is fast to sum.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from muletrace.llm.arrays import (
    find,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)

BLOCK_ROWS = 16_384

# Term scores are multiples of this, so sums are exact in any order and identical documents tie across shards.
_RESOLUTION = 2.0**-30
# Initial thresholds and upper bounds use float32, whose rounding error is well within this margin.
_APPROXIMATION_MARGIN = 0.999
# A posting list is dense if it contains at least 1 in this many of a block's documents.
_DENSE_ONE_IN = 100
_MAX_TABLE_BYTES = 24_000_000
# Dense lists used by at least this fraction of a group's queries are summed for all of them with one matrix product.
_FREQUENT_TERM_SHARE = 0.2
# A query skips its dense lists and uses their maxima instead if those sum to at most this fraction of its threshold.
_SKIPPED_SHARE = 0.7

# Batch sizes that keep the working arrays in the CPU cache.
_QUERIES_PER_GROUP = 512
_TERMS_PER_GROUP = 1 << 18
_TILE_DOCUMENTS = 512
_LISTS_PER_STEP = 1024
_PAIRS_PER_STEP = 200_000
_POSTINGS_PER_STEP = 60_000

# Parallel arrays of query index, document id and exact score.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Bm25(NamedTuple):
    """The BM25 scoring function, with its parameters and corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freq: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of terms found in ``doc_freq`` documents. It is always positive."""
        return np.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5))

    def damping(self, block: PostingBlock, text_lengths: np.ndarray) -> np.ndarray:
        """Return the length-normalized ``k1`` for each document in ``block``. ``text_lengths`` covers its shard."""
        return self.k1 * (
            1
            - self.b
            + self.b * text_lengths[block.first :][: block.size] / self.mean_length
        )

    def saturations(self, counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return each posting's saturated term frequency, the factor that multiplies its IDF."""
        return counts * float(self.k1 + 1) / (counts + damping)

    def scores(
        self, counts: np.ndarray, damping: np.ndarray, idf: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        return (
            np.ceil(idf / _RESOLUTION * self.saturations(counts, damping)) * _RESOLUTION
        )


class PostingBlock(NamedTuple):
    """Posting lists for rows starting at ``first``. List ``i`` is for ``terms[i]`` and has offset ``starts[i]``."""

    first: int
    size: int
    terms: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def _encode_terms(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``hashes``, returning the sorted vocabulary and each hash's index in it."""
    encoded = pc.dictionary_encode(hashes, memory_pool=pa.system_memory_pool())
    vocabulary, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return vocabulary, inverse.astype(np.int32)[encoded.indices.to_numpy()]


def _stable_argsort(terms: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Sorting packed (term, index) keys is several times faster."""
    keys = np.left_shift(terms, 32, dtype=np.int64)
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    return keys.astype(np.uint32)


def _iter_chunk_slices(
    sizes: np.ndarray, chunk_size: int = _POSTINGS_PER_STEP
) -> Iterator[slice]:
    """Yield slices of consecutive items whose ``sizes`` sum to roughly ``chunk_size``."""
    return starmap(
        slice, pairwise(find_run_offsets(np.cumsum(sizes) // chunk_size).tolist())
    )


class Shard(NamedTuple):
    """An inverted index over a set of documents. A term's id is its index in the sorted ``vocabulary``."""

    ids: np.ndarray
    text_lengths: np.ndarray
    vocabulary: np.ndarray
    rows_per_block: np.ndarray
    lists_per_block: np.ndarray
    list_terms: np.ndarray
    list_lengths: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, hashes: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> Shard:
        """Index term ``hashes`` and ``counts``. ``sizes`` is each document's distinct term count, at least 1."""
        vocabulary, terms = _encode_terms(hashes)
        starts = lengths_to_offsets(sizes)
        counts = counts.astype(np.min_scalar_type(counts.max()))
        lengths = np.add.reduceat(counts, starts[:-1], dtype=np.int64)
        blocks = []
        for block_rows in np.array_split(
            np.arange(len(ids)), -(-len(ids) // BLOCK_ROWS)
        ):
            postings = slice(starts[block_rows[0]], starts[block_rows[-1] + 1])
            order = _stable_argsort(terms[postings])
            doc_freqs = np.bincount(terms[postings])
            lists = np.flatnonzero(doc_freqs).astype(np.int32), doc_freqs[
                doc_freqs > 0
            ].astype(np.uint16)
            rows = np.arange(len(block_rows), dtype=np.uint16).repeat(sizes[block_rows])
            blocks.append(
                (
                    [len(block_rows)],
                    [len(lists[0])],
                    *lists,
                    rows[order],
                    counts[postings][order],
                )
            )
        return cls(ids, lengths, vocabulary, *map(np.concatenate, zip(*blocks)))

    def to_bytes(self) -> bytes:
        """Serialize the shard for storage in a binary column."""
        buffer = io.BytesIO()
        for values in self:
            np.save(buffer, values)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes | pa.Buffer) -> Shard:
        """Deserialize a shard written by :meth:`to_bytes`."""
        buffer = pa.BufferReader(data)
        return cls(*(np.load(buffer) for _ in cls._fields))

    def frequencies(self) -> np.ndarray:
        """Return each term's document frequency within the shard."""
        return np.bincount(self.list_terms, self.list_lengths).astype(np.int64)

    def saturations(self, bm25: Bm25, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's minimum saturation in the shard, and its ``k``-th largest (0 if in fewer documents)."""
        keys = self.list_terms.astype(np.int64).repeat(self.list_lengths)
        offset = 0
        keys <<= 32
        for block in self.blocks():
            values = bm25.saturations(
                block.counts, bm25.damping(block, self.text_lengths)[block.rows]
            )
            # Positive floats sort in the same order as their bit patterns.
            keys[offset : offset + len(values)] |= values.astype("f4").view("i4")
            offset += len(values)
        keys.sort()
        sorted_values = keys.astype("i4").view("f4")
        doc_freqs = self.frequencies()
        starts = lengths_to_offsets(doc_freqs)
        return sorted_values[starts[:-1]], sorted_values[
            np.maximum(starts[1:] - k, 0)
        ] * (doc_freqs >= k)

    def blocks(self) -> Iterator[PostingBlock]:
        """Yield the posting blocks in row order."""
        starts = lengths_to_offsets(self.list_lengths)
        bounds = lengths_to_offsets(self.lists_per_block).tolist()
        for (first, end), (low, high) in zip(
            pairwise(lengths_to_offsets(self.rows_per_block).tolist()), pairwise(bounds)
        ):
            postings = slice(starts[low], starts[high])
            lists = (
                self.list_terms[low:high],
                starts[low:high] - starts[low],
                self.list_lengths[low:high],
            )
            lists_int32 = (values.astype(np.int32) for values in lists)
            yield PostingBlock(
                first,
                end - first,
                *lists_int32,
                self.rows[postings],
                self.counts[postings],
            )


class TopKHits:
    """The running top ``k`` hits for each query in a group, by descending score. Ties go to the smaller id."""

    def __init__(self, initial_thresholds: np.ndarray, k: int):
        self.k = k
        self.thresholds = np.maximum(
            initial_thresholds * _APPROXIMATION_MARGIN, _RESOLUTION
        )
        self.queries = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.pairs_scored = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates with exact ``scores`` into the top ``k`` and raise the thresholds."""
        self.pairs_scored += len(scores)
        meets_threshold = scores >= self.thresholds[queries]
        if not meets_threshold.any():
            return
        queries, ids, scores = (
            queries[meets_threshold],
            ids[meets_threshold],
            scores[meets_threshold],
        )
        needs_rerank = (
            np.bincount(queries, minlength=len(self.thresholds))[self.queries] > 0
        )
        current = self.queries, self.ids, self.scores
        queries, ids, scores = (
            np.append(old[needs_rerank], new)
            for old, new in zip(current, (queries, ids, scores))
        )
        order = np.lexsort((ids, -scores, queries))
        ranks = concat_ranges(1, np.bincount(queries))
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        self.queries, self.ids, self.scores = (
            np.append(old[~needs_rerank], new[top_k])
            for old, new in zip(current, (queries, ids, scores))
        )
        self.thresholds[queries[kth]] = np.maximum(
            scores[kth], self.thresholds[queries[kth]]
        )


class _RaggedArray(NamedTuple):
    """A variable-length array of values per query. The values for query ``i`` start at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    def where(self, mask: np.ndarray) -> _RaggedArray:
        indices = np.flatnonzero(mask)
        return _RaggedArray(
            self.values[indices], np.searchsorted(indices, self.offsets)
        )

    def of(self, queries: np.ndarray) -> _RaggedArray:
        sizes = self.offsets[queries + 1] - self.offsets[queries]
        return _RaggedArray(
            self.values[concat_ranges(self.offsets[queries], sizes)],
            lengths_to_offsets(sizes),
        )


def _iter_padded_batches(
    slots: _RaggedArray, layers: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield queries of similar length with their zero-padded ``slots``, one column each, split into ``layers``."""
    order = np.argsort(-np.diff(slots.offsets))
    slots = slots.of(order)
    sizes, start = np.diff(slots.offsets), 0
    while start < (num_nonempty := np.count_nonzero(sizes)):
        height = -(-int(sizes[start]) // layers) * layers
        end = min(start + max(1, _LISTS_PER_STEP // height), num_nonempty)
        padded = np.zeros((height, end - start), np.intp)
        padded.T[np.arange(height) < sizes[start:end, None]] = slots.values[
            slots.offsets[start] : slots.offsets[end]
        ]
        yield order[start:end], padded.reshape(layers, -1, end - start)
        start = end


def _score_pivots(
    bounds: np.ndarray,
    skipped_bounds: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    scorer: Callable[..., _ScoredPairs],
) -> Iterator[_ScoredPairs]:
    """Apply ``scorer`` to the query-document pairs whose ``bounds`` plus ``skipped_bounds`` reach the threshold."""
    pivots = np.flatnonzero(
        bounds
        >= (thresholds * _APPROXIMATION_MARGIN - skipped_bounds).astype(np.float32)[
            :, None
        ]
    )
    (rows, documents), pivot_bounds = np.divmod(pivots, bounds.shape[1]), bounds.take(
        pivots
    )
    if len(rows_over_k := np.flatnonzero(np.bincount(rows) > k)):
        # Score the k pivots with the highest bounds first, since their minimum score prunes most of the rest.
        kth_bounds = np.full(len(bounds), np.inf)
        min_scores = np.zeros(len(bounds))
        kth_bounds[rows_over_k] = np.partition(bounds[rows_over_k], -k)[:, -k]
        top_k = np.flatnonzero(pivot_bounds >= kth_bounds[rows])
        top_k = top_k[concat_ranges(0, np.bincount(rows[top_k])) < k]
        yield (scored := scorer(rows[top_k], documents[top_k]))
        min_scores[rows_over_k] = scored[2].reshape(-1, k).min(axis=1)
        needs_scoring = (
            pivot_bounds >= (min_scores * _APPROXIMATION_MARGIN - skipped_bounds)[rows]
        )
        needs_scoring[top_k] = False
        rows = rows[needs_scoring]
        documents = documents[needs_scoring]
    if len(rows):
        yield scorer(rows, documents)


class _ScoredBlock:
    """A block of documents with block maxima and ceilings precomputed from each posting list's ``idf``.

    Each document has its own quantization unit, chosen so that the ceilings of any ``layers`` dense ("crowded") lists
    sum without overflowing a byte. Each dense list has a 1-based slot in two tables covering all documents: a tiled
    table of ceilings and a table of term counts. List -1 is an empty sentinel for terms missing from the block.
    """

    def __init__(self, shard: Shard, block: PostingBlock, idf: np.ndarray, bm25: Bm25):
        self.block = block
        self.idf = idf
        self.ids = shard.ids[block.first :][: block.size]
        self.bm25 = bm25
        self.damping = bm25.damping(block, shard.text_lengths)
        dense = np.flatnonzero(
            (block.lengths * _DENSE_ONE_IN >= block.size) & (idf > 0)
        )
        max_slots = _MAX_TABLE_BYTES // (block.size * (1 + block.counts.itemsize))
        dense = np.sort(dense[np.argsort(-block.lengths[dense])[:max_slots]])
        self.slots = np.zeros(len(idf) + 1, np.int32)
        self.slots[dense] = np.arange(1, len(dense) + 1)
        self.slot_idf = np.append(0.0, idf[dense])

        approx_scores = np.empty(len(block.rows), np.float32)
        self.maxima = np.zeros(len(idf) + 1)
        dense_max, totals, dense_totals, sizes = np.zeros((4, block.size))
        for lists, postings, rows, slots in self._in_steps():
            scores = bm25.scores(
                block.counts[postings],
                self.damping[rows],
                idf[lists].repeat(block.lengths[lists]),
            )
            approx_scores[postings] = scores
            self.maxima[lists] = np.maximum.reduceat(
                scores, block.starts[lists] - postings.start
            )
            np.maximum.at(dense_max, rows, dense_scores := scores * (slots > 0))
            dense_totals += np.bincount(rows, dense_scores, block.size)
            totals += np.bincount(rows, scores, block.size)
            sizes += np.bincount(rows, minlength=block.size)
        self.most_crowded = dense_totals.max()

        # Long documents have closely spaced scores, so they need finer quantization.
        self.layers = int(np.clip(3000 / np.average(sizes, weights=sizes), 2, 8))
        max_level = 255 // self.layers
        self.units = (
            np.maximum(dense_max, totals / sizes + _RESOLUTION)
            / (max_level * _APPROXIMATION_MARGIN)
        ).astype(np.float32)
        self.ceilings = np.empty(
            len(block.rows),
            np.min_scalar_type(max(256, int(sizes.max()) * (max_level + 1))),
        )
        self._tabulate(approx_scores)

    def _in_steps(self) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Yield chunks of posting lists as a list slice, a posting slice, and each posting's row and slot."""
        for lists in _iter_chunk_slices(self.block.lengths):
            slots = self.slots[lists].repeat(self.block.lengths[lists])
            start = self.block.starts[lists.start]
            postings = slice(start, start + len(slots))
            yield lists, postings, self.block.rows[postings].astype(np.intp), slots

    def _tabulate(self, scores: np.ndarray) -> None:
        """Quantize ``scores`` and populate both tables. Sparse lists write to slot 0, whose ceilings are then reset."""
        size, height = self.block.size, len(self.slot_idf)
        width = -(-size // -(-size // _TILE_DOCUMENTS))
        self.tiles = np.zeros((-(-size // width), height, width), np.uint8)
        self.counts = np.zeros(size * height, self.block.counts.dtype)
        tile, column = np.divmod(np.arange(size), width)
        base_offsets = tile * height * width + column
        for _, postings, rows, slots in self._in_steps():
            self.ceilings[postings] = np.ceil(scores[postings] / self.units[rows])
            self.tiles.reshape(-1)[base_offsets[rows] + slots * width] = self.ceilings[
                postings
            ].astype(np.uint8)
            self.counts[rows * height + slots] = self.block.counts[postings]
        self.tiles[:, 0] = 0

    def search(self, lists: _RaggedArray, hits: TopKHits) -> None:
        """Run the three WAND steps for a query group, given each query's posting ``lists``, and update ``hits``."""
        is_dense = self.slots.take(lists.values) > 0
        dense = lists.where(is_dense)
        sparse = lists.where(~is_dense & (lists.values >= 0))
        skipped_bounds = np.minimum(
            segment_sums(self.maxima.take(dense.values), dense.offsets),
            self.most_crowded,
        )
        can_match = (
            skipped_bounds
            + segment_sums(self.maxima.take(sparse.values), sparse.offsets)
            >= hits.thresholds
        )
        needs_dense = skipped_bounds > _SKIPPED_SHARE * hits.thresholds
        skipped_bounds[needs_dense] = 0
        with_dense = np.flatnonzero(can_match & needs_dense)
        sparse_only = np.flatnonzero(can_match & ~needs_dense)
        dense = _RaggedArray(self.slots.take(dense.values), dense.offsets)
        scored_pairs = [
            *self._walk(
                with_dense,
                self._add_crowded(dense.of(with_dense)),
                dense,
                sparse,
                skipped_bounds,
                hits,
            ),
            *self._walk(sparse_only, None, dense, sparse, skipped_bounds, hits),
        ]
        if scored_pairs:
            hits.offer(*map(np.concatenate, zip(*scored_pairs)))

    def _walk(
        self,
        queries: np.ndarray,
        dense_sums: np.ndarray | None,
        dense: _RaggedArray,
        sparse: _RaggedArray,
        skipped_bounds: np.ndarray,
        hits: TopKHits,
    ) -> Iterator[_ScoredPairs]:
        """Add the ceilings of the ``sparse`` lists to ``dense_sums``, if given, and score the resulting pivots."""
        lists, offsets = sparse.of(queries)
        starts = self.block.starts.take(lists)
        lengths = self.block.lengths.take(lists).astype(np.intp)
        postings_per_query = segment_sums(lengths, offsets)
        width = self.tiles[:, 0].size
        min_totals = (hits.thresholds * _APPROXIMATION_MARGIN - skipped_bounds)[
            queries
        ] / self.units.max()
        for chunk in _iter_chunk_slices(
            np.maximum(
                postings_per_query, width * _POSTINGS_PER_STEP // _PAIRS_PER_STEP
            )
        ):
            list_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            num_queries = chunk.stop - chunk.start
            postings = concat_ranges(starts[list_slice], lengths[list_slice])
            cells = np.arange(0, num_queries * width, width).repeat(
                postings_per_query[chunk]
            )
            cells += self.block.rows.take(postings)
            totals = (
                np.zeros((num_queries, width), self.ceilings.dtype)
                if dense_sums is None
                else dense_sums[chunk]
            )
            np.add.at(totals.reshape(-1), cells, self.ceilings.take(postings))
            if len(rows := np.flatnonzero(totals.max(axis=1) >= min_totals[chunk])):
                active = queries[chunk][rows]
                bounds = totals[rows, : self.block.size].astype(np.float32)
                bounds *= self.units
                scorer = partial(
                    self._score, active, rows * width, dense, cells, postings
                )
                yield from _score_pivots(
                    bounds,
                    skipped_bounds[active],
                    hits.thresholds[active],
                    hits.k,
                    scorer,
                )

    def _add_crowded(self, slots: _RaggedArray) -> np.ndarray:
        """Sum the ceilings in each query's dense ``slots`` into a query-by-document matrix spanning all tiles."""
        num_queries, (num_tiles, height, width) = (
            len(slots.offsets) - 1,
            self.tiles.shape,
        )
        is_frequent = np.bincount(
            slots.values, minlength=height
        ) >= _FREQUENT_TERM_SHARE * (num_queries + _QUERIES_PER_GROUP / 8)
        frequent_slots = np.flatnonzero(is_frequent)
        frequent_by_query = slots.where(is_frequent.take(slots.values))
        indicators = np.zeros((num_queries, len(frequent_slots)), np.float32)
        indicators[
            offsets_to_segment_ids(frequent_by_query.offsets),
            (np.cumsum(is_frequent) - 1).take(frequent_by_query.values),
        ] = 1
        batches = list(
            _iter_padded_batches(
                slots.where(~is_frequent.take(slots.values)), self.layers
            )
        )
        dense_sums = np.empty((num_queries, num_tiles, width), self.ceilings.dtype)
        for tile_index, tile in enumerate(self.tiles):
            tile_sums = np.zeros((num_queries, width), dense_sums.dtype)
            for queries, padded_slots in batches:
                byte_sums = np.add.reduce(
                    tile.take(padded_slots, axis=0), dtype=np.uint8, initial=None
                )
                tile_sums[queries] = np.add.reduce(byte_sums, dtype=dense_sums.dtype)
            if len(frequent_slots):
                tile_sums += (
                    indicators @ tile[frequent_slots].astype(np.float32)
                ).astype(dense_sums.dtype)
            dense_sums[:, tile_index] = tile_sums
        return dense_sums.reshape(num_queries, num_tiles * width)

    def _score(
        self,
        queries: np.ndarray,
        row_offsets: np.ndarray,
        dense: _RaggedArray,
        cells: np.ndarray,
        postings: np.ndarray,
        rows: np.ndarray,
        documents: np.ndarray,
    ) -> _ScoredPairs:
        """Score sorted pairs of ``queries[rows]`` and ``documents`` exactly.

        ``cells`` holds the flat query-by-document index of each of the sparse ``postings``.
        """
        pivot_cells = row_offsets[rows] + documents
        is_pivot = np.zeros(row_offsets[-1] + self.block.size + 1, bool)
        is_pivot[pivot_cells] = True
        matched = np.flatnonzero(is_pivot.take(cells, mode="clip"))
        pairs = np.searchsorted(pivot_cells, cells[matched])
        postings = postings[matched].astype(self.block.starts.dtype)
        idf = self.idf[np.searchsorted(self.block.starts, postings, "right") - 1]
        term_scores = self.bm25.scores(
            self.block.counts[postings], self.damping[documents[pairs]], idf
        )
        scores = np.bincount(pairs, term_scores, len(pivot_cells))
        return (
            queries[rows],
            self.ids[documents],
            scores + self._read_crowded(dense, queries[rows], documents),
        )

    def _read_crowded(
        self, dense: _RaggedArray, queries: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Return the exact score contribution of the ``dense`` lists to each query-document pair."""
        scores = np.zeros(len(queries))
        sizes = dense.offsets[queries + 1] - dense.offsets[queries]
        for chunk in _iter_chunk_slices(sizes):
            slots = dense.of(queries[chunk])
            counts = self.counts.take(
                (documents[chunk] * len(self.slot_idf)).repeat(sizes[chunk])
                + slots.values
            )
            matched = slots.where(counts > 0)
            damping = self.damping[documents[chunk]].repeat(np.diff(matched.offsets))
            term_scores = self.bm25.scores(
                counts.compress(counts > 0), damping, self.slot_idf.take(matched.values)
            )
            scores[chunk] = segment_sums(term_scores, matched.offsets)
        return scores


class QueryBatch:
    """A batch of queries, indexed like documents, that accumulates top-k hits across shards.

    For each query term, ``doc_freqs`` is its corpus-wide document frequency, and ``floors`` is a saturation that at
    least ``k`` documents reach.
    """

    def __init__(
        self,
        queries: Shard,
        doc_freqs: np.ndarray,
        bm25: Bm25,
        k: int,
        floors: np.ndarray | float = 0.0,
    ):
        self.ids = queries.ids
        self.vocabulary = queries.vocabulary
        self.idf = bm25.idf(doc_freqs)
        self.bm25 = bm25
        blocks = list(queries.blocks())
        min_scores = self.idf * floors
        terms = [
            block.terms.repeat(block.lengths)[np.argsort(block.rows, kind="stable")]
            for block in blocks
        ]
        sizes = np.concatenate([np.bincount(block.rows) for block in blocks])
        query_terms = _RaggedArray(np.concatenate(terms), lengths_to_offsets(sizes))
        groups = _iter_chunk_slices(
            np.maximum(sizes, _TERMS_PER_GROUP // _QUERIES_PER_GROUP), _TERMS_PER_GROUP
        )
        self.groups = [
            query_terms.of(np.arange(group.start, group.stop)) for group in groups
        ]
        self.tops = [
            TopKHits(np.maximum.reduceat(min_scores[terms], offsets[:-1]), k)
            for terms, offsets in self.groups
        ]

    def search(self, shard: Shard) -> None:
        """Search ``shard`` and merge the results into the running top-k hits."""
        search_shard(shard, [self])

    def hits(self) -> dict[str, np.ndarray]:
        """Return current hits as columns: ``place`` (index in the batch), ``query_id``, ``doc_id`` and ``score``."""
        group_offsets = lengths_to_offsets(
            [len(top_k.thresholds) for top_k in self.tops]
        )
        parts = (
            (offset + top_k.queries, top_k.ids, top_k.scores)
            for offset, top_k in zip(group_offsets, self.tops)
        )
        positions, ids, scores = map(np.concatenate, zip(*parts))
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        return {
            "place": positions,
            "query_id": self.ids[positions],
            "doc_id": ids[order],
            "score": scores[order],
        }


def search_shard(shard: Shard, batches: Sequence[QueryBatch]) -> None:
    """Search ``shard`` for all ``batches``, scoring each block once. The batches must share a scoring function."""
    idf = np.zeros(len(shard.vocabulary))
    term_ids_per_batch = []
    for batch in batches:
        terms, is_found = find(shard.vocabulary, batch.vocabulary)
        idf[terms[is_found]] = batch.idf[is_found]
        term_ids_per_batch.append(np.where(is_found, terms, -1).astype(np.int32))
    for block in shard.blocks():
        scored_block = _ScoredBlock(shard, block, idf[block.terms], batches[0].bm25)
        term_to_list = np.full(len(idf) + 1, -1, np.int32)
        term_to_list[block.terms] = np.arange(len(block.terms))
        for batch, terms in zip(batches, term_ids_per_batch):
            lists = term_to_list.take(terms)
            for group, top_k in zip(batch.groups, batch.tops):
                scored_block.search(
                    _RaggedArray(
                        lists.take(group.values).astype(np.intp), group.offsets
                    ),
                    top_k,
                )
        del scored_block
