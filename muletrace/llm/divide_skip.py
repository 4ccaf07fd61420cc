"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008), over the bounded group of sets held by one task.

A set that is similar to a query must appear in at least T of the query's posting lists. All but the L longest lists
are merged with a heap to find the sets that appear in at least T - L of them. Only those candidates are looked up in
the long lists, by binary search.

For the merge, each list is stored as a sparse bitmap: 64-bit words with one bit per set, omitting empty words. The heap
merges and skips whole words. On sparse lists this matches the published algorithm, and on dense lists one step covers
up to 64 sets.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from itertools import pairwise

import numpy as np

from muletrace.llm.arrays import (
    find,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)

# The paper's coefficient for the cost of a probe relative to a merge step.
_MU = 0.0085


def merge_skip(
    sorted_lists: list[list[int]], min_count: int
) -> tuple[list[int], list[int]]:
    """Return the values that appear in at least ``min_count`` of the ascending ``sorted_lists``, and their counts.

    If the smallest value misses the threshold, no value below the ``min_count``-th smallest list head can reach it,
    so all preceding lists skip ahead to that head.
    """
    heap = [
        (values[0], list_id, 0) for list_id, values in enumerate(sorted_lists) if values
    ]
    heapq.heapify(heap)
    matches, counts = [], []
    while len(heap) >= min_count:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            matches.append(smallest)
            counts.append(len(popped))
            target = smallest + 1
        else:
            popped.extend(
                heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
            )
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(sorted_lists[list_id], target, position)
            if position < len(sorted_lists[list_id]):
                heapq.heappush(
                    heap, (sorted_lists[list_id][position], list_id, position)
                )
    return matches, counts


class InvertedIndex:
    """Maps each element to its posting list: the sorted IDs of the sets that contain it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self.sets = len(offsets) - 1
        self._offsets = offsets
        _, self._list_of, self._lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        set_ids = offsets_to_segment_ids(offsets)
        self._keys = np.sort(self._list_of * self.sets + set_ids)
        self._holders, self._starts = self._keys % self.sets, lengths_to_offsets(
            self._lengths
        )

        word_offsets = find_run_offsets(self._keys - self._holders % 64)
        self._word_numbers, self._word_starts = self._holders[
            word_offsets[:-1]
        ] // 64, np.searchsorted(word_offsets, self._starts)
        self._word_bits = segment_sums(
            np.uint64(1) << (self._holders % 64).astype(np.uint64), word_offsets
        )

        # With near-duplicates, most lists contain nearly every set, so it is cheaper to search the few missing IDs.
        self._is_full = self._lengths * 2 > self.sets
        self._full_number = np.cumsum(self._is_full) - 1
        is_missing = np.ones((self._is_full.sum(), self.sets), bool)
        in_dense_list = self._is_full[self._list_of]
        is_missing[
            self._full_number[self._list_of[in_dense_list]], set_ids[in_dense_list]
        ] = False
        self._gaps = np.nonzero(is_missing)[1]
        self._gap_starts = lengths_to_offsets(is_missing.sum(axis=1))

    def _lists_of(self, query_id: int) -> np.ndarray:
        return self._list_of[self._offsets[query_id] : self._offsets[query_id + 1]]

    def meeting(self, query_id: int) -> np.ndarray:
        """Return the IDs of the sets that overlap set ``query_id``, repeated once per shared element."""
        list_ids = self._lists_of(query_id)
        return self._holders[
            concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        ]

    def search(
        self, query_id: int, min_overlap: int, eligible_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible sets that share at least ``min_overlap`` elements with the query, and their overlaps.

        ``eligible_ids`` must be in ascending order.
        """
        list_ids = self._lists_of(query_id)
        starts = np.searchsorted(self._keys, list_ids * self.sets + eligible_ids[0])
        lengths = (
            np.searchsorted(
                self._keys, list_ids * self.sets + eligible_ids[-1], "right"
            )
            - starts
        )
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return eligible_ids[:0], eligible_ids[:0]
        num_long_lists = min(
            min_overlap - 1, int(min_overlap / (_MU * math.log2(lengths.max()) + 1))
        )
        long_idx = longest_first[:num_long_lists]
        short_idx = longest_first[num_long_lists:]

        candidates, overlaps = self._merge(
            list_ids[short_idx], min_overlap - num_long_lists, eligible_ids
        )
        overlaps += self._probe(list_ids[long_idx], candidates)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge(
        self, list_ids: np.ndarray, min_count: int, eligible_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible sets that appear in at least ``min_count`` of the short lists, and their counts."""
        is_eligible = np.zeros(self.sets + -self.sets % 64, bool)
        is_eligible[eligible_ids] = True
        lengths = self._word_starts[list_ids + 1] - self._word_starts[list_ids]
        positions = concat_ranges(self._word_starts[list_ids], lengths)
        word_ids = self._word_numbers[positions]
        bits = (
            self._word_bits[positions]
            & np.packbits(is_eligible, bitorder="little").view("<u8")[word_ids]
        )
        offsets = lengths_to_offsets(
            segment_sums(bits > 0, lengths_to_offsets(lengths))
        )
        word_ids = word_ids[bits > 0]
        bits = bits[bits > 0]

        word_id_list = word_ids.tolist()
        matched_word_ids, match_counts = merge_skip(
            [word_id_list[start:end] for start, end in pairwise(offsets.tolist())],
            min_count,
        )
        matched_word_ids = np.array(matched_word_ids, np.int64)
        matched_idx = np.flatnonzero(find(matched_word_ids, word_ids)[1])
        matched_bytes = (
            bits[matched_idx[np.argsort(word_ids[matched_idx])]]
            .astype("<u8")
            .view(np.uint8)
        )
        membership = np.unpackbits(matched_bytes, bitorder="little").reshape(-1, 64)
        counts = np.add.reduceat(
            membership, lengths_to_offsets(match_counts)[:-1], dtype=np.int64
        )
        word_idx, bit_idx = np.nonzero(counts >= min_count)
        return matched_word_ids[word_idx] * 64 + bit_idx, counts[word_idx, bit_idx]

    def _probe(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count how many of the long lists contain each candidate. ``candidates`` must be in ascending order."""
        dense_idx = self._full_number[list_ids[self._is_full[list_ids]]]
        sparse_ids = list_ids[~self._is_full[list_ids]]
        hits = find(self._keys, sparse_ids[:, None] * self.sets + candidates)[1].sum(
            axis=0
        )
        missing_ids = self._gaps[
            concat_ranges(
                self._gap_starts[dense_idx],
                self._gap_starts[dense_idx + 1] - self._gap_starts[dense_idx],
            )
        ]
        indices, is_candidate = find(candidates, missing_ids)
        return (
            hits
            + len(dense_idx)
            - np.bincount(indices[is_candidate], minlength=len(candidates))
        )
