"""Order MinHash fingerprints, whose similarity reflects edit distance as well as shared vocabulary.

Each k-mer of a text is tagged with its occurrence number, so that repeats count. Each fingerprint entry randomly
permutes the tagged k-mers, selects the first few, restores their text order and hashes that tuple. Two texts match on
an entry if they select the same k-mers in the same order (Marçais et al., 2019).

Rehashing all k-mers for every entry would be slow. Instead they are placed on a few hash rings, and each entry
orders them clockwise from its own start point on a ring. This still gives each entry a uniformly random order.

These column expressions use only built-in functions, so they need no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

# A k-mer is packed into one long: its hash in the high bits and its 1-based position in the low bits.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_BITS = 64 - _POSITION_BITS

# The Unicode blocks for Thai, Lao, Burmese, Khmer, kana and Han characters, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for many array elements."""
    return transform(array(value), lambda bound: body(bound))[0]


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _indices(values: Column) -> Column:
    return sequence(lit(0), size(values) - 1)


def _sorted_kmers(tokens: Column, k: int) -> Column:
    """Return the k-mers sorted by hash, then position. Fewer than ``k`` tokens, including none, yield one k-mer."""

    def pack_kmer(position: Column) -> Column:
        return _kmer_hash(
            xxhash64(*(get(tokens, position + offset) for offset in range(-1, k - 1)))
        ).bitwiseOR(position)

    return sort_array(
        transform(sequence(lit(1), greatest(size(tokens) - k + 1, lit(1))), pack_kmer)
    )


def _occurrence_numbers(kmers: Column) -> Column:
    """Return the 1-based occurrence number of each of the sorted ``kmers``."""

    def enumerate_runs(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, run_idx: sequence(
                lit(1), end - nvl(get(ends, run_idx - 1), lit(-1))
            ),
        )

    run_ends = F.filter(
        _indices(kmers),
        lambda i: ~_kmer_hash(kmers[i]).eqNullSafe(_kmer_hash(get(kmers, i + 1))),
    )
    return flatten(_let(run_ends, enumerate_runs))


def _tuple_hash(ring: Column, start: Column, order: int) -> Column:
    """Take ``order`` consecutive k-mers from index ``start`` of the ring and hash them in text order."""
    selected = [ring[(start + offset) % size(ring)] for offset in range(order)]
    by_position = sort_array(
        array(*(struct(_kmer_position(kmer), _kmer_hash(kmer)) for kmer in selected))
    )
    return F.hash(by_position["col2"])


def _ring_entries(
    kmers: Column, occurrences: Column, seed: int, num_entries: int, order: int
) -> Column:
    """Compute the entries for one ring. Start points are sorted in among the k-mers as sentinels with position 0."""

    def hash_to_ring(kmer: Column, occurrence: Column) -> Column:
        return _kmer_hash(
            xxhash64(lit(seed), _kmer_hash(kmer).bitwiseOR(occurrence))
        ).bitwiseOR(_kmer_position(kmer))

    def extract_entries(ring_with_sentinels: Column) -> Column:
        sentinel_indices = F.filter(
            _indices(ring_with_sentinels),
            lambda i: _kmer_position(ring_with_sentinels[i]) == 0,
        )
        return _let(
            F.filter(ring_with_sentinels, lambda kmer: _kmer_position(kmer) != 0),
            lambda ring: transform(
                sentinel_indices,
                lambda sentinel_idx, num_preceding: _tuple_hash(
                    ring, sentinel_idx - num_preceding, order
                ),
            ),
        )

    start_points = lit(
        (np.arange(num_entries, dtype=np.int64) << _HASH_BITS) // num_entries
        << _POSITION_BITS
    )
    return _let(
        sort_array(concat(zip_with(kmers, occurrences, hash_to_ring), start_points)),
        extract_entries,
    )


def characters(text: Column | str) -> Column:
    """Tokenize ``text`` into code points. Use this tokenizer for short texts."""
    return regexp_extract_all(coalesce(text, lit("")), lit("(?s)."), 0)


def words_or_signs(text: Column | str) -> Column:
    """Tokenize ``text`` into words, or into single characters for scripts written without spaces."""
    token_pattern = (
        rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
    )
    return regexp_extract_all(coalesce(text, lit("")), lit(token_pattern), 0)


def compute_fingerprint(
    text: Column | str,
    k: int = 2,
    order: int = 2,
    rings: int = 2,
    entries_per_ring: int = 32,
    tokens: Callable[[Column | str], Column] = words_or_signs,
) -> Column:
    """Compute the fingerprint of the full ``text`` as an array of ``rings * entries_per_ring`` integers.

    Each entry covers ``order`` k-mers of ``k`` tokens. The result is never null: null, empty and blank texts share one
    fingerprint. Identical token sequences have identical fingerprints. Runs in O(n log n) time for n tokens.
    """

    def compute_entries(kmers: Column, occurrences: Column) -> Column:
        return concat(
            *(
                _ring_entries(kmers, occurrences, seed, entries_per_ring, order)
                for seed in range(rings)
            )
        )

    return _let(
        _let(tokens(text), lambda token_array: _sorted_kmers(token_array, k)),
        lambda kmers: _let(
            _occurrence_numbers(kmers),
            lambda occurrences: compute_entries(kmers, occurrences),
        ),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two fingerprints: 1 for identical texts, about 0 for unrelated ones."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per entry."""
    hex_entries = transform(
        fingerprint, lambda entry: lpad(F.hex(entry.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(hex_entries, ""))
