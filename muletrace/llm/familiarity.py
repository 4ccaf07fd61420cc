"""Score the familiarity of a text's spelling, vocabulary and word order, using hashed n-gram counts of trusted text.

Trusted texts are split into two folds by hash, and a text is always scored against the opposite fold. This prevents
leakage: a trusted text is never scored against its own n-grams, so it scores no higher than any other good text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muletrace.llm.arrays import GOLDEN_RATIO_64, mix64, segment_sums
from muletrace.llm.text import Texts, iter_text_chunks

# A "seam" is a word-boundary bigram: the last character of a word and the first of the next, with case preserved.
NGRAM_SIGNALS = (
    "familiar_letter_triples",
    "familiar_words",
    "fitting_word_pairs",
    "fitting_seams",
)

_NGRAM_KINDS = ("triple", "word", "pair", "end", "start", "seam")
_HASH_BITS = 17
# Short texts give noisy estimates, so each mean is smoothed with this many neutral pseudo-observations.
_PRIOR_NGRAMS = 10


def _slots(texts: Texts, other_half: bool) -> dict[str, np.ndarray]:
    """Return, for each n-gram kind, the hash bucket of the n-gram ending at each byte or word of ``texts``."""
    words = texts.words
    fold_offset = (
        (mix64(segment_sums(words.hashes, words.offsets)) & np.uint64(1)).astype(
            np.int32
        )
        ^ other_half
    ) << _HASH_BITS

    def lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[offsets] = 0
        return shifted[:-1]

    letters = texts.lowered[:-8].astype(np.uint32)
    trigrams = (
        lag(lag(letters, texts.byte_offsets) << 8 | letters, texts.byte_offsets) << 8
        | letters
    )
    start_byte, end_byte = (
        texts.bytes[positions].astype(np.uint64)
        for positions in (words.starts, words.starts + words.lengths - 1)
    )
    end_byte = lag(end_byte, words.offsets)
    bigrams = mix64(lag(words.hashes, words.offsets)) + words.hashes
    word_keys = {
        "word": words.hashes,
        "pair": bigrams,
        "end": end_byte,
        "start": start_byte,
        "seam": end_byte << np.uint64(8) | start_byte,
    }

    word_fold_offset = np.repeat(fold_offset, np.diff(words.offsets))
    buckets = {
        kind: (keys * GOLDEN_RATIO_64 >> 64 - _HASH_BITS).astype(np.int32)
        | word_fold_offset
        for kind, keys in word_keys.items()
    }
    trigrams = (trigrams * np.uint32(GOLDEN_RATIO_64 >> 32) >> 32 - _HASH_BITS).view(
        np.int32
    )
    return buckets | {
        "triple": trigrams | np.repeat(fold_offset, np.diff(texts.byte_offsets))
    }


def count_hash_buckets(texts: Texts) -> np.ndarray:
    """Count the n-grams of ``texts`` by kind and hash bucket."""
    buckets = _slots(texts, other_half=False)
    return np.stack(
        [np.bincount(buckets[kind], minlength=2 << _HASH_BITS) for kind in _NGRAM_KINDS]
    )


def count_ngrams(trusted_df: DataFrame) -> np.ndarray:
    """Aggregate :func:`count_hash_buckets` over the ``text`` column. The result has a fixed size of about 6 MB."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(count_hash_buckets(texts) for _, texts in iter_text_chunks(batches))
        )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    nonzero_counts = (
        trusted_df.mapInArrow(count_partition, "slot long, count long")
        .groupBy("slot")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros((len(_NGRAM_KINDS), 2 << _HASH_BITS), np.float32)
    counts.reshape(-1)[nonzero_counts[0].to_numpy()] = nonzero_counts[1].to_numpy()
    return counts


def compute_ngram_signals(texts: Texts, counts: np.ndarray) -> np.ndarray:
    """Return one row of ``NGRAM_SIGNALS`` per text. Each is the dot product of a sparse n-gram vector with weights.

    Character trigrams and words are weighted by log frequency, capped at the average so that the most common language
    has no advantage. Word bigrams and word-boundary bigrams are weighted by smoothed pointwise mutual information
    (PMI): how much more often their two parts co-occur than expected by chance.
    """
    counts_by_kind = dict(zip(_NGRAM_KINDS, counts))
    buckets = _slots(texts, other_half=True)
    offsets = texts.words.offsets
    words_per_fold = max(counts_by_kind["word"].sum() / 2, 1)

    def score_frequency(kind: str) -> np.ndarray:
        frequencies = counts_by_kind[kind] / max(counts_by_kind[kind].sum(), 1)
        weights = np.log1p(counts_by_kind[kind])
        weights = np.minimum(weights, weights @ frequencies)
        return (weights - weights @ frequencies)[buckets[kind]]

    def score_pmi(
        kind: str, left_counts: np.ndarray, right_counts: np.ndarray
    ) -> np.ndarray:
        collision_baseline = np.median(counts_by_kind[kind][::64])
        return np.log(
            (counts_by_kind[kind][buckets[kind]] + 1)
            / (left_counts * right_counts / words_per_fold + collision_baseline + 1)
        )

    def smoothed_mean(values: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
        return segment_sums(values.astype(np.float64), segment_offsets) / (
            np.diff(segment_offsets) + _PRIOR_NGRAMS
        )

    word_counts, end_counts, start_counts = (
        counts_by_kind[kind][buckets[kind]] for kind in ("word", "end", "start")
    )
    prev_word_counts = np.insert(word_counts, 0, 0)
    prev_word_counts[offsets] = 0
    word_scores = (
        score_frequency("word"),
        score_pmi("pair", prev_word_counts[:-1], word_counts),
        score_pmi("seam", end_counts, start_counts),
    )
    return np.column_stack(
        [
            smoothed_mean(score_frequency("triple"), texts.byte_offsets),
            *(smoothed_mean(scores, offsets) for scores in word_scores),
        ]
    )
