"""Word tokenization for Spark columns and for flat arrays inside tasks.

A word is a run of characters other than ASCII whitespace. Only A to Z are lowercased, so results do not depend on the
locale or Unicode version. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

from muletrace.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    count_unique_per_segment,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process texts in chunks of about this many bytes to keep their working arrays small and in the CPU cache.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def words(text: Column | str) -> Column:
    """Split ``text`` into words, preserving order and case."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def split_words_with_whitespace(text: Column | str) -> Column:
    """Split ``text`` into words with trailing whitespace, so consecutive words concatenate to the original passage."""
    return regexp_extract_all(
        coalesce(text, lit("")), lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
    )


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``."""
    return size(words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z in ``text``. Spark's ``lower`` is much faster, but would also change non-ASCII letters."""
    has_non_ascii = octet_length(text) > length(text)
    return when(
        has_non_ascii, translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(lower(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


class Texts:
    """A batch of texts in one contiguous UTF-8 buffer, for vectorized processing with NumPy."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.byte_offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.byte_offsets) - 1

    @cached_property
    def lowered(self) -> np.ndarray:
        """The lowercased bytes, padded with eight trailing zeros."""
        return np.frombuffer(self.bytes.tobytes().lower() + bytes(8), np.uint8)

    @cached_property
    def in_word(self) -> np.ndarray:
        """A boolean mask of the non-whitespace bytes."""
        return (self.bytes != 0x20) & (self.bytes - np.uint8(0x09) > 4)

    @cached_property
    def words(self) -> Tokens:
        """The words of all texts."""
        return Tokens(self, self.in_word)


class Tokens:
    """The runs of bytes selected by ``token_mask``. The tokens of text ``i`` start at index ``offsets[i]``."""

    def __init__(self, texts: Texts, token_mask: np.ndarray):
        padded = np.concatenate(([False], token_mask, [False]))
        is_continuation = padded[1:] & padded[:-1]
        is_continuation[texts.byte_offsets] = False
        self.starts = np.flatnonzero(padded[1:] ^ is_continuation)
        self.lengths = np.flatnonzero(padded[:-1] ^ is_continuation) - self.starts
        self.offsets = np.searchsorted(self.starts, texts.byte_offsets)
        self._octets = np.ndarray(
            len(texts.bytes) + 1, "<u8", texts.lowered, strides=(1,)
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight lowercased bytes into one integer for each position in ``starts``."""
        return self._octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full lowercased token."""
        hashes = (
            mix64(self.packed(self.starts, self.lengths))
            + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_tokens = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = self.packed(
            self.starts[token_indices] + block_offsets,
            self.lengths[token_indices] - block_offsets,
        )
        hashes[long_tokens] += segment_sums(
            mix64(mix64(blocks) + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(extra_block_counts),
        )
        return hashes


def shingle_sets(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and their offsets.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    word_counts = np.diff(tokens.offsets)
    padded_starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_starts[-1] + width, np.uint64)
    padded[concat_ranges(padded_starts[:-1], word_counts)] = mix64(tokens.hashes)
    rolling_hashes = np.zeros(padded_starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - width]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hashes = mix64(
        rolling_hashes[concat_ranges(padded_starts[:-1], shingle_counts)]
    ).view(np.int64)
    unique_hashes, _, offsets = count_unique_per_segment(
        hashes, lengths_to_offsets(shingle_counts)
    )
    return unique_hashes, offsets


def pieces(texts: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Yield ``texts`` in consecutive chunks of about ``CHUNK_BYTES``, each with its row slice. A text is never split."""
    bounds = find_run_offsets(Texts(texts).byte_offsets[1:] // CHUNK_BYTES).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield slice(start, end), Texts(texts[start:end])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Chunk the ``text`` column of each batch with :func:`pieces`, yielding each chunk with its slice of the batch."""
    for batch in batches:
        for row_slice, texts in pieces(batch["text"]):
            yield batch[row_slice], texts
