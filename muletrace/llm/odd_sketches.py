"""MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014), computed for the sets within a single task.

Each MinHash sample of a set flips one bit of a bitmap. Shared samples cancel out in the XOR of two bitmaps, so its
population count reflects only the samples that differ. Similar sets have few of these, so a 128-byte sketch
estimates their similarity almost as accurately as 2,048 bytes of samples.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    greatest,
    lit,
    log,
    when,
    zip_with,
)

from muletrace.llm.arrays import GOLDEN_RATIO_64, mix64


def hamming_distance(left_sketch: Column | str, right_sketch: Column | str) -> Column:
    """Return the number of bits that differ between two sketches."""
    bit_counts = zip_with(
        left_sketch, right_sketch, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return aggregate(bit_counts, lit(0), lambda acc, count: acc + count)


@dataclass(frozen=True)
class Sketcher:
    """Computes set signatures tuned to find pairs with a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, ``miss`` bounds each of two false negative probabilities: sharing no band, and
    exceeding the maximum sketch distance. Both drop quickly above the threshold.
    """

    threshold: float = 0.8
    samples: int = 512
    bits: int = 1024
    bands: int = 48
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.bits < 64 or self.bits % 64:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the bits a multiple of 64."
            )
        if not self.band_samples:
            raise ValueError("These bands would miss too many pairs at this threshold.")

    @cached_property
    def band_samples(self) -> int:
        """Samples per band: the largest number that ``miss`` allows, since longer bands give fewer false positives."""
        band_sizes = range(self.samples // self.bands + 1)
        return max(
            size
            for size in band_sizes
            if (1 - self.threshold**size) ** self.bands <= self.miss
        )

    @cached_property
    def most_differing_bits(self) -> int:
        """Maximum Hamming distance of a candidate pair, derived from its exact distribution at the threshold."""
        set_bit_fraction = np.arange(self.bits + 1) / self.bits

        def apply_random_flip(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * set_bit_fraction, -1) + np.roll(
                pmf * (1 - set_bit_fraction), 1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            pmf = self.threshold * pmf + (1 - self.threshold) * apply_random_flip(
                apply_random_flip(pmf)
            )
        return int(np.flatnonzero(np.cumsum(pmf[::-1])[::-1] > self.miss)[-1])

    def similarity(self, distance: Column) -> Column:
        """Estimate Jaccard similarity from the Hamming ``distance``, returning 0 if the sketches look unrelated."""
        estimate = 1 + log(1 - 2 * distance / self.bits) * self.bits / (
            4 * self.samples
        )
        return when(distance.isNotNull(), greatest(estimate, lit(0.0)))

    def sign(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return band keys and sketch words, one row of each per set of 64-bit ``hashes``. Empty sets get zeros."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        num_sets = len(offsets) - 1
        band_keys = np.zeros((self.bands, len(non_empty)), np.uint64)
        parities = np.zeros((num_sets, self.bits), bool)
        # An odd multiplier permutes the odd 32-bit integers, which is sufficient because the hashes are already random.
        elements = hashes.astype(np.uint32) | 1
        salts = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        permuted = np.empty_like(elements)
        for sample, (salt, multiplier) in enumerate(
            zip(salts, salts.astype(np.uint32) | 1)
        ):
            min_hashes = mix64(
                np.minimum.reduceat(
                    np.multiply(elements, multiplier, out=permuted), starts
                )
                + salt
            )
            parities[non_empty, min_hashes % np.uint64(self.bits)] ^= True
            if sample < self.bands * self.band_samples:
                band_keys[sample // self.band_samples] += min_hashes
        bands = np.zeros((num_sets, self.bands), np.int64)
        bands[non_empty] = band_keys.T.view(np.int64)
        return bands, np.packbits(parities, axis=1).view(np.int64)
