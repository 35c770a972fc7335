"""Parity sketches of shingle sets, and the bounds that guarantee no false negatives.

Each shingle flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming
distance between their sketches is at most the size of their symmetric difference. Matching sets
differ in few shingles, so if the sketch is partitioned into more blocks than that, the pigeonhole
principle guarantees that some blocks are equal.

Sketches are comparable only at the same width, which depends on the size band: band ``b`` covers
pairs whose larger set has up to ``2**b`` shingles. A set near a band's upper bound is also sketched
in the next band.
"""

import math
from dataclasses import dataclass

import numpy as np

LOWEST_BAND = 6
BLOCK_BITS = 16
# Blocks per differing shingle allowed in a band. The extra blocks let a set skip those that are
# empty or contain only boilerplate, which would generate too many candidates.
BLOCKS_PER_DIFFERENCE = 1.35
# The low bits of a block key, which store its band.
BAND_MASK = 63


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: Jaccard similarity of at least ``percent`` on ``shingle_words``-word shingles."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.percent not in range(1, 101) or self.shingle_words < 1:
            raise ValueError(
                "Give a whole percentage from 1 to 100 and at least one word."
            )

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can have a match, starting with its own."""
        return (
            range(get_size_band(size), get_size_band(self._largest_partner(size)) + 1)
            if size
            else range(0)
        )

    def allowance(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set and any match in ``band``."""
        combined_size = size + min(2**band, self._largest_partner(size))
        return combined_size * (100 - self.percent) // (100 + self.percent)

    def bits(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the parity sketch packed into 64-bit words."""
        width = self._width(band)
        bucket_counts = np.bincount(
            _get_bucket_indices(shingles, width), minlength=width
        )
        return np.packbits(bucket_counts % 2 == 1).view(np.int64)

    def block_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each non-empty block.

        A block has too few bits to be selective across a corpus, so its key is a wider parity: the
        XOR of its shingles' full hashes. Blocks with the same shingles still have the same key.
        """
        width = self._width(band)
        parities = np.zeros(width // BLOCK_BITS, np.int64)
        np.bitwise_xor.at(
            parities,
            _get_bucket_indices(shingles, width) // BLOCK_BITS,
            shingles.view(np.int64),
        )
        return parities[parities != 0] & ~BAND_MASK | band

    def _largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def _width(self, band: int) -> int:
        min_blocks = BLOCKS_PER_DIFFERENCE * (self.allowance(2**band, band) + 1)
        return 64 * math.ceil(min_blocks * BLOCK_BITS / 64)


def get_size_band(size: int) -> int:
    """Return the band for a pair whose larger set has ``size`` shingles."""
    return max(LOWEST_BAND, (size - 1).bit_length())


def _get_bucket_indices(shingles: np.ndarray, width: int) -> np.ndarray:
    return (shingles % np.uint64(width)).view(np.int64)
