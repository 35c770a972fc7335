"""Tokenization of texts into hashed word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle. Null texts and texts without words produce none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    word_offsets = np.concatenate(
        ([0], np.cumsum(is_word.to_numpy(zero_copy_only=False)))
    )

    shingles = _compute_rolling_hashes(hashes, width)
    for start, end in pairwise(word_offsets[tokens.offsets.to_numpy()].tolist()):
        if end - start < width:
            yield _compute_rolling_hashes(hashes[start:end], max(end - start, 1))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.concatenate(([True], sorted_shingles[1:] != sorted_shingles[:-1]))
            ]


def _compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + len(window_hashes)]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes
