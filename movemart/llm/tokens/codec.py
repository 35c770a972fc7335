"""Byte-level BPE encoding and decoding of individual texts."""

import base64
import struct
from collections.abc import Callable, Mapping
from itertools import cycle
from typing import Self

import numpy as np
import pyarrow as pa
import regex

from movemart.llm.tokens.rank_queue import RankQueue

# The pre-token pattern that the public GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
# Together these limit the cache to roughly 100 MB per worker.
MAX_CACHE_ENTRIES = 600_000
MAX_CACHED_PRETOKEN_CHARS = 32


class Codec:
    """A BPE tokenizer backed by a table of merge ranks, where a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.pattern = pattern
        self.ranks = dict(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._split = regex.compile(pattern).findall
        self._queue = RankQueue(len(self._tokens))
        self._encoded = _PretokenCache(self._encode_piece)

    @classmethod
    def from_listing(cls, vocab_text: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Parse the contents of a ``.tiktoken`` file: one base64 token and its rank per line."""
        entries = (line.split() for line in vocab_text.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __reduce__(self) -> tuple:
        """Pickle only the vocabulary and the split pattern."""
        return type(self), (self.ranks, self.pattern)

    def encode(self, text: str) -> bytes:
        """Encode text as little-endian 32-bit token ids, without special-token handling."""
        return b"".join(
            map(self._encoded.__getitem__, self._split(text, concurrent=False))
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self.encode(text)) // ID_BYTES

    def decode(self, ids: np.ndarray | pa.Array | list[int]) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is not in the vocabulary."""
        try:
            tokens = self._tokens.take(pa.array(ids, pa.int64()))
        except IndexError:
            return None
        _, _, data_buffer = tokens.buffers()
        return (
            None
            if tokens.null_count
            else data_buffer.to_pybytes()[: tokens.total_values_length]
        )

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode()
        ids = [self.ranks[piece]] if piece in self.ranks else self._merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair until no pair forms a token.

        Parts are stored as a doubly linked list of start offsets. A merge changes the pairs on
        both sides; their stale entries stay in the queue and are skipped on a rank mismatch.
        """
        get_rank = self.ranks.get
        push = self._queue.push
        size = len(piece)
        prev_start = list(range(-1, size))
        next_start = list(range(1, size + 1))
        pair_ranks: list[int | None] = [None] * size
        for start in range(size - 1):
            pair_ranks[start] = rank = get_rank(piece[start : start + 2])
            if rank is not None:
                push(rank, start)

        for queued_rank, start in self._queue.drain():
            if pair_ranks[start] != queued_rank:
                continue
            pair_ranks[next_start[start]] = None
            next_start[start] = end = next_start[next_start[start]]
            prev_start[end] = start
            pair_ranks[start] = rank = (
                get_rank(piece[start : next_start[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, start)
            if start:
                left = prev_start[start]
                pair_ranks[left] = rank = get_rank(piece[left:end])
                if rank is not None:
                    push(rank, left)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids


class _PretokenCache(dict):
    """A bounded cache of encodings for short pre-tokens, with no bookkeeping on cache hits.

    Frequent pre-tokens appear early, so the newest entries are evicted when the cache is full.
    It is also cleared periodically, in case the corpus's word distribution has shifted.
    """

    def __init__(self, encode_fn: Callable[[str], bytes]):
        self._compute = encode_fn
        self._evictions = cycle([MAX_CACHE_ENTRIES // 20] * 199 + [MAX_CACHE_ENTRIES])

    def __missing__(self, piece: str) -> bytes:
        result = self._compute(piece)
        if len(piece) <= MAX_CACHED_PRETOKEN_CHARS:
            if len(self) >= MAX_CACHE_ENTRIES:
                for _ in range(next(self._evictions)):
                    self.popitem()
            self[piece] = result
        return result
