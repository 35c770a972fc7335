"""A priority queue over BPE merge ranks, backed by a two-level bitmap."""

from collections.abc import Iterator
from heapq import heappop, heappush

WORD_BITS = 256


class RankQueue:
    """A bucket queue of positions, ordered by lowest rank and then by leftmost position.

    Each bit in a word marks a non-empty bucket, and each bit in the summary marks a non-zero word.
    Low ranks map to high bits, so ``bit_length`` acts as find-first-set. The cost of finding the
    next rank is therefore independent of the number of queued positions.
    """

    __slots__ = ("_buckets", "_last_rank", "_summary", "_words")

    def __init__(self, n_ranks: int):
        self._last_rank = n_ranks - 1
        self._buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self._words = [0] * (n_ranks // WORD_BITS + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position. Safe to call while the queue is being drained."""
        slot = self._last_rank - rank
        bucket = self._buckets[slot]
        if not bucket:
            word_index = slot // WORD_BITS
            self._words[word_index] |= 1 << slot % WORD_BITS
            self._summary |= 1 << word_index
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield (rank, position) pairs in priority order until the queue is empty."""
        words = self._words
        buckets = self._buckets
        last_rank = self._last_rank
        while self._summary:
            word_index = self._summary.bit_length() - 1
            bit_index = words[word_index].bit_length() - 1
            slot = word_index * WORD_BITS + bit_index
            bucket = buckets[slot]
            position = heappop(bucket)
            if not bucket:
                words[word_index] ^= 1 << bit_index
                if not words[word_index]:
                    self._summary ^= 1 << word_index
            yield last_rank - slot, position
