"""A segment tree for incrementally updating a text's token count after edits."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import regex

Count = Callable[[str], int]

LEAF_CHARS = 256
# Matches pre-token boundaries that can be identified from the two adjacent characters alone. The
# text between two such boundaries therefore encodes identically regardless of its context.
PRETOKEN_BOUNDARY = regex.compile(r"\p{L}(?!\p{L})|\p{N}(?!\p{N})|\S(?=\s)")


@dataclass
class SegmentTree:
    """Character and token counts for each run of pre-tokens, with sums for each subtree.

    Node 1 is the root and node ``n`` has the children ``2n`` and ``2n + 1``. The second half of
    each list holds the leaves, some of which may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, count_fn: Count) -> Self:
        """Build a tree by encoding the full text."""
        runs = _split_into_runs(text, LEAF_CHARS)
        return cls(
            _build_sum_tree(list(map(len, runs))),
            _build_sum_tree(list(map(count_fn, runs))),
        )

    @property
    def total(self) -> int:
        """The total number of tokens in the text."""
        return self.tokens[1]

    def replace(
        self, text: str, start: int, end: int, replacement: str, count_fn: Count
    ) -> int:
        """Update the counts for replacing ``text[start:end]``; return the re-encoded length.

        Only the leaves from one character before the edit to one after it are re-encoded. Their
        outer boundaries remain valid because the characters on both sides are unchanged.
        """
        first_leaf, first_offset = self._leaf_at(max(start - 1, 0))
        last_leaf, last_offset = self._leaf_at(max(min(end, len(text) - 1), 0))
        region = (
            text[first_offset:start]
            + replacement
            + text[end : last_offset + self.chars[last_leaf]]
        )
        leaves = range(first_leaf, last_leaf + 1)
        chars_per_leaf = len(region) // len(leaves) + 1
        if chars_per_leaf <= 2 * LEAF_CHARS:
            runs = iter(_split_into_runs(region, chars_per_leaf))
            for leaf in leaves:
                run = next(runs, "")
                _set_leaf(self.chars, leaf, len(run))
                _set_leaf(self.tokens, leaf, count_fn(run))
        else:
            self._grow(leaves, _split_into_runs(region, LEAF_CHARS), count_fn)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character position."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _grow(self, replaced_leaves: range, runs: list[str], count_fn: Count) -> None:
        """Rebuild the tree to fit the new runs, reusing the counts of unchanged leaves."""
        nodes = list(zip(self.chars, self.tokens, strict=True))
        nodes[replaced_leaves.start : replaced_leaves.stop] = [
            (len(run), count_fn(run)) for run in runs
        ]
        leaves = [leaf for leaf in nodes[len(self.chars) // 2 :] if leaf[0]]
        self.chars, self.tokens = (
            _build_sum_tree(list(sizes)) for sizes in zip(*leaves, strict=True)
        )


def _split_into_runs(text: str, min_chars: int) -> list[str]:
    """Split at pre-token boundaries into runs of at least ``min_chars``; the last may be shorter."""
    runs, start = [], 0
    while start < len(text):
        boundary = PRETOKEN_BOUNDARY.search(text, start + min_chars - 1)
        end = boundary.end() if boundary else len(text)
        runs.append(text[start:end])
        start = end
    return runs


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


def _set_leaf(nodes: list[int], node: int, value: int) -> None:
    delta = value - nodes[node]
    while node:
        nodes[node] += delta
        node //= 2
