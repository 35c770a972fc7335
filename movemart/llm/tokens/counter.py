"""Fast token counting for short runs of text."""

from functools import cached_property

import tiktoken

from movemart.llm.tokens.codec import SPLIT_PATTERN, Codec

MAX_SHORT_RUN_CHARS = 10_000


class TokenCounter:
    """A token counter that matches ``codec`` but uses tiktoken's native encoder for short runs.

    A long run is a single huge pre-token, which can overflow that encoder's stack. Long runs fall
    back to the codec, whose priority queue is designed for them.
    """

    def __init__(self, codec: Codec):
        if codec.pattern != SPLIT_PATTERN:
            raise ValueError(
                "Texts are cut into runs to suit the default split pattern only."
            )
        self._codec = codec

    def __call__(self, text: str) -> int:
        if len(text) > MAX_SHORT_RUN_CHARS:
            return self._codec.count(text)
        return len(self._compiled.encode_ordinary(text))

    @cached_property
    def _compiled(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "runs",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._codec.ranks,
            special_tokens={},
        )
