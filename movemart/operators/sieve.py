"""Bloom filters that prune non-matching rows before a shuffle.

A Bloom filter has some false positives but no false negatives. It only affects how many rows reach
the exact join or comparison that follows, and never changes the result.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from movemart.functions.columns import named_columns
from movemart.operators import skew
from movemart.sinks.folders import stage

MAX_FILTER_BYTES = 16 * 1024 * 1024
WORD_BYTES = 8
# The false positive rate is about 4% at KEYS_PER_WORD and 50% at MAX_KEYS_PER_WORD.
KEYS_PER_WORD = 8
MAX_KEYS_PER_WORD = 32
# Allocate one word per key up to this many keys, making false positives very rare.
SMALL_FILTER_WORDS = 2**16

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (46, 52, 58)
)


class BloomFilter:
    """A Bloom filter over the rows of ``keys``, stored as a broadcastable table of 64-bit words.

    The bit array uses at most ``max_bytes``. If that is too small for the number of keys,
    ``is_selective`` is false and callers should skip the filter.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        self._digests = keys.selectExpr(
            f"{skew.key_hash_expr(keys.columns)} AS _digest"
        )
        [num_keys] = self._digests.selectExpr("approx_count_distinct(_digest)").first()
        target_words = max(
            1, min(num_keys, SMALL_FILTER_WORDS), math.ceil(num_keys / KEYS_PER_WORD)
        )
        num_words = min(target_words, max_bytes // WORD_BYTES)
        self._word = f"pmod(_digest, {num_words}L)"
        self.is_selective = num_keys <= MAX_KEYS_PER_WORD * num_words

    def passing(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return rows that may match a key. The ``on`` columns must have the keys' data types."""
        return self._join(rows, on, "left_semi")

    def failing(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows the filter rejects, which definitely match no key."""
        return self._join(rows, on, "left_anti")

    def flag(self, rows: DataFrame, on: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the row passes the filter."""
        joined = self._join(rows, on, "left")
        return joined.selectExpr(
            "* EXCEPT (_word, _bits)", f"_word IS NOT NULL AS {flag_col}"
        )

    @cached_property
    def _words(self) -> DataFrame:
        hashes_by_word = self._digests.groupBy(*named_columns(_word=self._word))
        return stage(hashes_by_word.agg(*named_columns(_bits=f"bit_or({_MASK})")))

    def _join(self, rows: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        has_all_bits = expr(f"{self._word} = _word AND (~_bits & ({_MASK})) = 0")
        return (
            rows.selectExpr("*", f"{skew.key_hash_expr(on)} AS _digest")
            .join(broadcast(self._words), has_all_bits, how)
            .drop("_digest")
        )


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most non-matching rows before a join on the columns of ``keys``.

    Filtering is skipped if the join needs no shuffle, or if the session's broadcast threshold is
    too low for a selective Bloom filter.
    """
    max_bytes = min(MAX_FILTER_BYTES, skew.get_broadcast_threshold(rows))
    if max_bytes < WORD_BYTES or skew.is_small(rows) or skew.fits_broadcast(keys):
        return rows
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        # Equal values of different types have different hashes.
        return rows
    bloom_filter = BloomFilter(keys, max_bytes)
    return (
        bloom_filter.passing(rows, keys.columns) if bloom_filter.is_selective else rows
    )


def drop_repeats(
    rows: DataFrame, key: Sequence[str], whole_rows: bool = True
) -> DataFrame:
    """Return ``rows.distinct()``, or ``rows.dropDuplicates(key)`` if ``whole_rows`` is false.

    Only hashes of ``key`` are shuffled to find duplicate keys, and only candidate duplicates are
    compared and staged. All other rows are read from the source in their original order each time
    the result is used, so ``rows`` should be a stored or staged DataFrame.
    """
    dedup_columns = None if whole_rows else list(key)
    if not skew.is_small(rows):
        hash_counts = rows.groupBy(
            *named_columns(digest=skew.key_hash_expr(key))
        ).count()
        duplicate_filter = BloomFilter(
            stage(hash_counts.filter("count > 1").select("digest"))
        )
        if duplicate_filter.is_selective:
            hash_exprs = [skew.key_hash_expr(key)]
            deduplicated = stage(
                duplicate_filter.passing(rows, hash_exprs).dropDuplicates(dedup_columns)
            )
            return duplicate_filter.failing(rows, hash_exprs).unionByName(deduplicated)
    return stage(rows.dropDuplicates(dedup_columns))
