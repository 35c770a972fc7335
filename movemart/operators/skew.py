"""Input size estimation and hot key detection for handling data skew.

Nothing here affects query results. Sampling only determines how rows are partitioned across tasks.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.sinks.folders import stage

log = logging.getLogger(__name__)

# A group is hot if it fills at least this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.5
# Keep hot group splits much smaller than a partition so that hashing distributes them evenly.
SPLITS_PER_PARTITION = 16

MIN_SAMPLE_BYTES = 256 * 1024
SAMPLE_BYTES_PER_PARTITION = 2 * 1024
MAX_SAMPLE_BYTES = 4 * 1024 * 1024
MAX_SAMPLE_ROWS = 500_000
MIN_SAMPLE_HITS = 8

# Spark reports Long.MaxValue for a source of unknown size.
UNKNOWN_SIZE = 2**63 - 1
FALLBACK_SAMPLE_FRACTION = 0.001


@dataclass(frozen=True)
class HotGroup:
    """A skewed group's key hash, required split count and sorted sample positions (as JSON)."""

    digest: int
    pieces: int
    positions: list[str]


def key_hash_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that hashes a key of any type, including nulls, to a long."""
    return f"xxhash64({', '.join(columns) or 0})"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return df.sparkSession._jconf.numShufflePartitions()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of all sources the DataFrame scans."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input is within the broadcast threshold, and so fits in one task."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated output size is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= get_broadcast_threshold(df)


def stage_unless_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough to recompute cheaply."""
    return df if is_small(df) else stage(df)


def find_hot_groups(
    df: DataFrame, by: Sequence[str], position_expr: str | None = None
) -> list[HotGroup]:
    """Detect hot groups from a bounded sample and return them largest first.

    The number of groups is at most twice the shuffle partition count. ``position_expr`` is a
    struct expression to collect for each sampled row of a hot group.
    """
    positions_agg = "array()"
    if position_expr:
        json_expr = (
            "to_json(at, map('timestampNTZFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\"))"
        )
        positions_agg = (
            f"transform(sort_array(collect_list({position_expr})), at -> {json_expr})"
        )
    counts = (
        _sample_rows(df)
        .groupBy(*named_columns(key=repr(", ".join(by)), digest=key_hash_expr(by)))
        .agg(*named_columns(hits="count(*)", positions=positions_agg))
    )
    return next(iter(_hot_groups_by_key(counts).values()), [])


class HotKeys:
    """Hot keys for several columns of a DataFrame, detected lazily from one shared sample."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.rows = df
        self._columns = list(columns)

    def of(self, column: str) -> list[HotGroup]:
        """Return the hot groups for the given column."""
        return self._groups[column]

    @cached_property
    def _groups(self) -> dict[str, list[HotGroup]]:
        hash_entries = ", ".join(
            f"'{column}', {key_hash_expr([column])}" for column in self._columns
        )
        counts = (
            _sample_rows(self.rows)
            .selectExpr(f"explode(map({hash_entries})) AS (key, digest)")
            .groupBy("key", "digest")
            .agg(*named_columns(hits="count(*)", positions="array()"))
        )
        return dict.fromkeys(self._columns, []) | _hot_groups_by_key(counts)


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(_sample_fraction(df), seed=0).limit(MAX_SAMPLE_ROWS)


def _hot_groups_by_key(counts: DataFrame) -> dict[str, list[HotGroup]]:
    summaries = counts.groupBy("key").agg(
        *named_columns(
            sampled="sum(hits)",
            frequent="collect_list(struct(hits, digest, positions))"
            f" FILTER (WHERE hits >= {MIN_SAMPLE_HITS})",
        )
    )
    num_partitions = get_shuffle_partitions(counts)
    groups = defaultdict(list)
    for key, sample_size, candidates in summaries.collect():
        for hits, key_hash, positions in sorted(candidates, reverse=True):
            partitions_filled = num_partitions * hits / sample_size
            if partitions_filled >= HOT_PARTITION_SHARE:
                num_splits = math.ceil(partitions_filled * SPLITS_PER_PARTITION)
                groups[key].append(HotGroup(key_hash, num_splits, positions))
    for key, hot_groups in groups.items():
        log.info("Splitting %d hot groups of (%s)", len(hot_groups), key)
    return dict(groups)


def in_groups_condition(groups: Sequence[HotGroup], by: Sequence[str]) -> str:
    """Return a SQL predicate that matches rows in any of the given groups."""
    return (
        f"{key_hash_expr(by)} IN ({', '.join(f'{group.digest}L' for group in groups)})"
    )


def _sample_fraction(df: DataFrame) -> float:
    """Return a fraction that keeps the sample size roughly constant regardless of input size."""
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= UNKNOWN_SIZE:
        return FALLBACK_SAMPLE_FRACTION
    target_bytes = max(
        MIN_SAMPLE_BYTES, SAMPLE_BYTES_PER_PARTITION * get_shuffle_partitions(df)
    )
    return min(1.0, min(target_bytes, MAX_SAMPLE_BYTES) / max(input_bytes, 1))


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes (negative if disabled)."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
