"""Skew-aware stream deduplication."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from movemart.operators import skew


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], sample_from: DataFrame
) -> DataFrame:
    """Keep the first row per ``key``. Rows that share a key must be exact duplicates.

    Spark's streaming deduplication shuffles all duplicates of a row to one task. If the incoming
    rows in ``sample_from`` are skewed on the key columns they contain, each task first deduplicates
    within its own Arrow batches. That step is stateless, so it can safely be added or removed
    between runs.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    sample_key = [column for column in key if column in sample_from.columns]
    if not skew.is_small(sample_from) and skew.find_hot_groups(sample_from, sample_key):
        stream = stream.mapInArrow(deduplicate_batches, stream.schema)
    return stream.dropDuplicates(list(key))
