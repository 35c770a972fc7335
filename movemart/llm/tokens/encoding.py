"""BPE encoding and decoding for DataFrames.

Rows are processed independently without a shuffle, so duplicates are preserved and empty input
gives empty output. Only the vocabulary is broadcast. Output columns overwrite existing columns of
the same names.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from movemart import files
from movemart.llm.batches import replace_columns
from movemart.llm.tokens.codec import SPLIT_PATTERN, Codec


def load_codec(
    spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> Codec:
    """Load a codec from a ``.tiktoken`` file on any file system that Spark can read."""
    return Codec.from_listing(files.read_text(spark, ranks_file), pattern)


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """Replace ``text`` with its ``token_ids``. Null or empty text gives an empty array."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> Iterator[tuple]:
        return ((ids,) for ids in _encoded(broadcast_codec.value, texts))

    return replace_columns(docs, ["text"], encode_batch, "token_ids array<int>")


def decode_ids(docs: DataFrame, codec: Codec) -> DataFrame:
    """Replace ``token_ids`` with the ``decoded`` bytes, or null for null input or an unknown id."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(id_lists: pa.Array) -> Iterator[tuple]:
        for ids in id_lists:
            yield (broadcast_codec.value.decode(ids.values) if ids.is_valid else None,)

    return replace_columns(docs, ["token_ids"], decode_batch, "decoded binary")


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode in one pass, so callers can verify that the encoding is lossless.

    Replaces ``text`` with its ``token_ids``, the ``decoded`` bytes and ``ids_sha256``, the
    checksum of the ids as little-endian 32-bit integers. Null text is treated as empty.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip_batch(texts: pa.Array) -> Iterator[tuple]:
        for ids in _encoded(broadcast_codec.value, texts):
            yield ids, broadcast_codec.value.decode(ids), hashlib.sha256(
                ids
            ).hexdigest()

    output_schema = "token_ids array<int>, decoded binary, ids_sha256 string"
    return replace_columns(docs, ["text"], round_trip_batch, output_schema)


def _encoded(codec: Codec, texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(codec.encode(text or ""), "<i4") for text in texts.to_pylist()
    )
