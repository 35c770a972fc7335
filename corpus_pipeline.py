"""Build a cleaned, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last return exactly ``DOCUMENT_COLUMNS``, dropping any extra input columns. Empty input produces
empty output. A null id, language or source is treated like any other value.

Usage: ``python corpus_pipeline.py training_corpus --data-dir DIR --output-dir DIR``
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from movemart.cli import main
from movemart.llm.expressions import has_word
from movemart.llm.jaccard.join import drop_near_duplicates
from movemart.llm.line_dedup import drop_boilerplate
from movemart.llm.mixing import mix_sources
from movemart.llm.quality import judge_quality
from movemart.llm.queries import read_documents, build_default_weights, tokenize
from movemart.sinks.folders import stage_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's most frequent lines; drop null, short, repetitive or over-stripped texts."""
    return _recompute_n_chars(judge_quality(docs).filter("kept"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop boilerplate-only documents."""
    return _recompute_n_chars(
        drop_boilerplate(docs).filter(f"n_dropped_lines = 0 OR {has_word('text')}")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times with its original id."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), build_default_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, with checksums of the ids and decoded text. Null text is treated as empty."""
    return tokenize(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a directory.

    Each stage's output is written as Parquet to the shared staging directory and read back by the
    next stage. Only the final stage's files are retained.
    """

    def apply_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return stage_result(spark, apply_stages)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(*DOCUMENT_COLUMNS[:-1], "bigint(length(text)) AS n_chars")


if __name__ == "__main__":
    main(jobs={"training_corpus": run}, program="corpus_pipeline.py")
