"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from movemart.sinks.folders import get_shared_folder, stage
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
)

CLEAN_DOCUMENTS = {n: generate_text(n, 100) for n in range(200)}
DIRTY_DOCUMENTS = {
    200: "too short",
    201: " ".join([generate_text("loop", 10)] * 5),
    202: None,
    203: CLEAN_DOCUMENTS[0].upper(),
    204: edited(CLEAN_DOCUMENTS[1], 1, 0),
}


@pytest.fixture(scope="module")
def planted_data(tmp_path_factory) -> str:
    """Write clean and dirty texts in two sources, with a menu on 50% and a notice on 4% of the clean ones."""
    texts = [
        f"Home | About\n{text}" if n < 100 else text
        for n, text in CLEAN_DOCUMENTS.items()
    ]
    texts[9::25] = [f"{text}\nAll rights reserved" for text in texts[9::25]]
    texts += DIRTY_DOCUMENTS.values()
    table = make_document_table(texts, sources=["ab"[n % 2] for n in range(len(texts))])
    data_dir = tmp_path_factory.mktemp("planted")
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, planted_data) -> dict:
    stage_outputs = {}
    docs = spark.read.parquet(f"{planted_data}/documents.parquet")
    for name, apply_stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = stage(apply_stage(spark, docs, planted_data))
    return stage_outputs


def test_each_cleaning_stage_removes_its_injected_defects(results):
    texts = {
        name: dict(collect_sorted_rows(results[name], "doc_id", "text"))
        for name in list(results)[:3]
    }
    assert (
        set(texts["quality_rules"])
        == set(texts["line_dedup"])
        == {*CLEAN_DOCUMENTS, 203, 204}
    )
    assert texts["quality_rules"][9] == f"{CLEAN_DOCUMENTS[9]}\nAll rights reserved"
    assert texts["jaccard_join"] == CLEAN_DOCUMENTS
    assert set(collect_sorted_rows(results["jaccard_join"], "n_chars")) == {
        (len(CLEAN_DOCUMENTS[0]),)
    }


def test_source_mix_matches_weights_and_tokens_round_trip(results):
    assert Counter(collect_sorted_rows(results["source_mixing"], "source")) == {
        ("a",): 67,
        ("b",): 133,
    }
    assert collect_sorted_rows(results["byte_bpe"], "doc_id", "decoded_sha256") == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in collect_sorted_rows(
            results["source_mixing"], "doc_id", "text"
        )
    ]


def test_run_matches_stagewise_result_and_cleans_up_intermediates(
    spark, planted_data, results
):
    staging_root = Path(urlparse(get_shared_folder(spark)).path, "movemart")
    existing_dirs = set(staging_root.glob("stage-*"))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, planted_data)
    ) == collect_sorted_rows(results["byte_bpe"])
    assert len(set(staging_root.glob("stage-*")) - existing_dirs) == 1


@pytest.mark.parametrize(
    ("name", "rows_kept"),
    [
        ("quality_rules", 2),
        ("line_dedup", 22),
        ("jaccard_join", 11),
        ("source_mixing", 14),
        ("byte_bpe", 22),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, rows_kept):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 60_000)]
    docs = documents(spark, texts * 2, [None, *range(10)] * 2, [None] * 22)
    docs = with_clashing_columns(
        docs, "kept", "n_dropped_lines", "repetitions", "token_ids"
    )
    apply_stage = dict(corpus_pipeline.STAGES)[name]
    result = apply_stage(spark, docs, "unused")
    assert len(collect_sorted_rows(result)) == rows_kept
    assert (
        name == "byte_bpe" or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert collect_sorted_rows(apply_stage(spark, docs.limit(0), "unused")) == []
