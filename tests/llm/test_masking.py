"""Tests for PII masking. All addresses and numbers are synthetic."""

from movemart.llm.personal_data import find_personal_data, mask_personal_data
from movemart.llm.queries import masked_documents, read_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns


def reference_mask(text: str | None, spans: list) -> str | None:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return text and "".join(parts) + text[offset:]


def test_masks_only_detected_spans(spark_at_scale):
    filler = "é🚚x\r\n" * 211
    cases = [
        ("ann@example.org", "[EMAIL]", 1),
        ("ann@example.org", "[EMAIL]", 1),
        (
            "🚚 from 192.0.2.7,\nring +1 202 555 0100.",
            "🚚 from [IP],\nring [PHONE].",
            2,
        ),
        ("to ann@192.0.2.7.example.org today", "to [EMAIL] today", 2),
        ("paid by 4111 1111 1111 1111", "paid by [CARD]", 1),
        (" " * 1015 + "192.0.2.7", " " * 1015 + "[IP]", 1),
        (f"{filler} 192.0.2.7 " * 500, f"{filler} [IP] " * 500, 500),
        *((text, text, 0) for text in EDGE_CASE_TEXTS),
    ]
    ids = [None if i % 2 else 7 for i in range(len(cases))]
    sort_keys = [f"{i:02}" for i in range(len(cases))]
    docs = documents(spark_at_scale, [text for text, _, _ in cases], ids, sort_keys)
    docs = with_clashing_columns(docs, "digest", "spans", "chunks", "n_spans")
    masked = mask_personal_data(docs)
    rows = sorted(masked.collect(), key=lambda row: row.source)
    assert [(row.text, row.n_spans) for row in rows] == [case[1:] for case in cases]
    assert [row.doc_id for row in rows] == ids
    assert masked.columns == docs.columns
    assert {(row.digest, row.spans, row.chunks) for row in rows} == {("theirs",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert mask_personal_data(documents(spark, [])).collect() == []


def test_masked_sample_documents_match_reference(spark, sample_data):
    docs = read_documents(spark, sample_data("0.001"))
    spans = dict(find_personal_data(docs).collect())
    expected = {
        row.doc_id: reference_mask(row.text, spans[row.doc_id])
        for row in docs.collect()
    }
    masked = masked_documents(spark, sample_data("0.001")).collect()
    assert any(spans.values())
    assert {row.doc_id: row.text for row in masked} == expected
    assert all(row.n_chars == len(row.text) for row in masked if row.text is not None)
