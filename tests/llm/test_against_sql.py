"""Tests that queries expressible in SQL return the same rows as their reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from movemart.llm import queries
from movemart.plain_sql import load_plain_sql
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_table, edited, generate_text

QUERY_NAMES = [
    "near_duplicate_groups",
    "quality_verdicts",
    "texts_without_boilerplate",
    "url_verdicts",
]
# Synthetic URLs.
EDGE_CASE_URLS = [None, "", "example.org/es/", "HTTP://Www.EXAMPLE.org/en/17?a=/es/"]
EDGE_CASE_URLS += ["x://org", "://É.com/de/"]


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join([generate_text(0, 9)] * 3),
        generate_text(1, 30) + " a" * 9,
    ]
    texts += [
        f"Home | Page {n}\n{edited(generate_text(n % 9, 60), n % 3, n)}\nBye"
        for n in range(60)
    ]
    sources = [("a", "b", None)[n % 7 % 3] for n in range(len(texts))]
    pq.write_table(
        make_document_table(texts, sources=sources), data_dir / "documents.parquet"
    )
    pages = pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS})
    pq.write_table(pages, data_dir / "pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("inputs", ["sample", "odd_at_scale"])
@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(
    spark, spark_at_scale, sample_data, odd_data, name, inputs
):
    setups = {
        "sample": (spark, sample_data("0.01")),
        "odd_at_scale": (spark_at_scale, odd_data),
    }
    session, data_dir = setups[inputs]
    connection = duckdb.connect(config={"threads": 2})
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(load_plain_sql(name))
    result_df = getattr(queries, name)(session, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
