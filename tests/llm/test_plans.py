"""Tests for the physical plans of the corpus operators, including staged intermediate steps."""

import re

import pytest

from movemart.llm import queries
from movemart.llm.fingerprints import locate_edits
from tests.compare import spy_on_writes


def edits_since_itself(spark, data_dir):
    docs = queries.read_documents(spark, data_dir)
    return locate_edits(docs, docs)


JVM_ONLY_QUERIES = [
    queries.source_mix,
    queries.personal_data_spans,
    queries.masked_documents,
    queries.quality_verdicts,
    queries.texts_without_boilerplate,
    edits_since_itself,
]


@pytest.fixture
def plans_of(spark_at_scale, sample_data, monkeypatch):
    def capture_plans(query) -> str:
        dfs = []
        spy_on_writes(monkeypatch, dfs.append)
        dfs.append(query(spark_at_scale, sample_data("0.001")))
        return "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for df in dfs
        )

    return capture_plans


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_udf_cross_join_or_unbounded_broadcast(plans_of, query):
    plans = plans_of(query)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    # Numbering the sources broadcasts one summary row per block, and the block count is bounded.
    assert plans.count("BroadcastExchange") == (1 if query is queries.source_mix else 0)


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.token_checksums])
def test_row_level_queries_use_one_map_in_arrow_without_shuffle(plans_of, query):
    plan = plans_of(query)
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
    assert not re.search("html|lang|n_chars", plan)
