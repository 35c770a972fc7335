"""Tests for versioned tables and the shared staging directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from movemart.plans.quality.keys import KeyViolationError, assert_unique
from movemart.session import run_concurrently
from movemart.sinks import table as table_module
from movemart.sinks.folders import get_shared_folder, stage, staging_area
from movemart.sinks.table import Table
from tests.compare import collect_sorted_rows
from tests.tables import SimulatedCrash


@pytest.fixture
def pairs(spark):
    """Return a factory that builds a key-value DataFrame (``k``, ``v``) from SQL VALUES rows."""
    return lambda rows: spark.sql(
        f"SELECT string(k), v FROM VALUES {rows} AS pairs (k, v)"
    )


def test_upsert_replaces_all_matching_rows_and_deletes_retired_keys(
    spark, pairs, output_dir
):
    table = Table(spark, output_dir)
    table.replace(pairs("('a', 1), ('a', 2), ('b', 3), ('c', 4), (NULL, 5)"))
    table.upsert(
        pairs("('a', 6), (NULL, 7)"), ["k"], retire=pairs("('a', 0), ('b', 0)")
    )
    assert collect_sorted_rows(table.read()) == [(None, 7), ("a", 6), ("c", 4)]
    table.upsert(pairs("('b', 8), ('b', 8)"), ["k"], progress={"batch": 2})

    reopened = Table(spark, output_dir)
    assert collect_sorted_rows(reopened.read()) == [
        (None, 7),
        ("a", 6),
        ("b", 8),
        ("b", 8),
        ("c", 4),
    ]
    assert collect_sorted_rows(
        reopened.read(matching=pairs("('a', 0)").select("k"))
    ) == [("a", 6)]
    assert reopened.progress == {"batch": 2}


def test_compaction_keeps_patch_count_within_limit(
    spark, pairs, output_dir, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PATCHES", 2)
    table = Table(spark, output_dir)
    for n in range(5):
        table.upsert(
            pairs(f"('same', {n}), ('{n}', {n})"), ["k"], progress={f"batch {n}": n}
        )
        assert len(table.current_folders) <= 3
    assert collect_sorted_rows(table.read()) == [
        *((str(n), n) for n in range(5)),
        ("same", 4),
    ]
    assert len(table.progress) == 5
    version_folders = {str(folder) for folder in Path(output_dir).glob("v*")}
    assert (
        set(table.superseded_folders)
        == version_folders - set(table.current_folders)
        != set()
    )


def test_crashed_or_rejected_write_preserves_previous_version(
    spark, pairs, output_dir, stop_at_commit
):
    Table(spark, output_dir).replace(pairs("('a', 1)"))
    with pytest.raises(KeyViolationError):
        check_unique = partial(assert_unique, key="k")
        Table(spark, output_dir).replace(
            pairs("('b', 1), ('b', 2)"), check=check_unique
        )
    stop_at_commit("output", version=2)
    with pytest.raises(SimulatedCrash):
        Table(spark, output_dir).replace(pairs("('c', 1)"))
    assert collect_sorted_rows(Table(spark, output_dir).read()) == [("a", 1)]


def test_concurrent_writer_cannot_overwrite_committed_version(spark, pairs, output_dir):
    first_writer = Table(spark, output_dir)
    second_writer = Table(spark, output_dir)
    first_writer.replace(pairs("('a', 1)"))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs("('b', 2)"))
    assert collect_sorted_rows(Table(spark, output_dir).read()) == [("a", 1)]


def test_replacing_partition_with_no_rows_empties_it(spark, pairs, output_dir):
    table = Table(spark, output_dir)
    table.replace_partitions(
        pairs("('a', 1), ('b', 2), ('c', 3)"), "k", ["a", "b", "c"]
    )
    table.replace_partitions(pairs("('a', 4)"), "k", ["a", "b"])
    assert collect_sorted_rows(table.read()) == [(3,), (4,)]
    assert collect_sorted_rows(table.read_partition("b")) == []
    assert table.superseded_folders == []


def test_staging_area_cleans_up_only_files_staged_in_its_scope(spark, pairs):
    def create_staged_file() -> Path:
        return Path(urlparse(stage(pairs("('a', 1)")).inputFiles()[0]).path)

    outer_file = create_staged_file()
    with staging_area(spark):
        inner_files = [
            create_staged_file(),
            *run_concurrently(spark, [create_staged_file]),
        ]
        assert all(file.exists() for file in inner_files)
    assert not any(file.exists() for file in inner_files)
    assert outer_file.exists() and outer_file.is_relative_to(
        urlparse(get_shared_folder(spark)).path
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_key_lookup_prunes_buckets(spark_at_scale, output_dir):
    df = spark_at_scale.range(5000).selectExpr("string(id) AS k", "0 AS v")
    table = Table(spark_at_scale, output_dir, lookup_by="k")
    table.replace(df)
    table.upsert(df.filter("k % 2 = 1").selectExpr("k", "1 AS v"), ["k"])
    reopened = Table(spark_at_scale, output_dir, lookup_by="k")
    matched_df = reopened.read(matching=df.filter("k IN (6, 7)").select("k"))
    assert collect_sorted_rows(matched_df) == [("6", 0), ("7", 1)]
    assert len(matched_df.inputFiles()) <= len(table.read().inputFiles()) / 8
    assert collect_sorted_rows(table.read(df.select("k").limit(0))) == []


def test_small_patches_are_compacted_without_rewriting_large_base(
    spark, pairs, output_dir, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PATCHES", 2)
    table = Table(spark, output_dir)
    table.replace(spark.range(50_000).selectExpr("string(id) AS k", "-1 AS v"))
    [base_folder] = table.current_folders
    for n in range(1, 5):
        table.upsert(pairs(f"('0', {n})"), ["k"], retire=pairs(f"('{n}', 0)"))
    assert table.current_folders[0] == base_folder and len(table.current_folders) == 3
    assert collect_sorted_rows(table.read().filter("k <= 5")) == [("0", 4), ("5", -1)]
