"""Near-duplicate document matching, grouping and deduplication.

``docs`` must have doc_id and text; other columns are ignored or passed through. There are no false
negatives, and every match is verified against the full shingle sets; texts and shingles are
identified by 64-bit hashes. The threshold is inclusive. Null texts and texts without words never
match.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns
from movemart.llm.frames import get_passthrough_aliases, restore_columns, set_aside
from movemart.llm.jaccard.crowds import all_crowd_links, connecting_crowd_links
from movemart.llm.jaccard.pigeonhole import join_blocks, verify, join_pair_values
from movemart.llm.jaccard.screen import profile_texts
from movemart.llm.jaccard.sketches import SimilarityConfig
from movemart.operators.components import connected_components
from movemart.operators.joins import salted_join
from movemart.operators.ranking import first_per_group
from movemart.sinks.folders import stage, stage_result

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs as ``doc_id``, a greater ``other_id`` and their ``jaccard`` index.

    Documents with identical shingle sets are paired with the smallest of their ids, which
    represents them in matches with other texts. Null ids and self-pairs are excluded. Output is
    quadratic in near-duplicate group size, so prefer ``group_near_duplicates`` if groups suffice.
    """

    def compute_pairs() -> DataFrame:
        profiles, sets = _build_profiles_and_sets(
            docs.dropna(subset="doc_id"), similarity
        )
        canonical_ids = stage(
            profiles.groupBy("digest").agg(*named_columns(first="min(doc_id)"))
        )
        exact_matches = salted_join(
            profiles, canonical_ids, "digest", spread_by="doc_id"
        )
        matches = stage(
            _find_similar_pairs(sets, similarity.percent, all_crowd_links).distinct()
        )
        return (
            join_pair_values(matches, sets.join(canonical_ids, "digest"), "first")
            .selectExpr(
                "least(one, two) AS doc_id", "greatest(one, two) AS other_id", "jaccard"
            )
            .union(exact_matches.selectExpr("first", "doc_id", "1D"))
            .filter("doc_id < other_id")
        )

    with _shuffle_cleanup_enabled(docs.sparkSession):
        return stage_result(docs.sparkSession, compute_pairs)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every row, including duplicates, to a connected component of the similarity graph.

    Returns ``doc_id``, ``text_hash`` (distinguishes rows with the same id), ``n_shingles``,
    ``component_id`` (the component's smallest id), ``component_size`` (its row count) and
    ``is_first`` (whether the row sorts first in it). Null ids sort last.
    """

    def compute_groups() -> DataFrame:
        profiles, sets = _build_profiles_and_sets(docs, similarity)
        matches = _find_similar_pairs(sets, similarity.percent, connecting_crowd_links)
        components = connected_components(matches).toDF("id", "component")
        return _assign_groups(
            profiles, sets.join(components, "id").select("digest", "component")
        )

    with _shuffle_cleanup_enabled(docs.sparkSession):
        return stage_result(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns.

    Rows with the same id and text count as one document and are deduplicated to a single row.
    """
    groups = group_near_duplicates(docs, similarity)
    canonical_keys = groups.filter("is_first").selectExpr(
        "struct(doc_id, text_hash) AS document"
    )
    # Match the key types exactly so that the window and the join share one shuffle of the texts.
    [(_, key_type)] = canonical_keys.dtypes
    keyed_docs = set_aside(
        docs, document=f"CAST(struct(doc_id, xxhash64(text)) AS {key_type})"
    )
    hash_inputs = ", ".join(
        f"string({column})" for column in get_passthrough_aliases(docs)
    )
    deduplicated = first_per_group(keyed_docs, ["document"], f"xxhash64({hash_inputs})")
    return restore_columns(
        deduplicated.join(canonical_keys, "document", "left_semi"), docs
    )


def _build_profiles_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a profile for every row and the distinct shingle sets that may have a match."""
    texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    profiles = stage(profile_texts(texts, similarity))
    sets = first_per_group(
        profiles.filter("sketches IS NOT NULL"), ["digest"], "text_hash"
    )
    # The ids are nondeterministic, so stage them before use to keep them stable across retries.
    select_exprs = "monotonically_increasing_id() AS id", "* EXCEPT (doc_id, text_hash)"
    return profiles, stage(sets.selectExpr(*select_exprs))


def _find_similar_pairs(
    sets: DataFrame, percent: int, match_deferred: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    candidates, deferred = join_blocks(sets)
    matches = verify(candidates, sets, percent)
    deferred = stage(deferred)
    return (
        matches
        if deferred.isEmpty()
        else matches.unionByName(match_deferred(deferred, percent))
    )


def _assign_groups(profiles: DataFrame, components: DataFrame) -> DataFrame:
    docs = profiles.select("doc_id", "text_hash", "size", "digest")
    docs = stage(
        salted_join(docs, components, "digest", "left", spread_by="doc_id").selectExpr(
            "struct(doc_id IS NULL AS is_unnamed, doc_id, text_hash) AS own",
            "size",
            "coalesce(string(component), digest) AS group",
        )
    )
    groups = docs.groupBy("group").agg(
        *named_columns(first="min(own)", members="count(*)")
    )
    return salted_join(
        docs, groups.filter("members > 1"), "group", "left", spread_by="own"
    ).select(
        *named_columns(
            doc_id="own.doc_id",
            text_hash="own.text_hash",
            n_shingles="size",
            component_id="coalesce(first, own).doc_id",
            component_size="coalesce(members, 1)",
            is_first="coalesce(first, own) = own",
        )
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once it is staged, instead of waiting for GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
