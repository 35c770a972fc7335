"""Weighted source mixing using capped water-filling."""

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.llm.expressions import has_word, split_words
from movemart.llm.frames import restore_columns, set_aside
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage, stage_result

# Wrap the source in a struct to make the join key null-safe.
SOURCE_KEY = "struct(string(source) AS name)"
# Sort key for the random sampling order within a source, which is partitioned into blocks.
SAMPLING_ORDER_KEY = "struct(pmod(draw, blocks) AS block, draw)"


def plan_repetitions(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``repetitions`` in the mix to ``docs`` (doc_id, text, source).

    The budget is ``budget_share`` of the total word count. It is allocated in proportion to
    ``weights`` (source, weight), with each source capped at ``max_epochs`` times its word count.
    Any excess is redistributed by weight until no source exceeds its cap. Each document is repeated
    once per full epoch of its source. The remaining fractional epoch is sampled in a seeded random
    order, which meets the target to within half a document. The document's ``size`` in words and
    its source's ``source_size`` and ``target`` are also added, replacing same-named columns.

    Null is treated as a regular source. Sources without a positive weight get no budget, and
    multiple weights for one source are summed. Documents without words are never sampled. Rows with
    the same id and text are sampled together. If the budget exceeds the combined caps, every
    weighted source stops at its cap.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive."
        )
    keyed_docs = set_aside(
        docs,
        origin=SOURCE_KEY,
        size=f"bigint(size({split_words('text')}))",
        is_usable=has_word("text"),
        draw=f"xxhash64({seed}L, doc_id, text)",
    )

    def plan_sources() -> DataFrame:
        doc_sizes = stage(
            keyed_docs.groupBy("origin", "draw").agg(*named_columns(size="sum(size)"))
        )
        sources = stage(_join_source_weights(doc_sizes, weights))
        return _with_cutoff(
            doc_sizes, _allocate_source_budgets(sources, budget_share, max_epochs)
        )

    source_plans = stage_result(docs.sparkSession, plan_sources)
    return restore_columns(
        salted_join(keyed_docs, source_plans, "origin", spread_by="draw"),
        docs,
        size="size",
        source_size="source_size",
        target="target",
        repetitions=f"if(is_usable, whole_epochs + if({SAMPLING_ORDER_KEY} < cutoff, 1, 0), 0)",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **settings: float) -> DataFrame:
    """Build the mix by repeating each row of ``docs`` according to ``plan_repetitions``."""
    aliased_docs = set_aside(docs, doc_id="doc_id", text="text", source="source")
    plan = plan_repetitions(aliased_docs, weights, **settings)
    return restore_columns(
        plan.selectExpr("*", "explode(array_repeat(0, int(repetitions)))"), docs
    )


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    # Decimal sums are independent of row order, so results are deterministic across runs.
    weights = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(*named_columns(origin=SOURCE_KEY))
        .agg(*named_columns(weight="sum(CAST(weight AS DECIMAL(28, 12)))"))
    )
    aggregations = named_columns(source_size="sum(size)", blocks="ceil(sqrt(count(*)))")
    source_sizes = doc_sizes.groupBy("origin").agg(*aggregations)
    return source_sizes.join(weights, "origin", "left").fillna({"weight": 0})


def _allocate_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by raising the words per unit of weight until no new source is capped.

    Each iteration runs one aggregation that returns one row, regardless of the number of sources.
    """
    cap = f"{float(max_epochs)}D * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"{words_per_weight}D * weight > {cap}"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, source_size, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            budget_share * total_words - max_epochs * capped_words
        ) / float(uncapped_weight)
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.selectExpr(
        "origin",
        "source_size",
        "blocks",
        f"least({words_per_weight}D * weight, {cap}) AS target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS whole_epochs",
    )


def _with_cutoff(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``cutoff``, the exclusive upper bound on the sampling key for the fractional epoch.

    A cumulative sum over a source's blocks finds the block that reaches the word target, and a
    second one within that block finds the document. For ``n`` documents, each window partition
    therefore holds about sqrt(n) rows.
    """
    keyed_docs = salted_join(doc_sizes, targets, "origin", spread_by="draw").selectExpr(
        "origin",
        "size",
        "target - whole_epochs * source_size AS wanted",
        f"inline(array({SAMPLING_ORDER_KEY}))",
    )
    block_sizes = keyed_docs.groupBy("origin", "wanted", "block").agg(
        *named_columns(size="sum(size)")
    )
    cutoff_blocks = stage(
        _find_cutoff_rows(block_sizes, "block").select("origin", "block", "wanted")
    )
    cutoff_docs = _find_cutoff_rows(
        keyed_docs.drop("wanted").join(cutoff_blocks, ["origin", "block"]), "draw"
    )
    # Include the document that crosses the target only if it brings the total closer to the target.
    cutoff_expr = (
        "struct(block, try_add(draw, int(2 * wanted > size)) AS draw) AS cutoff"
    )
    return targets.join(cutoff_docs.selectExpr("origin", cutoff_expr), "origin", "left")


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return the first row per source whose cumulative size exceeds ``wanted``.

    In the result, ``wanted`` is the budget remaining just before that row.
    """
    preceding_size = f"sum(size) OVER (PARTITION BY origin ORDER BY {order_col}) - size"
    remaining = df.selectExpr(
        "* EXCEPT (wanted)", f"wanted - ({preceding_size}) AS wanted"
    )
    return remaining.filter("wanted >= 0 AND wanted < size")
