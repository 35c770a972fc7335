"""Quality filters for repetition within a document and boilerplate lines shared across its host."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from movemart.llm.expressions import (
    has_word,
    is_in_sorted,
    let,
    lines,
    literal,
    regex_matches,
    total,
    split_words,
)
from movemart.llm.frames import restore_columns, expand_struct
from movemart.llm.host_lines import locate_frequent_lines

SYMBOL_PATTERN = "[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. A value exactly at a threshold passes."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_percent: int = 30
    # Remove lines that appear in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 5
    max_removed_percent: int = 50


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Remove each host's frequent lines from ``text`` and flag passing documents as ``kept``.

    ``docs`` requires doc_id, text and the column named by ``host``. Lines are normalised to
    lowercase letters, so templates match despite differing dates, counters and punctuation.
    ``depleted`` is true if line removal drops too many words or leaves too few. ``base_failed``
    is true if the original text is too short or too repetitive. Either flag rejects the document.

    Every row is returned with those flags, ``n_removed_lines``, ``n_removed_words`` and the
    following metrics of the original text, overwriting any existing columns of the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by an n-gram that occurs more than once.

    Null text stays null and has no words. Documents with a null host are grouped together.
    Identical texts, including duplicate rows, count as one document per host. Near-duplicates
    count separately, so more than ``max_line_documents`` of them on one host have their shared
    lines removed.
    """
    normalised_line = f"regexp_replace(lower(line), {literal(NON_LETTER_PATTERN)}, '')"
    line_hash = let(
        letters=normalised_line, result="if(letters = '', NULL, xxhash64(letters))"
    )
    metrics_df = locate_frequent_lines(
        docs,
        host,
        line_hash,
        rules.max_line_documents,
        _quality_metrics_expr(rules.window_words),
    )
    retained_lines = f"filter({lines('text')}, (line, at) -> NOT {is_in_sorted('at', 'frequent_at')})"
    removed_words_expr = (
        f"struct({total('frequent_at', 'line_sizes[item]')} AS n_removed_words)"
    )
    metrics_df = expand_struct(metrics_df, removed_words_expr).selectExpr(
        "*",
        f"""n_words < {rules.min_words}
            OR 100 * n_repeat_words > {rules.max_repeated_percent} * n_words AS base_failed""",
        f"""n_removed_words > 0 AND (n_words - n_removed_words < {rules.min_words}
            OR 100 * n_removed_words > {rules.max_removed_percent} * n_words) AS depleted""",
    )
    return restore_columns(
        metrics_df,
        docs,
        text=rf"if(size(frequent_at) = 0, text, array_join({retained_lines}, '\n'))",
        **{metric: metric for metric in METRIC_COLUMNS},
        n_removed_lines="bigint(size(frequent_at))",
        n_removed_words="n_removed_words",
        base_failed="base_failed",
        depleted="depleted",
        kept="NOT (base_failed OR depleted)",
    )


def _quality_metrics_expr(ngram_size: int) -> str:
    return let(
        line_words=f"transform({lines('text')}, line -> {split_words('line')})",
        all_words="flatten(line_words)",
        worded_lines=f"filter({lines('text')}, line -> {has_word('line')})",
        result=f"""struct(
            bigint(size(all_words)) AS n_words,
            bigint(length(concat_ws('', all_words))) AS word_chars,
            bigint(size({regex_matches("coalesce(text, '')", SYMBOL_PATTERN)})) AS n_symbols,
            bigint(size(worded_lines) - size(array_distinct(worded_lines))) AS n_dup_lines,
            {_count_repeated_words("all_words", ngram_size)} AS n_repeat_words,
            transform(line_words, own -> size(own)) AS line_sizes)""",
    )


def _count_repeated_words(words_expr: str, ngram_size: int) -> str:
    """Build SQL that counts the words covered by repeated n-grams.

    Most texts take the fast path because all their n-gram hashes are distinct. Otherwise the
    n-grams themselves are sorted so that duplicates are adjacent.
    """
    starts_expr = f"sequence(1, size({words_expr}) - {ngram_size - 1})"
    ngram_expr = f"slice({words_expr}, start, {ngram_size})"
    coverage_expr = let(
        windows=f"""sort_array(transform({starts_expr},
            start -> struct(concat_ws(' ', {ngram_expr}) AS phrase, start AS start)))""",
        repeats="""sort_array(filter(windows, (own, at) ->
            own.phrase IN (get(windows, at - 1).phrase, get(windows, at + 1).phrase)).start)""",
        result=total(
            f"transform(repeats, (start, at) -> least({ngram_size}, get(repeats, at + 1) - start))",
            "item",
        ),
    )
    count_expr = let(
        digests=f"transform({starts_expr}, start -> xxhash64({ngram_expr}))",
        result=f"if(size(array_distinct(digests)) = size(digests), 0L, {coverage_expr})",
    )
    return f"if(size({words_expr}) <= {ngram_size}, 0L, {count_expr})"
