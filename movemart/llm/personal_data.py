"""PII detection: validated seed matches, plus identifiers bootstrapped from their contexts."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.llm.expressions import (
    count_at_most,
    let,
    literal,
    regex_matches,
    prefix_scan,
    total,
)
from movemart.llm.frames import get_passthrough_aliases, restore_columns, set_aside
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage, stage_result

CONTEXT_CHARS = 48
CHUNK_CHARS = 1024
CHUNKS_EXPR = regex_matches("text", f"(?s).{{1,{CHUNK_CHARS}}}+")
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
DIGITS_EXPR = regex_matches("value", "[0-9]")
LUHN_SUM = total(
    f"transform(reverse({DIGITS_EXPR}), (digit, at) -> int(digit) * (1 + at % 2))",
    "item % 10 + item DIV 10",
)


@dataclass(frozen=True)
class Recogniser:
    """A regex, a SQL check on each matched ``value``, and a cheap substring prefilter (``sign``)."""

    pattern: str
    check: str
    sign: str = ""


# Possessive quantifiers and look-behinds keep matching linear and avoid stack overflow on long runs.
SEED_RECOGNISERS = {
    "email": Recogniser(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        sign="@",
    ),
    "ip": Recogniser(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "value RLIKE " + literal(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    ),
    "card": Recogniser(
        r"[0-9](?:[\x20-]?[0-9])++",
        f"size({DIGITS_EXPR}) BETWEEN 16 AND 19 AND {LUHN_SUM} % 10 = 0",
    ),
    "phone": Recogniser(
        r"\+[0-9][\x20().0-9-]+[0-9]", f"size({DIGITS_EXPR}) BETWEEN 8 AND 15", "+"
    ),
}
# Candidate identifiers: grouped digits, or a token containing a digit or an at sign.
TOKEN_START = r"(?<![\p{L}\w][.@%+-]?)"
GROUPED_NUMBER = r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){5,}+"
TOKEN_PREFIX = r"(?:[\p{L}_][.%+-]?)*+(?:[0-9]|@[\p{L}\w])"
TOKEN_SUFFIX = r"(?:[.@%+-]?[\p{L}\w])*+"
CANDIDATE_RECOGNISER = Recogniser(
    f"{TOKEN_START}(?:{GROUPED_NUMBER}|{TOKEN_PREFIX}){TOKEN_SUFFIX}",
    "length(value) >= 6",
)


def find_personal_data(
    docs: DataFrame,
    *,
    min_confidence: float = 0.6,
    smoothing: float = 3,
    max_rounds: int | None = None,
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans``, sorted by position, for each row of ``docs``.

    ``docs`` requires doc_id and text. Each span has a ``start`` and an exclusive ``end`` in code
    points, a ``kind`` (email, ip, card or phone), ``is_seed`` and a ``confidence``. Seeds are the
    matches of ``SEED_RECOGNISERS`` and are always included.

    The words around a seed or candidate form its context patterns. In each round, a pattern's
    confidence for a kind is the summed confidence of its known identifiers of that kind, divided
    by its total identifier count plus ``smoothing``. Patterns that reach ``min_confidence``
    propagate their kind and confidence to their unlabelled identifiers, which contribute to the
    next round and are flagged wherever they occur. An identifier counts once per pattern, so
    duplicate pages have no effect. Ties between kinds resolve to the last alphabetically.
    Iteration stops when no new identifiers are found, or after ``max_rounds`` if set.

    Null or empty text has no spans. Rows with null or duplicate ids remain separate, and other
    columns are ignored. The text is read once and never shuffled.
    """

    def detect_spans() -> DataFrame:
        # Materialise the row ids before they are used, so a task retry cannot reassign them.
        doc_mentions_df = stage(
            docs.select("doc_id", "text").selectExpr(
                "doc_id",
                f"{_mentions_expr()} AS mentions",
                "monotonically_increasing_id() AS row",
            )
        )
        mentions_df = doc_mentions_df.selectExpr("row", "inline(mentions)")
        known_df = _bootstrap_identifiers(
            mentions_df, min_confidence, smoothing, max_rounds
        )
        return _collect_spans(doc_mentions_df, mentions_df, known_df)

    return stage_result(docs.sparkSession, detect_spans)


def mask_personal_data(docs: DataFrame, **detection_options: float) -> DataFrame:
    """Mask the spans ``find_personal_data`` detects in ``text`` with their kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one mask, labelled with the first span's kind. Every row is
    returned with its span count in ``n_spans``, overwriting any existing column of that name. Null
    text stays null. The join key is a hash of the text, so ids may be null, duplicated or missing.
    """
    keyed_df = set_aside(docs, text="text", digest="sha2(coalesce(text, ''), 256)")

    def detect_spans() -> DataFrame:
        pii_df = find_personal_data(
            keyed_df.selectExpr("digest AS doc_id", "text"), **detection_options
        )
        return pii_df.filter("size(spans) > 0").distinct().toDF("digest", "spans")

    spans_df = stage_result(docs.sparkSession, detect_spans)
    salt_exprs = [f"string({column})" for column in get_passthrough_aliases(docs)]
    return restore_columns(
        salted_join(keyed_df, spans_df, "digest", "left", spread_by=salt_exprs),
        docs,
        text=f"if(spans IS NULL, text, {_masked_text_expr()})",
        n_spans="if(spans IS NULL, 0L, size(spans))",
    )


def _chunked_substring_expr(start: str, end: str) -> str:
    """Build SQL that extracts the text between two offsets from ``chunks``.

    Spark counts code points from the start of the string for every substring. Slicing chunks
    instead keeps the cost linear for long texts with many spans.
    """
    first_chunk = f"{start} DIV {CHUNK_CHARS}"
    last_chunk = f"{end} DIV {CHUNK_CHARS}"
    joined_chunks = f"array_join(slice(chunks, {first_chunk} + 1, {last_chunk} - {first_chunk} + 1), '')"
    return f"substr({joined_chunks}, {start} % {CHUNK_CHARS} + 1, {end} - {start})"


def _masked_text_expr() -> str:
    """Build SQL that replaces the ``spans`` in ``text`` with masks."""
    prev_max_end = "coalesce(get(reaches, at - 1), 0)"
    return let(
        chunks=CHUNKS_EXPR,
        reaches=prefix_scan("spans.end", "greatest({}, {})"),
        parts=f"""transform(spans, (span, at) -> if(span.start < {prev_max_end}, '',
            {_chunked_substring_expr(prev_max_end, "span.start")} || '[' || upper(span.kind) || ']'))""",
        result=f"array_join(parts, '') || {_chunked_substring_expr('array_max(reaches)', 'length(text)')}",
    )


def _mentions_expr() -> str:
    """Build SQL for the seeds in ``text``, plus candidates (null kind) that overlap no seed."""
    seed_exprs = ", ".join(
        _valid_matches_expr(literal(kind), seed)
        for kind, seed in SEED_RECOGNISERS.items()
    )
    max_seed_end = f"get(reaches, {count_at_most('starts', 'candidate.end - 1')} - 1)"
    mentions_expr = let(
        seeds=f"sort_array(concat({seed_exprs}))",
        starts="seeds.start",
        reaches=prefix_scan("seeds.end", "greatest({}, {})"),
        located=f"""concat(seeds, filter({_valid_matches_expr("string(NULL)", CANDIDATE_RECOGNISER)},
            candidate -> coalesce({max_seed_end}, 0) <= candidate.start))""",
        chunks=f"if(size(located) = 0, array(), {CHUNKS_EXPR})",
        result=f"""transform(located, one -> struct(
            one.start AS start, one.end AS end, one.kind AS kind, one.identifier AS identifier,
            {_context_hashes_expr("one.start", "one.end")} AS patterns))""",
    )
    return f"if(text RLIKE '[0-9@]', {mentions_expr}, array())"


def _valid_matches_expr(kind: str, recogniser: Recogniser) -> str:
    """Build SQL for the validated matches. Offsets are prefix sums of match and gap lengths."""
    pattern = recogniser.pattern
    prefilter = literal(recogniser.sign)
    spans_expr = let(
        gaps=f"split(text, {literal(pattern)})",
        ends=prefix_scan(
            "transform(found, (value, at) -> length(gaps[at]) + length(value))"
        ),
        result=f"""transform(passing, at -> struct(
            ends[at] - length(found[at]) AS start, ends[at] AS end, {kind} AS kind,
            xxhash64(found[at]) AS identifier))""",
    )
    return let(
        found=f"if(contains(text, {prefilter}), {regex_matches('text', pattern)}, array())",
        passing=f"array_compact(transform(found, (value, at) -> if({recogniser.check}, at, NULL)))",
        result=f"if(size(passing) = 0, array(), {spans_expr})",
    )


def _context_hashes_expr(start: str, end: str) -> str:
    """Build SQL that hashes an identifier's context patterns.

    A pattern is up to two neighbouring words on the same line plus a placeholder for the
    identifier. Context is extracted by offset, so it does not depend on other matches.
    """
    left_context = _chunked_substring_expr(
        f"greatest({start} - {CONTEXT_CHARS}, 0)", start
    )
    right_context = _chunked_substring_expr(end, f"({end} + {CONTEXT_CHARS})")
    left_context = rf"substring_index({left_context}, '\n', -1)"
    right_context = rf"substring_index({right_context}, '\n', 1)"
    return let(
        back=f"reverse({regex_matches(f'lower({left_context})', r'\p{L}+')})",
        ahead=regex_matches(f"lower({right_context})", r"\p{L}+"),
        result="""transform(array_compact(array(
            get(back, 0) || ' _',
            get(back, 1) || ' ' || get(back, 0) || ' _',
            get(back, 0) || ' _ ' || get(ahead, 0),
            '_ ' || get(ahead, 0) || ' ' || get(ahead, 1))), pattern -> xxhash64(pattern))""",
    )


def _bootstrap_identifiers(
    mentions_df: DataFrame,
    min_confidence: float,
    smoothing: float,
    max_rounds: int | None,
) -> DataFrame:
    """Propagate labels from the seeds; return each labelled identifier, its kind and confidence."""
    edges_df = stage(
        mentions_df.selectExpr("identifier", "explode(patterns) AS pattern").distinct()
    )
    degrees_df = edges_df.groupBy("pattern").agg(*named_columns(identifiers="count(*)"))
    seeds_df = mentions_df.filter("kind IS NOT NULL").selectExpr(
        "*", "1D AS confidence"
    )
    known_df = stage(_select_best_kind(seeds_df))
    for _ in count() if max_rounds is None else range(max_rounds):
        confident_patterns_df = (
            salted_join(edges_df, known_df, "identifier", spread_by="pattern")
            .groupBy("pattern", "kind")
            .agg(*named_columns(votes="sum(CAST(confidence AS DECIMAL(10, 9)))"))
            .join(degrees_df, "pattern")
            .selectExpr(
                "pattern",
                "kind",
                f"double(votes) / (identifiers + {smoothing}) AS confidence",
            )
            .filter(f"confidence >= {min_confidence}")
        )
        labels_df = _select_best_kind(
            salted_join(
                edges_df, confident_patterns_df, "pattern", spread_by="identifier"
            )
        )
        discovered_df = stage(labels_df.join(known_df, "identifier", "left_anti"))
        if discovered_df.isEmpty():
            break
        known_df = known_df.unionByName(discovered_df)
    return known_df


def _select_best_kind(scores_df: DataFrame) -> DataFrame:
    best_df = scores_df.groupBy("identifier").agg(
        *named_columns(best="max(struct(confidence, kind))")
    )
    return best_df.select("identifier", "best.*")


def _collect_spans(
    doc_mentions_df: DataFrame, mentions_df: DataFrame, known_df: DataFrame
) -> DataFrame:
    candidates_df = mentions_df.filter("kind IS NULL").select(
        "row", "start", "end", "identifier"
    )
    discovered_spans_df = (
        salted_join(candidates_df, known_df, "identifier", spread_by="row")
        .groupBy("row")
        .agg(
            *named_columns(
                added="collect_list(struct(start, end, kind, false AS is_seed, confidence))"
            )
        )
    )
    seed_spans_expr = """transform(filter(mentions, one -> one.kind IS NOT NULL), one -> struct(
        one.start AS start, one.end AS end, one.kind AS kind, true AS is_seed, 1D AS confidence))"""
    return doc_mentions_df.join(discovered_spans_df, "row", "left").selectExpr(
        "doc_id",
        f"sort_array(concat({seed_spans_expr}, coalesce(added, array()))) AS spans",
    )
