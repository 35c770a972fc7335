"""Detection of lines repeated across many documents from the same host."""

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.llm.expressions import is_in_sorted, let, lines, quoted
from movemart.llm.frames import set_aside, expand_struct
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage, stage_result


def split_common_lines(
    docs: DataFrame, host_col: str, line_hash: str, max_documents: int, max_ratio: float
) -> DataFrame:
    """Split each ``text`` into ``own_lines`` and ``common_lines``.

    Input columns are passed through under their ``set_aside`` aliases. ``line_hash`` is a SQL
    expression over ``line``; lines with a null hash are never common. A line is common if its
    document frequency within the host exceeds both ``max_documents`` and ``max_ratio`` of the
    host's documents. Documents with identical text count once, so exact duplicates do not cause
    their own content to be flagged as common.

    Counting shuffles only hashes. Regardless of its size, a host has fewer common lines than its
    mean lines per document divided by ``max_ratio``, so they fit in one row. That row is joined to
    the documents with a broadcast join if sizes allow, or otherwise with hot hosts salted.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(
            "The share of a host's documents must be above 0 and at most 1."
        )
    keyed_docs = _with_host(docs, host_col)
    common_hashes = stage_result(
        docs.sparkSession,
        lambda: _find_common_hashes(keyed_docs, line_hash, max_documents, max_ratio),
    )
    split_expr = let(
        all_lines=lines("text"),
        is_common=f"""transform(all_lines,
            line -> hashes IS NOT NULL AND {is_in_sorted(line_hash, "hashes")})""",
        result="""struct(filter(all_lines, (line, at) -> NOT is_common[at]) AS own_lines,
            filter(all_lines, (line, at) -> is_common[at]) AS common_lines)""",
    )
    joined = salted_join(
        keyed_docs, common_hashes, "host", "left", spread_by=["doc_id", "text"]
    )
    return expand_struct(joined, split_expr)


def locate_frequent_lines(
    docs: DataFrame,
    host_col: str,
    line_hash: str,
    max_documents: int,
    metrics_expr: str,
) -> DataFrame:
    """Add ``frequent_at``, the zero-based positions of each document's frequent lines.

    A line is frequent if it appears in more than ``max_documents`` of the host's documents,
    regardless of host size. Input columns, ``line_hash`` and exact duplicates are handled as in
    ``split_common_lines``.

    The number of frequent lines per host is unbounded, so they are matched with a salted join on
    host and hash, then aggregated per document. The struct ``metrics_expr`` is expanded before that
    result is joined to the documents, so texts are shuffled only if they are used downstream.
    """
    digest_expr = "unhex(sha2(coalesce(text, ''), 256)) AS digest"
    keyed_docs = _with_host(docs, host_col).selectExpr("*", digest_expr)
    positions = stage_result(
        docs.sparkSession,
        lambda: _find_frequent_positions(keyed_docs, line_hash, max_documents),
    )
    with_metrics = expand_struct(keyed_docs, metrics_expr)
    join_keys = ["host", "digest"]
    joined = salted_join(
        with_metrics,
        positions,
        join_keys,
        "left",
        spread_by="doc_id",
        sample_from=keyed_docs,
    )
    return joined.selectExpr("*", "coalesce(places, array()) AS frequent_at")


def _with_host(docs: DataFrame, host_col: str) -> DataFrame:
    # Wrap the host in a struct to make the join key null-safe.
    return set_aside(
        docs, host=f"struct({quoted(host_col)} AS name)", doc_id="doc_id", text="text"
    )


def _find_frequent_positions(
    keyed_docs: DataFrame, line_hash: str, max_documents: int
) -> DataFrame:
    hashes_expr = f"transform({lines('text')}, line -> {line_hash}) AS hashes"
    occurrences = (
        stage(keyed_docs.selectExpr("host", "doc_id", "digest", hashes_expr))
        .selectExpr("host", "doc_id", "digest", "posexplode(hashes) AS (place, hash)")
        .filter("hash IS NOT NULL")
    )
    frequent_hashes = stage(
        occurrences.groupBy("host", "hash")
        .agg(*named_columns(documents="count(DISTINCT xxhash64(digest))"))
        .filter(f"documents > {max_documents}")
        .select("host", "hash")
    )
    return (
        salted_join(
            occurrences,
            frequent_hashes,
            ["host", "hash"],
            spread_by=["doc_id", "digest"],
        )
        .groupBy("host", "digest")
        .agg(*named_columns(places="sort_array(collect_set(place))"))
    )


def _find_common_hashes(
    keyed_docs: DataFrame, line_hash: str, max_documents: int, max_ratio: float
) -> DataFrame:
    # Add a null sentinel hash to every document; its count gives the host's document total.
    hashes_expr = f"array_union(transform({lines('text')}, line -> {line_hash}), array(bigint(NULL)))"
    doc_counts = stage(
        keyed_docs.selectExpr("host", "text", "xxhash64(text) AS document")
        .selectExpr("host", "document", f"explode({hashes_expr}) AS hash")
        .groupBy("host", "hash")
        .agg(*named_columns(documents="count(DISTINCT document)"))
        .filter(f"documents > {max_documents}")
    )
    host_totals = doc_counts.filter("hash IS NULL").selectExpr(
        "host", "documents AS host_documents"
    )
    return (
        salted_join(
            doc_counts.filter("hash IS NOT NULL"), host_totals, "host", spread_by="hash"
        )
        .filter(f"documents / host_documents > {float(max_ratio)}D")
        .groupBy("host")
        .agg(*named_columns(hashes="sort_array(collect_list(hash))"))
    )
