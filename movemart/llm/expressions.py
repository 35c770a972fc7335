"""Spark SQL expression builders for row-level string and array operations."""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def literal(text: str) -> str:
    """Escape and quote text, such as a regular expression, as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def regex_matches(text: str, pattern: str) -> str:
    """Extract all leftmost, non-overlapping matches of a regular expression."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def split_words(text: str) -> str:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regex_matches(f"coalesce({text}, '')", WORD_PATTERN)


def has_word(text: str) -> str:
    """Check whether text contains any character other than ASCII whitespace."""
    return f"(coalesce({text}, '') RLIKE {literal(WORD_PATTERN)})"


def lines(text: str) -> str:
    """Split text on line feeds. Empty or null text yields one empty line."""
    return rf"split(coalesce({text}, ''), '\n')"


def let(*, result: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, and then evaluate ``result``.

    Spark re-evaluates an expression inside a lambda for every element, and may inline one from an
    earlier projection. Binding the value to a lambda variable avoids both.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def prefix_scan(array: str, combine: str = "{} + {}") -> str:
    """Compute a prefix scan (sum by default) of non-negative numbers in O(n log n) by doubling."""
    combined = combine.format(
        "_own", "coalesce(get(_sofar, _at - shiftleft(1, _bit)), 0)"
    )
    return let(
        _items=array,
        result=f"""aggregate(sequence(0, {_highest_size_bit("_items")}), _items,
            (_sofar, _bit) -> transform(_sofar, (_own, _at) -> {combined}))""",
    )


def count_at_most(sorted_array: str, value: str) -> str:
    """Count the elements that are at most ``value`` in an ascending array, using binary search.

    Both arguments are evaluated at every step, so pass names rather than computed expressions.
    """
    next_count = "_count + shiftleft(1, _bit)"
    return f"""aggregate(sequence({_highest_size_bit(sorted_array)}, 0), 0, (_count, _bit) ->
        if(get({sorted_array}, {next_count} - 1) <= {value}, {next_count}, _count))"""


def is_in_sorted(value: str, sorted_array: str) -> str:
    """Check whether an ascending array contains the value; false if either is null."""
    candidate = f"get({sorted_array}, {count_at_most(sorted_array, '_sought')} - 1)"
    return let(_sought=value, result=f"coalesce({candidate} = _sought, false)")


def total(array: str, term: str) -> str:
    """Sum the expression ``term`` over an array, with each element bound to ``item``."""
    return f"aggregate({array}, 0L, (_total, item) -> _total + {term})"


def _highest_size_bit(array: str) -> str:
    return f"int(log2(greatest(size({array}), 1) + 0.5))"
