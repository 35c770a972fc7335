"""Spark SQL expressions for ``TIMESTAMP_NTZ`` arithmetic.

``date_trunc`` and ``timestampdiff`` use the session time zone and would shift timestamps that fall
in a daylight-saving gap. These expressions are independent of the time zone.
"""

ORIGIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
MAX_TIMESTAMP = "TIMESTAMP_NTZ '+294247-01-01 00:00:00'"


def period_number(timestamp: str, minutes: int) -> str:
    """Return the index of the ``minutes``-long period containing the timestamp."""
    return f"(({timestamp} - {ORIGIN_TIMESTAMP}) DIV INTERVAL '{minutes}' MINUTE)"


def minutes_between(start: str, end: str) -> str:
    """Count the minute boundaries crossed from start to end: 12:00:59 to 12:01:00 counts as one."""
    return f"({period_number(end, 1)} - {period_number(start, 1)})"


def seconds_between(start: str, end: str) -> str:
    """Return the exact elapsed seconds, including the fractional part."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def descending_sort_key(timestamp: str) -> str:
    """Return a sort key that reverses timestamp order, preserving nulls."""
    return f"({ORIGIN_TIMESTAMP} - {timestamp})"


def null_as_max_timestamp(timestamp: str) -> str:
    """Replace a null timestamp with ``MAX_TIMESTAMP`` so that it sorts last."""
    return f"coalesce({timestamp}, {MAX_TIMESTAMP})"


def date_of(timestamp: str) -> str:
    """Cast the timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def period_start_date(unit: str, timestamp: str) -> str:
    """Return the first date of the timestamp's week (Monday), month or quarter."""
    return f"trunc({date_of(timestamp)}, '{unit}')"
