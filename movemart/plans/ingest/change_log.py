"""Convert the order change log into order versions and pending batches.

An order's versions are its row in the order table and its valid change records. The most recently
updated version takes precedence. Ties prefer change records over the table row, then the highest
``change_id``.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from movemart.sources.arrivals import IncrementalFileSource
from movemart.sources.schemas import ORDER_COLUMNS

IS_DELETE = "change_op = 'DELETE'"
IS_VALID_CHANGE = (
    "(change_op IN ('INSERT', 'UPDATE', 'DELETE')"
    " AND order_sfid IS NOT NULL AND system_updated_ts IS NOT NULL)"
)
# Rows from the order table have a null change_id.
NEWEST_FIRST = "system_updated_ts DESC NULLS LAST, change_id DESC NULLS LAST"


def orders_to_versions(orders: DataFrame) -> DataFrame:
    """Convert order rows to versions by adding ``change_id`` and ``is_deleted``."""
    return orders.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS change_id", "false AS is_deleted"
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert valid change records to order versions."""
    valid_changes = changes.filter(IS_VALID_CHANGE)
    return valid_changes.selectExpr(
        *ORDER_COLUMNS, "change_id", f"{IS_DELETE} AS is_deleted"
    )


@dataclass(frozen=True)
class ChangeBatch:
    """A named batch of change records from a set of files, covering one ``received_ts`` range."""

    changes: DataFrame
    name: str


def get_pending_batches(
    source: IncrementalFileSource, last_applied: str | None, num_batches: int
) -> list[ChangeBatch]:
    """Split new changes into up to ``num_batches`` equal ``received_ts`` ranges, oldest first.

    When resuming a run over the same files, skip batches up to and including ``last_applied``.
    """
    min_ts, max_ts = source.rows.selectExpr(
        "min(received_ts)", "max(received_ts)"
    ).first()
    if min_ts is None:
        return []
    upper_bounds = sorted(
        {
            min_ts + (max_ts - min_ts) * i // num_batches
            for i in range(1, num_batches + 1)
        }
    )
    bound_filters = [
        f"received_ts <= TIMESTAMP_NTZ '{bound}'" for bound in upper_bounds
    ]
    predicates = [
        f"NOT {previous} AND {current}"
        for previous, current in pairwise(["false", *bound_filters])
    ]
    batches = [
        ChangeBatch(source.rows.filter(predicate), f"{source.digest}: {predicate}")
        for predicate in predicates
    ]
    names = [batch.name for batch in batches]
    return (
        batches[names.index(last_applied) + 1 :] if last_applied in names else batches
    )
