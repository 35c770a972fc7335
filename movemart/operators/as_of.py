"""As-of (point-in-time) joins between events and versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from movemart.operators.ordered import previous_non_null, scan


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    by: Sequence[str],
    event_time: str,
    version_time: str,
    event_id: str,
) -> DataFrame:
    """Left join each event to its group's latest version at or before the event time.

    The inputs are unioned into one timeline per group, so each event matches at most one version.
    Versions must be unique per group and timestamp; those with a null timestamp are ignored.
    """
    version_columns = [column for column in versions.columns if column not in by]
    timeline = events.selectExpr(
        "*", f"{event_time} AS _at", "true AS _is_event"
    ).unionByName(
        versions.filter(f"{version_time} IS NOT NULL").selectExpr(
            *by,
            f"{version_time} AS _at",
            "false AS _is_event",
            f"struct({', '.join(version_columns)}) AS _version",
        ),
        allowMissingColumns=True,
    )
    forward_filled = scan(
        timeline,
        by,
        ["_at", "_is_event", event_id],
        _in_force=previous_non_null("_version"),
    )
    return forward_filled.filter("_is_event").selectExpr(*events.columns, "_in_force.*")
