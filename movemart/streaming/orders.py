"""Streaming jobs over order changes and order lines."""

from pyspark.sql import DataFrame, SparkSession

from movemart.functions import rules
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.sessions import merge_sessions
from movemart.plans.facts.booking import VERSION_ORDER
from movemart.plans.facts.lines import (
    HAS_CONFIRMATION_NUMBER,
    LINE_ID,
    CONFIRMATION_NUMBER,
    with_order_header,
    with_product,
)
from movemart.plans.ingest.change_log import IS_DELETE, IS_VALID_CHANGE
from movemart.sinks.folders import resolve_output_folder
from movemart.sinks.table import Table
from movemart.sources.arrivals import IncrementalFileSource
from movemart.sources.bronze import Bronze
from movemart.streaming.deduplicate import deduplicate_stream
from movemart.streaming.runner import upsert_stream

SESSION_GAP_MINUTES = 30
STATE_COLUMNS = (
    "change_id",
    "change_op",
    "order_sfid",
    "system_updated_ts",
    CONFIRMATION_NUMBER,
    "order_status",
)


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each edited order's latest change and change count. Deleted orders are retained."""
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/order_state")
    with IncrementalFileSource(
        spark, data_dir, "bronze_order_change", table.path
    ) as source:
        changes = (
            source.stream(files_per_batch)
            .filter(IS_VALID_CHANGE)
            .select(*STATE_COLUMNS)
        )
        state = _aggregate_order_state(
            deduplicate_stream(changes, ["change_id"], source.rows)
        )
        return upsert_stream(state, table, ["order_sfid"])


def _aggregate_order_state(changes: DataFrame) -> DataFrame:
    latest_expr = (
        "max(struct(system_updated_ts, change_id, confirmation_number, order_status,"
        f" {IS_DELETE} AS is_deleted))"
    )
    return (
        changes.groupBy("order_sfid")
        .agg(*named_columns(latest=latest_expr, changes="count(*)"))
        .selectExpr(
            "order_sfid",
            "latest.change_id",
            "latest.system_updated_ts",
            "latest.confirmation_number",
            "latest.order_status",
            "latest.is_deleted",
            "changes",
        )
    )


def stream_market_booking_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count the lines and workers booked per market in 24-hour windows sliding every 6 hours."""
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/market_booking_windows"
    )
    with IncrementalFileSource(
        spark, data_dir, "bronze_order_product", table.path
    ) as source:
        valid_lines = (
            source.stream(files_per_batch)
            .filter("created_ts IS NOT NULL AND start_market_code IS NOT NULL")
            .select(LINE_ID, "start_market_code", "created_ts", "workers")
        )
        windows = _aggregate_booking_windows(
            deduplicate_stream(valid_lines, [LINE_ID], source.rows)
        )
        return upsert_stream(windows, table, ["start_market_code", "window_start"])


def _aggregate_booking_windows(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(
            "start_market_code",
            *named_columns(span="window(created_ts, '24 hours', '6 hours')"),
        )
        .agg(
            *named_columns(
                line_count="count(*)", workers_booked="coalesce(sum(workers), 0)"
            )
        )
        .selectExpr(
            "start_market_code",
            "span.start AS window_start",
            "span.end AS window_end",
            "line_count",
            "workers_booked",
        )
    )


def stream_booked_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each order's first and latest booked revenue as its lines arrive.

    An intermediate version can never become the first or the last, so the output table, which
    stores just those two per order, is the only state needed.
    """
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/booked_revenue",
        lookup_by=CONFIRMATION_NUMBER,
    )

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        if table.exists:
            stored = table.read(matching=batch_df.select(CONFIRMATION_NUMBER))
            batch_df = batch_df.union(
                stored.select(
                    CONFIRMATION_NUMBER, "first_version", "booked_revenue_at_booking"
                )
            ).union(
                stored.filter("last_version > first_version").select(
                    CONFIRMATION_NUMBER, "last_version", "booked_revenue_at_move_start"
                )
            )
        return _aggregate_first_and_last_versions(batch_df)

    with IncrementalFileSource(
        spark, data_dir, "bronze_order_product", table.path
    ) as source:
        bronze = Bronze.at(spark, data_dir).replacing(bronze_order_product=source.rows)
        amounts = (
            with_order_header(
                bronze, with_product(bronze, source.stream(files_per_batch))
            )
            .filter(f"{rules.BOOKED_LINE} AND {HAS_CONFIRMATION_NUMBER}")
            .selectExpr(
                CONFIRMATION_NUMBER,
                f"{VERSION_ORDER} AS version",
                f"{rules.BOOKED_AMOUNT} AS amount",
            )
        )
        stored = upsert_stream(amounts, table, [CONFIRMATION_NUMBER], merge_batch)
    return cast_decimals_to_double(stored.drop("first_version", "last_version"))


def _aggregate_first_and_last_versions(amounts: DataFrame) -> DataFrame:
    return (
        amounts.groupBy(CONFIRMATION_NUMBER, "version")
        .agg(*named_columns(revenue="sum(amount)"))
        .groupBy(CONFIRMATION_NUMBER)
        .agg(
            *named_columns(
                first_version="min(version)",
                last_version="max(version)",
                booked_revenue_at_booking="min_by(revenue, version)",
                booked_revenue_at_move_start="max_by(revenue, version)",
            )
        )
    )


def stream_order_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each order's lines, splitting on gaps of more than 30 minutes.

    The stream emits each line and each edit (a distinct ``created_ts``) once. These events are
    merged into the order's stored sessions, so a late-arriving line can merge two sessions.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = Table(spark, f"{output_dir}/order_edit_sessions", lookup_by="order_sfid")

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        if table.exists:
            batch_df = batch_df.unionByName(
                table.read(matching=batch_df.select("order_sfid"))
            )
        return merge_sessions(
            batch_df, "order_sfid", "session_start", "session_end", SESSION_GAP_MINUTES
        )

    with IncrementalFileSource(
        spark, data_dir, "bronze_order_product", table.path
    ) as source:
        events = _deduplicate_session_events(
            source.stream(files_per_batch), source.rows
        )
        return upsert_stream(events, table, ["order_sfid"], merge_batch)


def _deduplicate_session_events(stream: DataFrame, sample_from: DataFrame) -> DataFrame:
    lines = stream.select(LINE_ID, "order_sfid", "created_ts").dropna()
    # Emit two events per line: a line event with its ID and an edit event with a null ID.
    events = lines.selectExpr(
        f"* EXCEPT ({LINE_ID})", f"explode(array({LINE_ID}, NULL)) AS id"
    )
    return deduplicate_stream(events, events.columns, sample_from).selectExpr(
        "order_sfid",
        "created_ts AS session_start",
        "created_ts AS session_end",
        "if(id IS NULL, 0L, 1L) AS line_count",
        "if(id IS NULL, 1L, 0L) AS edits",
    )
