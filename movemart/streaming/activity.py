"""Resolve incoming records to their orders and count the activity per order."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from movemart.functions.columns import named_columns, union_all
from movemart.operators.joins import salted_join
from movemart.operators.sieve import drop_repeats, bloom_prefilter
from movemart.plans.facts.lines import HAS_CONFIRMATION_NUMBER, CONFIRMATION_NUMBER
from movemart.sinks.folders import resolve_output_folder, stage
from movemart.sinks.table import Table
from movemart.sources.arrivals import IncrementalFileSource
from movemart.sources.bronze import Bronze
from movemart.streaming.runner import LAST_BATCH_KEY, upsert_stream

WORK_LIST = "order_activity_work_list"

# Record kind -> (source table, {target type: foreign key column}).
RECORD_KINDS = {
    "line": ("bronze_order_product", {"order": "order_sfid"}),
    "slot": (
        "bronze_job_slot",
        {"line": "order_product_sfid", "uuid": "order_product_uuid"},
    ),
    "transaction": (
        "bronze_transaction",
        {"code": "order_uuid", "slot": "job_slot_sfid"},
    ),
    "case": ("bronze_case", {"order": "order_sfid"}),
    "review": ("bronze_order_review", {"number": "order_code"}),
}
ORDER_TARGETS = {
    "order": "order_sfid",
    "code": "order_code",
    "number": CONFIRMATION_NUMBER,
}
RECORD_KEY = ("kind", "id")
# The data is mostly IDs and UUIDs, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"

_stage = partial(stage, compression=COMPRESSION)


def stream_order_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count each order's lines, slots, transactions, cases and reviews as they arrive.

    Each batch also appends the affected confirmation numbers to a work list, which
    ``order_mart_refresh`` uses to find orders that changed only in those tables. A slot or payout
    that arrives before its parent line or slot is buffered in a log until it can be resolved.
    """
    resolver = _ReferenceResolver(
        Bronze.at(spark, data_dir).orders, resolve_output_folder(spark, output_dir)
    )
    with ExitStack() as stack:
        references = []
        for kind, (table, targets) in RECORD_KINDS.items():
            source = stack.enter_context(
                IncrementalFileSource(spark, data_dir, table, resolver.counts.path)
            )
            references.append(
                _extract_references(source.stream(files_per_batch), kind, targets)
            )
        return upsert_stream(
            union_all(references),
            resolver.counts,
            [CONFIRMATION_NUMBER],
            resolver.add_batch,
        )


def _explode_targets(columns: dict[str, str]) -> str:
    keys = ", ".join(
        f"'{target_type}:' || {column}" for target_type, column in columns.items()
    )
    return f"explode(array_compact(array({keys}))) AS target"


def _extract_references(
    records: DataFrame, kind: str, targets: dict[str, str]
) -> DataFrame:
    uuid_expr = "order_product_uuid" if kind == "line" else "string(NULL)"
    return records.selectExpr(
        f"'{kind}' AS kind",
        f"{records.columns[0]} AS id",
        f"{uuid_expr} AS uuid",
        _explode_targets(targets),
    )


class _ReferenceResolver:
    """Resolve each batch's references to orders, using a log of earlier batches.

    The log has three row types, all looked up by ``target``: a record's reference to the target, a
    link from the target to a confirmation number, and a ``counted:<kind>:<id>`` marker for an order
    that already counts the record. Lines need no separate marker, as their ID link serves as one.
    Rows are tagged with their batch ID, so a replayed batch sees the same log as its first attempt.
    """

    def __init__(self, orders: DataFrame, output_dir: str):
        open_table = partial(Table, orders.sparkSession, compression=COMPRESSION)
        self.counts = open_table(
            f"{output_dir}/order_activity", lookup_by=CONFIRMATION_NUMBER
        )
        self._log = open_table(f"{output_dir}/order_activity_log", lookup_by="target")
        self._work_list = open_table(f"{output_dir}/{WORK_LIST}")
        self._order_links = orders.filter(HAS_CONFIRMATION_NUMBER).selectExpr(
            _explode_targets(ORDER_TARGETS), CONFIRMATION_NUMBER
        )

    def add_batch(self, batch_df: DataFrame) -> DataFrame:
        """Log a batch of references, add its orders to the work list and return changed counts."""
        batch_df = drop_repeats(batch_df, ["id", "target"])
        is_slot = "kind = 'slot'"
        is_payout = "startswith(target, 'slot:')"
        is_indirect = f"({is_slot} OR {is_payout})"
        direct_refs = _stage(
            _join_links(batch_df.filter(f"NOT {is_indirect}"), self._order_links).drop(
                "target"
            )
        )
        lines = drop_repeats(direct_refs.filter("kind = 'line'").drop("uuid"), ["id"])
        uuid_links = direct_refs.selectExpr(
            _explode_targets({"uuid": "uuid"}), CONFIRMATION_NUMBER
        )
        line_links = lines.selectExpr(
            _explode_targets({"line": "id"}), CONFIRMATION_NUMBER
        )
        # Payouts resolve only through a slot's line ID, not its line UUID.
        slots = _stage(
            self._follow(batch_df.filter(is_slot), line_links.unionByName(uuid_links))
            .groupBy(*RECORD_KEY, CONFIRMATION_NUMBER)
            .agg(*named_columns(by_line_id="bool_or(startswith(target, 'line:'))"))
        )
        slot_links = slots.filter("by_line_id").selectExpr(
            _explode_targets({"slot": "id"}), CONFIRMATION_NUMBER
        )
        payouts = self._follow(batch_df.filter(is_payout), slot_links)
        other_records = (
            direct_refs.filter("kind != 'line'")
            .drop("uuid")
            .unionByName(payouts.drop("target"))
        )

        resolved = union_all(
            [lines, slots.drop("by_line_id"), _stage(other_records.distinct())]
        )
        uncounted = self._uncounted(resolved)
        links = union_all(
            [uuid_links, slot_links, uncounted.select("target", CONFIRMATION_NUMBER)]
        )
        indirect_refs = batch_df.filter(is_indirect).select("target", *RECORD_KEY)
        self._append(
            self._log, indirect_refs.unionByName(links, allowMissingColumns=True)
        )
        self._append(self._work_list, resolved.select(CONFIRMATION_NUMBER).distinct())
        return self._raised_counts(uncounted)

    @property
    def _batch(self) -> int:
        return self.counts.version.number

    def _logged(self, df: DataFrame) -> DataFrame:
        return self._log.read(matching=df.select("target")).filter(
            f"batch < {self._batch}"
        )

    def _append(self, table: Table, df: DataFrame) -> None:
        if table.progress.get(LAST_BATCH_KEY, -1) < self._batch:
            df = df.selectExpr("*", f"{self._batch}L AS batch")
            table.upsert(df, key=[], progress={LAST_BATCH_KEY: self._batch})

    def _follow(self, references: DataFrame, links: DataFrame) -> DataFrame:
        """Join new references to all links, and previously logged references to new links."""
        references = references.select("target", *RECORD_KEY)
        candidate_links = bloom_prefilter(links, references.select("target"))
        if not self._log.exists:
            return _join_links(references, candidate_links)
        log_entries = _stage(
            self._logged(references.unionByName(links, allowMissingColumns=True))
        )
        all_links = candidate_links.unionByName(
            log_entries.filter(HAS_CONFIRMATION_NUMBER).select(
                "target", CONFIRMATION_NUMBER
            )
        )
        logged_refs = log_entries.filter("id IS NOT NULL").select("target", *RECORD_KEY)
        late_links = bloom_prefilter(links, logged_refs.select("target"))
        return _join_links(references, all_links).unionByName(
            _join_links(logged_refs, late_links)
        )

    def _uncounted(self, resolved: DataFrame) -> DataFrame:
        marker_expr = (
            "concat_ws(':', if(kind = 'line', NULL, 'counted'), kind, id) AS target"
        )
        markers = resolved.selectExpr("kind", marker_expr, CONFIRMATION_NUMBER)
        if not self._log.exists:
            return markers
        return _stage(
            markers.join(
                self._logged(markers), ["target", CONFIRMATION_NUMBER], "left_anti"
            )
        )

    def _raised_counts(self, uncounted: DataFrame) -> DataFrame:
        increments = {
            f"{kind}_count": f"bigint(kind = '{kind}')" for kind in RECORD_KINDS
        }
        df = uncounted.select(CONFIRMATION_NUMBER, *named_columns(**increments))
        if self.counts.exists:
            df = df.unionByName(
                self.counts.read(matching=uncounted.select(CONFIRMATION_NUMBER))
            )
        return df.groupBy(CONFIRMATION_NUMBER).agg(
            *named_columns(**{name: f"sum({name})" for name in increments})
        )


def _join_links(references: DataFrame, links: DataFrame) -> DataFrame:
    return salted_join(references, links.distinct(), "target", spread_by="id")
