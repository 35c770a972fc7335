"""Streaming transaction jobs: ingestion, running totals and payout-to-shift matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from movemart.functions import rules
from movemart.functions.clock import period_start_date
from movemart.functions.columns import cast_decimals_to_double, named_columns
from movemart.operators.joins import salted_join
from movemart.operators.rollup import build_aggregates
from movemart.operators.skew import estimate_input_bytes, stage_unless_small
from movemart.plans.facts.lines import HAS_CONFIRMATION_NUMBER, CONFIRMATION_NUMBER
from movemart.plans.facts.payments import (
    CUSTOMER_TOTALS,
    get_confirmation_number_lookup,
)
from movemart.sinks.folders import resolve_output_folder
from movemart.sinks.table import Table
from movemart.sources.arrivals import MAX_BATCH_BYTES, IncrementalFileSource
from movemart.sources.bronze import Bronze
from movemart.streaming.deduplicate import deduplicate_stream
from movemart.streaming.runner import run_available_now, upsert_stream

IS_VALID_TRANSACTION = (
    "(amount IS NOT NULL AND coalesce(order_uuid, job_slot_sfid) IS NOT NULL)"
)
PAYOUT_DEADLINE = "INTERVAL 168 HOURS"
SLOT_ID = "job_slot_sfid"
LANDED_FILE_BYTES = 512 * 1024 * 1024


def stream_customer_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running payment, deposit and refund totals per order. State is one row per order."""
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/customer_totals")
    with IncrementalFileSource(
        spark, data_dir, "bronze_transaction", table.path
    ) as transactions:
        totals_df = (
            salted_join(
                transactions.stream(files_per_batch).filter(rules.CUSTOMER_PAYMENT),
                get_confirmation_number_lookup(Bronze.at(spark, data_dir)).filter(
                    HAS_CONFIRMATION_NUMBER
                ),
                "order_uuid",
                spread_by="transaction_sfid",
                sample_from=transactions.rows,
            )
            .groupBy(CONFIRMATION_NUMBER)
            .agg(*build_aggregates(CUSTOMER_TOTALS))
            .drop("total_amount_without_refunds")
        )
        return upsert_stream(
            cast_decimals_to_double(totals_df), table, [CONFIRMATION_NUMBER]
        )


def stream_transaction_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming transactions and write them partitioned by processed month.

    Transactions with no amount, or with neither an order nor a slot, are quarantined instead. Both
    outputs are Spark file sinks, so ``spark.read.parquet`` sees each row exactly once. Each
    micro-batch writes one file per month partition, or more if the input size requires it.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    checkpoint_dir = f"{output_dir}/transaction_checkpoints"
    source = IncrementalFileSource(
        spark, data_dir, "bronze_transaction", checkpoint_dir
    )
    stream_df = source.stream(files_per_batch)
    valid_df = stream_df.filter(IS_VALID_TRANSACTION).selectExpr(
        "*", f"{period_start_date('month', 'processed_ts')} AS processed_month"
    )
    files_per_partition = (
        min(estimate_input_bytes(source.rows), MAX_BATCH_BYTES) // LANDED_FILE_BYTES + 1
    )

    def build_dedup_writer(
        df: DataFrame, name: str, *partition_cols: str
    ) -> DataStreamWriter:
        file_bucket = named_columns(
            file=f"pmod(xxhash64(transaction_sfid), {files_per_partition})"
        )
        df = deduplicate_stream(df, ["transaction_sfid"], source.rows)
        writer = df.repartition(*partition_cols, *file_bucket).writeStream.partitionBy(
            *partition_cols
        )
        return writer.format("parquet").option("path", f"{output_dir}/{name}")

    landing = build_dedup_writer(valid_df, "landed_transactions", "processed_month")
    quarantine = build_dedup_writer(
        stream_df.filter(f"NOT {IS_VALID_TRANSACTION}"), "quarantined_transactions"
    )
    run_available_now(
        spark,
        {
            f"{checkpoint_dir}/landed": landing,
            f"{checkpoint_dir}/set_aside": quarantine,
        },
    )
    source.acknowledge()
    landed_df = spark.read.schema(valid_df.schema).parquet(
        f"{output_dir}/landed_transactions"
    )
    return cast_decimals_to_double(landed_df)


def stream_slot_payouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join completed shifts to payouts made within a week of clock-out, keeping unpaid shifts.

    Either side can arrive arbitrarily late. A stream-stream outer join would need a watermark,
    which drops late rows and delays the latest unpaid shifts. Instead, both streams are appended
    to one event log table, and matches are recomputed for every slot in the micro-batch.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = Table(spark, f"{output_dir}/slot_payouts")
    event_log = Table(spark, f"{output_dir}/slot_events", lookup_by=SLOT_ID)

    def recompute_matches(batch_df: DataFrame) -> DataFrame:
        events_df = batch_df
        if event_log.exists:
            history_df = stage_unless_small(
                event_log.read(matching=batch_df.select(SLOT_ID))
            )
            events_df = batch_df.unionByName(history_df)
        # Matching ignores duplicates, so appending a replayed batch does not change the result.
        event_log.upsert(batch_df, key=[])
        return _match_payouts(events_df)

    with (
        IncrementalFileSource(spark, data_dir, "bronze_job_slot", table.path) as slots,
        IncrementalFileSource(
            spark, data_dir, "bronze_transaction", table.path
        ) as transactions,
    ):
        shifts_df = (
            slots.stream(files_per_batch)
            .filter(f"{rules.ASSIGNED_SLOT} AND clock_out_ts IS NOT NULL")
            .select(SLOT_ID, "clock_out_ts")
        )
        payouts_df = (
            transactions.stream(files_per_batch)
            .filter(f"{rules.PROCESSED} AND {SLOT_ID} IS NOT NULL")
            .select(SLOT_ID, "transaction_sfid", "amount", "processed_ts")
        )
        events_df = shifts_df.unionByName(payouts_df, allowMissingColumns=True)
        return upsert_stream(events_df, table, [SLOT_ID], recompute_matches)


def _match_payouts(events_df: DataFrame) -> DataFrame:
    shifts_df = (
        events_df.filter("transaction_sfid IS NULL")
        .groupBy(SLOT_ID)
        .agg(*named_columns(clock_out_ts="max(clock_out_ts)"))
    )
    payouts_df = events_df.filter("transaction_sfid IS NOT NULL").drop("clock_out_ts")
    paid_df = stage_unless_small(
        salted_join(payouts_df, shifts_df, SLOT_ID, spread_by="transaction_sfid")
        .filter(
            f"processed_ts BETWEEN clock_out_ts AND clock_out_ts + {PAYOUT_DEADLINE}"
        )
        .select(*events_df.columns)
        .distinct()
    )
    unpaid_df = shifts_df.join(paid_df.select(SLOT_ID).distinct(), SLOT_ID, "left_anti")
    return cast_decimals_to_double(
        paid_df.unionByName(unpaid_df, allowMissingColumns=True)
    )
