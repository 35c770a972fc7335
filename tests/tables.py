"""Row builders and Parquet writers for small raw test tables. All records are synthetic."""

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from movemart.sources.schemas import SCHEMAS

TABLE_NAMES = {
    "orders": "bronze_order",
    "lines": "bronze_order_product",
    "line_locations": "bronze_order_product_location",
    "locations": "bronze_location",
    "products": "bronze_product",
    "slots": "bronze_job_slot",
    "transactions": "bronze_transaction",
    "cases": "bronze_case",
    "reviews": "bronze_order_review",
    "markets": "bronze_market",
    "accounts": "bronze_account",
    "changes": "bronze_order_change",
    "finance_reviews": "bronze_finance_review",
}

PRODUCT_CATALOG = [
    {"product_code": code, "name": code.title(), "family": family}
    for code, family in {
        "LABOR": "Labor",
        "TRANSIT": "Transport",
        "SMALL": "Package",
        "LARGE": "Package",
        "LEGACY_FEE": "Fee",
        "PROMOCODE": "Reduction",
        "SETTLEMENT": "Reduction",
        "APPEASEMENT": "Reduction",
        "TIP": "Tip",
        "LUNCH": "Tip",
    }.items()
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def at(text: str) -> datetime:
    """Parse a string such as ``03-01`` or ``03-01 12:00:59`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def order(sfid: str, **columns) -> dict:
    """Build a completed order with code ``code-<sfid>`` and confirmation number ``MV-<sfid>``."""
    return {
        "order_sfid": sfid,
        "order_code": f"code-{sfid}",
        "confirmation_number": f"MV-{sfid}",
        "order_status": "COMPLETED",
        "created_ts": at("01-01"),
        "system_updated_ts": at("01-02"),
    } | columns


def line(sfid: str, order_sfid: str | None, **columns) -> dict:
    """Build an active labor line with start and end times and a fixed price of 100."""
    return {
        "order_product_sfid": sfid,
        "order_product_uuid": f"uuid-{sfid}",
        "order_sfid": order_sfid,
        "product_code": "LABOR",
        "unitprice": 100,
        "pricing_strategy_code": "FIXED",
        "order_product_status": "ACTIVE",
        "start_ts": at("02-01 09:00"),
        "end_ts": at("02-01 12:00"),
        "created_ts": at("01-01"),
    } | columns


def slot(sfid: str, line_sfid: str, **columns) -> dict:
    """Build an assigned job slot clocked in from 09:00 to 12:00."""
    return {
        "job_slot_sfid": sfid,
        "order_product_sfid": line_sfid,
        "order_product_uuid": f"uuid-{line_sfid}",
        "minimum_qualification_level": 1,
        "job_slot_status": "Assigned",
        "clock_in_ts": at("02-01 09:00"),
        "clock_out_ts": at("02-01 12:00"),
    } | columns


def transaction(sfid: str, amount: float | None, **columns) -> dict:
    """Build a processed balance payment."""
    defaults = {"description": "Balance", "processed_ts": at("02-02")}
    return {"transaction_sfid": sfid, "amount": amount} | defaults | columns


def make_claim(sfid: str, order_sfid: str, **columns) -> dict:
    defaults = {"claim_type": "Damage", "is_deleted": False}
    return {"case_sfid": sfid, "order_sfid": order_sfid} | defaults | columns


def change(
    change_id: int, sfid: str, updated_at: str, received_at: str, op="UPDATE", **columns
) -> dict:
    """Build a CDC record. A delete's payload has only the order ID and update timestamp."""
    payload = {"order_sfid": sfid} if op == "DELETE" else order(sfid, **columns)
    return payload | {
        "change_id": change_id,
        "change_op": op,
        "received_ts": at(received_at),
        "system_updated_ts": at(updated_at),
    }


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write each raw table as a directory with one Parquet file. Omitted tables are written empty."""
    for name in TABLE_NAMES:
        append_file(str(data_dir), name, rows_by_table.get(name, []))
    return str(data_dir)


def append_file(data_dir: str, name: str, rows: list[dict]) -> Path:
    """Append one Parquet file to a raw table, filling missing columns with null."""
    schema = to_arrow_schema(SCHEMAS[TABLE_NAMES[name]])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        row
        | {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        for row in rows
    ]
    table_dir = Path(data_dir, f"{TABLE_NAMES[name]}.parquet")
    table_dir.mkdir(exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), file)
    return file


def make_unreadable(data_dir: str, name: str) -> None:
    """Zero-fill a table's files, preserving size and mtime, so that any re-read fails."""
    for file in Path(data_dir, f"{TABLE_NAMES[name]}.parquet").iterdir():
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
