"""Schema definitions and schema validation for the raw tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
MONEY = DecimalType(18, 2)
HOURS = DecimalType(9, 2)
TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_COLUMNS = dict(
    order_sfid=TEXT,
    order_code=TEXT,
    confirmation_number=TEXT,
    order_status=TEXT,
    affiliated_partner_sfid=TEXT,
    affiliated_partner_code=TEXT,
    account_sfid=TEXT,
    account_uuid=TEXT,
    is_guaranteed=BOOLEAN,
    long_distance=BOOLEAN,
    cancellation_reason=TEXT,
    cancellation_type=TEXT,
    created_ts=TIMESTAMP,
    system_updated_ts=TIMESTAMP,
)

SCHEMAS = {
    "bronze_order": _schema(**ORDER_COLUMNS),
    "bronze_order_product": _schema(
        order_product_sfid=TEXT,
        order_product_uuid=TEXT,
        order_sfid=TEXT,
        product_code=TEXT,
        unitprice=MONEY,
        pricing_strategy_code=TEXT,
        estimated_duration=HOURS,
        billable_duration=HOURS,
        order_product_status=TEXT,
        package_quote_uuid=TEXT,
        workers=INTEGER,
        start_market_code=TEXT,
        end_market_code=TEXT,
        start_ts=TIMESTAMP,
        end_ts=TIMESTAMP,
        created_ts=TIMESTAMP,
    ),
    "bronze_order_product_location": _schema(
        order_product_sfid=TEXT, location_sfid=TEXT
    ),
    "bronze_location": _schema(location_sfid=TEXT, name=TEXT),
    "bronze_product": _schema(product_code=TEXT, name=TEXT, family=TEXT),
    "bronze_job_slot": _schema(
        job_slot_sfid=TEXT,
        order_product_sfid=TEXT,
        order_product_uuid=TEXT,
        worker_sfid=TEXT,
        minimum_qualification_level=INTEGER,
        job_slot_status=TEXT,
        clock_in_ts=TIMESTAMP,
        clock_out_ts=TIMESTAMP,
    ),
    "bronze_transaction": _schema(
        transaction_sfid=TEXT,
        order_uuid=TEXT,
        job_slot_sfid=TEXT,
        description=TEXT,
        amount=MONEY,
        processed_ts=TIMESTAMP,
    ),
    "bronze_case": _schema(
        case_sfid=TEXT, order_sfid=TEXT, claim_type=TEXT, is_deleted=BOOLEAN
    ),
    "bronze_order_review": _schema(review_sfid=TEXT, order_code=TEXT, rating=INTEGER),
    "bronze_market": _schema(market_code=TEXT, name=TEXT),
    "bronze_account": _schema(account_sfid=TEXT, name=TEXT),
    "bronze_order_change": _schema(
        change_id=LongType(), change_op=TEXT, received_ts=TIMESTAMP, **ORDER_COLUMNS
    ),
    "bronze_finance_review": _schema(
        finance_review_id=LongType(),
        confirmation_number=TEXT,
        reviewed_ts=TIMESTAMP,
        is_wrong=BOOLEAN,
    ),
}

# The eleven entity tables, excluding the change log and the finance reviews.
RECORD_TABLES = tuple(
    name
    for name in SCHEMAS
    if name not in ("bronze_order_change", "bronze_finance_review")
)
# No mart metric depends on the location tables.
MART_INPUTS = tuple(name for name in RECORD_TABLES if not name.endswith("_location"))


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{table}.{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"expected {field.dataType.simpleString()}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{'; '.join(errors)} (in {source})")
