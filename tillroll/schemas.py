"""Order line schemas for each pipeline stage, from raw CSV to the fact table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
CENTS = DecimalType(38, 0)
DATE = DateType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The fields of a landed CSV file, in file order.
RAW_LINE = struct(
    order_id=STRING,
    order_date=STRING,
    customer_id=STRING,
    product_name=STRING,
    category=STRING,
    region=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    discount_pct=INT,
    revenue=DOUBLE,
    payment_mode=STRING,
)
RAW_COLUMNS = tuple(RAW_LINE.names)

# A line that arrives already typed, with the ID of its upload.
UPLOADED_LINE = struct(RAW_LINE, upload_id=BIGINT)

# A validated line: the date is parsed and the untrusted source revenue is dropped.
ORDER_LINE = struct(
    **{
        field.name: DATE if field.name == "order_date" else field.dataType
        for field in RAW_LINE.fields
        if field.name != "revenue"
    }
)
ORDER_COLUMNS = tuple(ORDER_LINE.names)

# Source lineage. Reruns use these columns to identify the rows they wrote previously.
LINEAGE = struct(source_file=STRING, source_part=STRING, upload_id=BIGINT)

_DERIVED = struct(
    day=INT,
    day_of_week=STRING,
    is_weekend=BOOLEAN,
    revenue_clean=DOUBLE,
    revenue_mismatch=BOOLEAN,
)

SALES = struct(ORDER_LINE, _DERIVED, processed_at=TIMESTAMP_NTZ, job_version=STRING)

ZONE = struct(SALES, LINEAGE, year=INT, month=INT)

# Zone rows from legacy writers, with the processing time in nanoseconds since the Unix epoch.
LEGACY_ZONE = struct(
    struct(file_key=STRING),
    ORDER_LINE,
    _DERIVED,
    processed_at_ns=BIGINT,
    job_version=STRING,
    year=INT,
    month=INT,
)

QUARANTINE = struct(
    RAW_LINE, struct(quarantine_reason=STRING, corrupt_record=STRING), LINEAGE
)

FACT = struct(
    struct(sale_key=BIGINT),
    ORDER_LINE,
    day_of_week=STRING,
    is_weekend=BOOLEAN,
    revenue=DOUBLE,
    processed_at=TIMESTAMP_NTZ,
)

DAILY_SUMMARY = struct(
    summary_date=DATE,
    region=STRING,
    category=STRING,
    total_orders=INT,
    total_revenue=DOUBLE,
    avg_order_value=DOUBLE,
    unique_customers=INT,
)
DAILY_SUMMARY_KEY = ("summary_date", "region", "category")

CUSTOMER_MONTHS = struct(
    customer_id=STRING, month=DATE, cents=CENTS, priced_lines=BIGINT
)

UPLOADS = struct(upload_id=BIGINT, object_key=STRING, uploaded_at=TIMESTAMP_NTZ)

# Maximum text column lengths in the SQL warehouses that the sales table is exported to.
TEXT_WIDTHS = {
    "order_id": 20,
    "customer_id": 20,
    "product_name": 100,
    "category": 50,
    "region": 50,
    "payment_mode": 50,
    "day_of_week": 20,
    "job_version": 10,
}
