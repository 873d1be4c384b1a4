"""The sales record: column order, Spark types and export defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty fields of a sales record, in export order, with their types.
SALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("sale_id", T.StringType()),
    ("user_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("sale_date", T.StringType()),
    ("category", T.StringType()),
    ("store_id", T.StringType()),
    ("payment_method", T.StringType()),
    ("region", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_gender", T.StringType()),
    ("discount_applied", T.BooleanType()),
    ("discount_amount", T.DoubleType()),
    ("shipping_cost", T.DoubleType()),
    ("tax_amount", T.DoubleType()),
    ("created_at", T.StringType()),
    ("updated_at", T.StringType()),
]

SALE_COLUMNS: list[str] = [name for name, _ in SALE_FIELDS]

SALE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALE_FIELDS])

# A captured record adds the capture time of the periodic export.
RECORD_SCHEMA = T.StructType(
    SALE_SCHEMA.fields + [T.StructField("exported_at", T.TimestampNTZType(), True)]
)
RECORD_COLUMNS: list[str] = SALE_COLUMNS + ["exported_at"]

# Header line of a comma-separated export file.
EXPORT_HEADER = ",".join(SALE_COLUMNS)

# Values the exporter writes for a missing or null field (sale_id is always
# derived from the document id instead). Identifiers default to lower-case
# 'unknown', labels to 'Unknown'.
EXPORT_DEFAULTS: dict[str, object] = {
    "user_id": "unknown",
    "product_id": "unknown",
    "product_name": "Unknown Product",
    "quantity": 1,
    "unit_price": 0.0,
    "total_amount": 0.0,
    "sale_date": "2024-01-01",
    "category": "Unknown",
    "store_id": "unknown",
    "payment_method": "Unknown",
    "region": "Unknown",
    "customer_age": 25,
    "customer_gender": "Unknown",
    "discount_applied": False,
    "discount_amount": 0.0,
    "shipping_cost": 0.0,
    "tax_amount": 0.0,
    "created_at": "2024-01-01T00:00:00Z",
    "updated_at": "2024-01-01T00:00:00Z",
}

# Numeric columns a description covers, in record order.
NUMERIC_COLUMNS: list[str] = [
    "quantity",
    "unit_price",
    "total_amount",
    "customer_age",
    "discount_amount",
    "shipping_cost",
    "tax_amount",
]


def field_type(name: str) -> T.DataType:
    """Spark type of a record column."""
    return dict(SALE_FIELDS)[name] if name != "exported_at" else T.TimestampNTZType()
