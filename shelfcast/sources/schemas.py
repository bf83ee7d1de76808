"""Declared schemas of the stored retail tables.

Readers always pass these schemas, so a file that lacks a column reads it as null
instead of failing or silently changing the table's shape, and no schema inference
job runs before a query.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "DATE": DateType(), "STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(),
    "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(), "TIMESTAMP_NTZ": TimestampNTZType(),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` with the types above."""
    fields = []
    for column in columns.split(", "):
        name, type_name = column.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)

SCHEMAS: dict[str, StructType] = {
    "store_sales": _schema(
        "date DATE, store_id STRING, product_id STRING, category STRING, quantity_sold BIGINT, "
        "unit_price DOUBLE, discount_percent DOUBLE, revenue DOUBLE, cost DOUBLE, profit DOUBLE, "
        "file_id BIGINT, loaded_at TIMESTAMP_NTZ"),
    "customer_traffic": _schema(
        "date DATE, store_id STRING, customer_traffic BIGINT, weather_impact DOUBLE, "
        "is_holiday BOOLEAN, file_id BIGINT, loaded_at TIMESTAMP_NTZ"),
    "inventory": _schema(
        "date DATE, store_id STRING, product_id STRING, inventory_level BIGINT, "
        "reorder_point BIGINT, file_id BIGINT, loaded_at TIMESTAMP_NTZ"),
    "promotions": _schema(
        "promo_id BIGINT, date TIMESTAMP_NTZ, product_id STRING, promotion_type STRING, "
        "discount_percent DOUBLE"),
    "store_events": _schema(
        "store_id STRING, date TIMESTAMP_NTZ, event_type STRING, impact DOUBLE"),
    "renovations": _schema(
        "plan_id BIGINT, store_id STRING, start_date DATE, duration_days INT, impact DOUBLE"),
    "campaigns": _schema(
        "campaign_id BIGINT, campaign_name STRING, start_date DATE, duration_days INT, "
        "discount_percent DOUBLE, product_ids ARRAY<STRING>"),
    "stores": _schema(
        "store_id STRING, location STRING, size STRING, base_traffic BIGINT, opened_on DATE"),
    "products": _schema(
        "product_id STRING, name STRING, category STRING, price DOUBLE, margin DOUBLE, "
        "seasonality STRING"),
    "landed_files": _schema(
        "file_id BIGINT, feed STRING, file_path STRING, landed_at TIMESTAMP_NTZ, "
        "size_bytes BIGINT, column_names ARRAY<STRING>"),
}

# Output schema of the store-day training table.
STORE_DAY_SCHEMA = _schema(
    "date DATE, store_id STRING, sales DOUBLE, has_promotion DOUBLE, quantity_sold BIGINT, "
    "profit DOUBLE, customer_traffic BIGINT, is_holiday BOOLEAN")

STORE_DAY_COLUMNS = tuple(STORE_DAY_SCHEMA.fieldNames())
STORE_DAY_NUMERIC = ("sales", "has_promotion", "quantity_sold", "profit", "customer_traffic")
