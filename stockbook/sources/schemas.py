"""Declared schemas of the ledger tables and of the raw request feeds.

Money is decimal with two places so that sums never depend on partition order;
timestamps are TIMESTAMP_NTZ holding UTC wall-clock time.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("brand", StringType()),
    ("quantity", LongType()),
    ("price", MONEY),
    ("min_stock_level", LongType()),
)

SALES = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("total_price", AMOUNT),
    ("sale_date", TimestampNTZType()),
    ("attendee_name", StringType()),
)

DELIVERIES = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("delivery_date", TimestampNTZType()),
    ("attendee_name", StringType()),
    ("status", StringType()),
    ("cost_price", MONEY),
)

LEGACY_DELIVERIES = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("delivery_date", TimestampNTZType()),
    ("attendee_name", StringType()),
)

SALE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("ts", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
    ("actor", StringType()),
    ("cart_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
)

DELIVERY_REQUESTS = _schema(
    ("request_id", LongType()),
    ("ts", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
    ("actor", StringType()),
    ("kind", StringType()),
    ("product_id", LongType()),
    ("delivery_id", LongType()),
    ("quantity", LongType()),
    ("cost_price", MONEY),
)

CONFIRMATIONS = _schema(
    ("request_id", LongType()),
    ("ts", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
    ("actor", StringType()),
    ("delivery_id", LongType()),
)

CART_LINES = _schema(
    ("request_id", LongType()),
    ("cart_id", LongType()),
    ("ts", TimestampNTZType()),
    ("actor", StringType()),
    ("product_name", StringType()),
    ("quantity", LongType()),
)

RESTOCK_REQUESTS = _schema(
    ("request_id", LongType()),
    ("ts", TimestampNTZType()),
    ("actor", StringType()),
    ("supplier_email", StringType()),
    ("product_name", StringType()),
    ("quantity", LongType()),
    ("target_price", MONEY),
)

# One command row per request, the shape every replay consumes.
COMMANDS = _schema(
    ("request_id", LongType()),
    ("kind", StringType()),
    ("ts", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
    ("actor", StringType()),
    ("cart_id", LongType()),
    ("product_id", LongType()),
    ("delivery_id", LongType()),
    ("quantity", LongType()),
    ("cost_price", MONEY),
)

OUTCOMES = _schema(
    ("request_id", LongType()),
    ("kind", StringType()),
    ("product_id", LongType()),
    ("accepted", BooleanType()),
    ("reason", StringType()),
    ("stock_after", LongType()),
)

# Stored table name -> declared schema. The last two are kept in ledgers only.
TABLES = {
    "products": PRODUCTS,
    "sale_records": SALES,
    "deliveries": DELIVERIES,
    "legacy_deliveries": LEGACY_DELIVERIES,
    "sale_requests": SALE_REQUESTS,
    "delivery_requests": DELIVERY_REQUESTS,
    "confirmations": CONFIRMATIONS,
    "cart_lines": CART_LINES,
    "restock_requests": RESTOCK_REQUESTS,
    "request_outcomes": OUTCOMES,
    "failed_cart_lines": CART_LINES,
}
