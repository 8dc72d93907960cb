"""Data-quality jobs: flag catalogue rows, ledger rows and requests that would
mislead lookups, drop out of reports or break the forms' rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.text import unicode_trim
from .feeds import distinct_requests


def _issues(*checks) -> F.Column:
    """Sorted array of the codes whose condition holds."""
    codes = [F.when(condition, F.lit(code)) for condition, code in checks]
    return F.array_sort(F.filter(F.array(*codes), lambda c: c.isNotNull()))


def validate_catalogue(products: DataFrame) -> DataFrame:
    """Products with blank, padded or shared names, or missing stock, price or threshold."""
    shared = (
        products.groupBy("name").agg(F.count(F.lit(1)).alias("ids_with_name")).where(F.col("ids_with_name") > 1)
    )
    trimmed = unicode_trim(F.col("name"))
    flagged = products.join(shared, "name", "left").select(
        "id",
        "name",
        _issues(
            (trimmed == "", "empty_name"),
            ((trimmed != "") & (trimmed != F.col("name")), "padded_name"),
            (F.col("ids_with_name").isNotNull(), "shared_name"),
            (F.col("quantity").isNull(), "null_stock"),
            (F.col("price").isNull(), "null_price"),
            (F.col("min_stock_level").isNull(), "null_min_stock"),
        ).alias("issues"),
    )
    return flagged.where(F.size("issues") > 0)


def validate_ledger_rows(sales: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Sale and delivery rows with unknown products, bad quantities, missing amounts or odd status."""
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    rows = sales.select(
        F.lit("sales").alias("table_name"),
        "id",
        "product_id",
        "quantity",
        F.col("total_price").isNull().alias("null_amount"),
        F.lit(False).alias("odd_status"),
    ).unionByName(
        deliveries.select(
            F.lit("deliveries").alias("table_name"),
            "id",
            "product_id",
            "quantity",
            F.col("cost_price").isNull().alias("null_amount"),
            F.coalesce(~F.col("status").isin("Received", "Scheduled"), F.lit(True)).alias("odd_status"),
        )
    )
    flagged = rows.join(known, "product_id", "left").select(
        "table_name",
        "id",
        "product_id",
        _issues(
            (F.col("known").isNull(), "unknown_product"),
            (rules.bad_quantity(F.col("quantity")), "bad_quantity"),
            (F.col("null_amount"), "null_amount"),
            (F.col("odd_status"), "odd_status"),
        ).alias("issues"),
    )
    return flagged.where(F.size("issues") > 0)


def validate_requests(
    sale_requests: DataFrame,
    delivery_requests: DataFrame,
    confirmations: DataFrame,
    cart_lines: DataFrame,
    restock_requests: DataFrame,
) -> DataFrame:
    """First failing form rule per distinct request, NULL when valid.

    Each feed is narrowed to (request_id, source, reason) first; copies of a
    request narrow to equal rows, so one ``distinct`` over the union removes
    them all with a single shuffle of three small columns.
    """

    def tagged(feed: DataFrame, source: str, reason) -> DataFrame:
        return feed.select("request_id", F.lit(source).alias("source"), reason.alias("reason"))

    c = F.col
    every = (
        tagged(sale_requests, "sale_requests", rules.sale_reason(c("quantity")))
        .unionByName(
            tagged(delivery_requests, "delivery_requests", rules.delivery_reason(c("kind"), c("quantity"), c("cost_price")))
        )
        .unionByName(tagged(confirmations, "confirmations", rules.confirmation_reason(c("delivery_id"))))
        .unionByName(tagged(cart_lines, "cart_lines", rules.cart_line_reason(c("quantity"))))
        .unionByName(
            tagged(
                restock_requests,
                "restock_requests",
                rules.restock_reason(c("supplier_email"), c("product_name"), c("quantity"), c("target_price")),
            )
        )
    )
    return distinct_requests(every).select("request_id", "source", c("reason").isNull().alias("valid"), "reason")


VALIDATE_REQUESTS_SQL = """
SELECT DISTINCT request_id, source, reason IS NULL AS valid, reason FROM (
  SELECT request_id, 'sale_requests' AS source,
         CASE WHEN quantity IS NULL OR quantity < 1 THEN 'invalid_quantity' END AS reason
  FROM sale_requests
  UNION ALL
  SELECT request_id, 'delivery_requests',
         CASE WHEN kind IS NULL OR kind NOT IN ('receive', 'schedule') THEN 'invalid_kind'
              WHEN quantity IS NULL OR quantity < 1 THEN 'invalid_quantity'
              WHEN cost_price IS NULL OR cost_price < 0 THEN 'invalid_cost' END
  FROM delivery_requests
  UNION ALL
  SELECT request_id, 'confirmations', CASE WHEN delivery_id IS NULL THEN 'missing_field' END
  FROM confirmations
  UNION ALL
  SELECT request_id, 'cart_lines', CASE WHEN quantity IS NULL OR quantity < 1 THEN 'invalid_quantity' END
  FROM cart_lines
  UNION ALL
  SELECT request_id, 'restock_requests',
         CASE WHEN supplier_email IS NULL OR supplier_email = '' OR product_name IS NULL OR product_name = ''
                   THEN 'missing_field'
              WHEN quantity IS NULL OR quantity < 1 THEN 'invalid_quantity'
              WHEN target_price IS NULL OR target_price < 0 THEN 'invalid_cost' END
  FROM restock_requests
)
"""

VALIDATE_LEDGER_ROWS_SQL = """
WITH r AS (
  SELECT 'sales' AS table_name, id, product_id, quantity, total_price IS NULL AS null_amount,
         false AS odd_status
  FROM sale_records
  UNION ALL
  SELECT 'deliveries', id, product_id, quantity, cost_price IS NULL,
         COALESCE(status NOT IN ('Received', 'Scheduled'), true)
  FROM deliveries
), f AS (
  SELECT r.table_name, r.id, r.product_id, list_sort(list_filter([
           CASE WHEN p.id IS NULL THEN 'unknown_product' END,
           CASE WHEN r.quantity IS NULL OR r.quantity < 1 THEN 'bad_quantity' END,
           CASE WHEN r.null_amount THEN 'null_amount' END,
           CASE WHEN r.odd_status THEN 'odd_status' END], lambda x: x IS NOT NULL)) AS issues
  FROM r LEFT JOIN products p ON r.product_id = p.id
)
SELECT * FROM f WHERE len(issues) > 0
"""


# Unicode White_Space in RE2 terms: the ASCII controls \t-\r, NEL, and the separators (\p{Z}).
VALIDATE_CATALOGUE_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(name, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
  FROM products
), n AS (SELECT name, COUNT(*) AS k FROM products GROUP BY name),
f AS (
  SELECT id, name, list_sort(list_filter([
           CASE WHEN trimmed = '' THEN 'empty_name' END,
           CASE WHEN trimmed <> '' AND trimmed <> name THEN 'padded_name' END,
           CASE WHEN k > 1 THEN 'shared_name' END,
           CASE WHEN quantity IS NULL THEN 'null_stock' END,
           CASE WHEN price IS NULL THEN 'null_price' END,
           CASE WHEN min_stock_level IS NULL THEN 'null_min_stock' END], lambda x: x IS NOT NULL)) AS issues
  FROM t JOIN n USING (name)
)
SELECT id, name, issues FROM f WHERE len(issues) > 0
"""
