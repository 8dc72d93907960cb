"""Selling: look up products, admit or reject sale requests, price them, build
ledger rows and check out carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import messages, rules
from ..functions.money import line_amount, total
from ..sources.schemas import AMOUNT
from .feeds import distinct_requests
from .names import with_product
from .scan import INSUFFICIENT, SALE, SALE_REASONS, scan_stock
from .sequence import number_rows

REQUEST_ORDER = ["ts", "request_id"]
ARRIVAL_ORDER = ["ingested_at", "ts", "request_id"]


def lookup_products(sale_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct sale request with its product's stock and price, if the product exists."""
    catalogue = products.select(
        F.col("id").alias("product_id"), F.col("quantity").alias("stock"), "price", F.lit(True).alias("found")
    )
    return (
        distinct_requests(sale_requests)
        .select("request_id", "product_id")
        .join(catalogue, "product_id", "left")
        .select("request_id", "product_id", F.coalesce("found", F.lit(False)).alias("found"), "stock", "price")
    )


LOOKUP_PRODUCTS_SQL = """
SELECT DISTINCT r.request_id, r.product_id, p.id IS NOT NULL AS found, p.quantity AS stock, p.price
FROM sale_requests r LEFT JOIN products p ON r.product_id = p.id
"""


def sale_reason_of(code) -> F.Column:
    """The reason code for a sale outcome written by the scan."""
    expr = None
    for value, text in SALE_REASONS.items():
        expr = F.when(code == value, F.lit(text)) if expr is None else expr.when(code == value, F.lit(text))
    return expr


def cents_to_amount(cents, quantity) -> F.Column:
    return ((cents * quantity).cast("decimal(20,0)") / F.lit(100)).cast(AMOUNT)


def sale_outcomes(sale_requests: DataFrame, products: DataFrame, order: list[str] = REQUEST_ORDER) -> DataFrame:
    """Admit or reject every distinct sale request in ``order`` per product.

    Returns the request columns plus reason, accepted, stock_after, total_price
    and message. Invalid quantities and NULL products are settled without the
    scan (and de-duplicated on their own); the rest go through the scan, which
    applies copies of a request once.
    """
    requests = sale_requests.withColumn("reason", rules.sale_reason(F.col("quantity")))
    scannable = F.col("reason").isNull() & F.col("product_id").isNotNull()
    payload = [c for c in requests.columns if c not in ("product_id", "reason")]
    events = requests.where(scannable).select(
        "product_id", F.lit(SALE).alias("op"), F.col("quantity").alias("qty"), *payload
    )
    scanned = scan_stock(events, products, order)
    settled_by_scan = scanned.select(
        *[c for c in requests.columns if c != "reason"],
        sale_reason_of(F.col("scan_code")).alias("reason"),
        "stock_after",
        cents_to_amount(F.col("unit_cents"), F.col("quantity")).alias("total_price"),
    )
    settled_early = distinct_requests(requests.where(~scannable)).select(
        *[c for c in requests.columns if c != "reason"],
        F.coalesce(F.col("reason"), F.lit("not_found")).alias("reason"),
        F.lit(None).cast("bigint").alias("stock_after"),
        F.lit(None).cast(AMOUNT).alias("total_price"),
    )
    both = settled_by_scan.unionByName(settled_early)
    return both.withColumn("accepted", F.col("reason") == "sold").withColumn(
        "message", messages.sale_message(F.col("reason"), F.col("stock_after"))
    )


def record_sales(sale_outcome: DataFrame) -> DataFrame:
    return sale_outcome.select("request_id", "product_id", "accepted", "reason", "message", "stock_after", "total_price")


def closing_stock_after_sales(products: DataFrame, sale_outcome: DataFrame) -> DataFrame:
    """The products table with stock reduced by the admitted sales."""
    sold = sale_outcome.where(F.col("accepted")).groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    return (
        products.join(sold.withColumnRenamed("product_id", "id"), "id", "left")
        .withColumn("quantity", F.col("quantity") - F.coalesce(F.col("_sold"), F.lit(0)))
        .select(*products.columns)
    )


def append_sale_rows(sold: DataFrame, sale_records: DataFrame, order: list[str] = REQUEST_ORDER) -> DataFrame:
    """New sales-ledger rows for admitted sales, numbered after the stored ledger.

    ``sold`` holds the admitted requests (request_id, ts, actor, product_id,
    quantity, total_price). Ids continue from the largest stored id in
    ``order``.
    """
    start = F.coalesce(sale_records.select(F.max("id")).scalar(), F.lit(0))
    columns = ["request_id", "ts", "actor", "product_id", "quantity", "total_price"]
    numbered = number_rows(sold.select(*dict.fromkeys([*columns, *order])), order)
    return numbered.select(
        (start + F.col("rank")).cast("bigint").alias("id"),
        "request_id",
        "product_id",
        "quantity",
        "total_price",
        F.col("ts").alias("sale_date"),
        F.col("actor").alias("attendee_name"),
    )


def checkout_carts(sale_outcome: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart: lines, sold lines, amount, completed, and the failed lines' errors in order.

    One left join brings each line its product's name (the label of a failed
    line), then one grouping per cart; a cart's lines are few, so collecting
    its errors stays small.
    """
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("_name"))
    error = F.concat(
        F.coalesce(F.col("_name"), F.col("product_id").cast("string"), F.lit("null")),
        F.lit(": "),
        F.coalesce(F.col("message"), F.col("reason")),
    )
    lines = sale_outcome.join(names, "product_id", "left")
    error_item = F.when(~F.col("accepted"), F.struct("ts", "request_id", error.alias("_error")))
    return lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("accepted")).cast("bigint").alias("accepted_lines"),
        total(F.when(F.col("accepted"), F.col("total_price"))).alias("amount"),
        F.bool_and(F.col("accepted")).alias("completed"),
        F.transform(F.array_sort(F.collect_list(error_item)), lambda e: e.getField("_error")).alias("errors"),
    )


def sell_named_lines(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sell cart lines chosen by product name: outcomes as in ``sale_outcomes``, with the line's columns and its ``shown`` total."""
    named = with_product(cart_lines, products)
    shown = (line_amount(F.col("price"), F.col("quantity")) * 100).cast("bigint")
    outcome = sale_outcomes(named.withColumn("shown", shown).drop("price"), products)
    return outcome.withColumn("shown", cents_to_amount(F.col("shown"), F.lit(1)))


def named_carts(outcome: DataFrame) -> DataFrame:
    """Per cart: lines, sold lines, what they cost, by how much that exceeds the totals shown, and the failed lines' errors in order."""
    c = F.col
    error = F.struct("ts", "request_id", F.concat("product_name", F.lit(": "), F.coalesce("message", "reason")).alias("_error"))
    return outcome.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(c("accepted")).cast("bigint").alias("sold_lines"),
        total(F.when(c("accepted"), c("total_price"))).alias("charged"),
        total(F.when(c("accepted"), c("total_price") - c("shown"))).alias("overcharge"),
        F.transform(F.array_sort(F.collect_list(F.when(~c("accepted"), error))), lambda e: e.getField("_error")).alias("errors"),
    )


def unmet_demand_by_product(sale_outcome: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, requests turned away for lack of stock and the units they asked for."""
    short = (
        sale_outcome.where(F.col("reason") == SALE_REASONS[INSUFFICIENT])
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("rejected"), F.sum("quantity").alias("rejected_units"))
    )
    names = products.select(F.col("id").alias("product_id"), "name")
    return short.join(names, "product_id", "left").select("product_id", "name", "rejected", "rejected_units")


# Every distinct sale request with its outcome: a recursive walk over each
# product's valid requests in (ts, request_id) order, one step per request.
def _sale_walk(order: str) -> str:
    """The outcome CTE of sale admission with requests applied in ``order``."""
    return """
WITH RECURSIVE r AS (
  SELECT DISTINCT request_id, ts, ingested_at, product_id, quantity FROM sale_requests
), v AS (
  SELECT r.*, p.price,
         CASE WHEN r.quantity IS NULL OR r.quantity < 1 THEN 'invalid_quantity'
              WHEN p.id IS NULL THEN 'not_found'
              WHEN p.quantity IS NULL OR p.price IS NULL THEN 'invalid_product' END AS pre
  FROM r LEFT JOIN products p ON r.product_id = p.id
), m AS MATERIALIZED (
  SELECT request_id, product_id, quantity,
         row_number() OVER (PARTITION BY product_id ORDER BY {order}) AS rn
  FROM v WHERE pre IS NULL
), w(product_id, rn, request_id, stock, ok) AS (
  SELECT id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), quantity, false
  FROM products WHERE quantity IS NOT NULL AND price IS NOT NULL
  UNION ALL
  SELECT w.product_id, m.rn, m.request_id,
         CASE WHEN w.stock >= m.quantity THEN w.stock - m.quantity ELSE w.stock END,
         w.stock >= m.quantity
  FROM w JOIN m ON m.product_id = w.product_id AND m.rn = w.rn + 1
),
outcome AS (
  SELECT v.request_id, v.ts, v.product_id, v.quantity,
         COALESCE(w.ok, false) AS accepted,
         COALESCE(v.pre, CASE WHEN w.ok THEN 'sold' ELSE 'insufficient_stock' END) AS reason,
         CASE WHEN v.pre = 'not_found' THEN 'Product not found'
              WHEN v.pre IS NOT NULL THEN NULL
              WHEN w.ok THEN 'Sale recorded successfully'
              ELSE 'Insufficient stock. Only ' || CAST(w.stock AS VARCHAR) || ' available.' END AS message,
         CASE WHEN v.pre IS NULL THEN w.stock END AS stock_after,
         CASE WHEN w.ok THEN CAST(v.price * v.quantity AS DECIMAL(18,2)) END AS total_price
  FROM v LEFT JOIN w ON w.request_id = v.request_id AND w.rn > 0
)
""".replace("{order}", order)


_SALE_WALK = _sale_walk("ts, request_id")

RECORD_SALES_SQL = _SALE_WALK + """
SELECT request_id, product_id, accepted, reason, message, stock_after, total_price FROM outcome
"""

UNMET_DEMAND_BY_PRODUCT_SQL = _SALE_WALK + """
SELECT o.product_id, p.name, COUNT(*) AS rejected, CAST(SUM(o.quantity) AS BIGINT) AS rejected_units
FROM outcome o LEFT JOIN products p ON o.product_id = p.id
WHERE o.reason = 'insufficient_stock'
GROUP BY o.product_id, p.name
"""

APPEND_SALE_ROWS_SQL = _SALE_WALK + """,
sold AS (
  SELECT o.*, a.actor FROM outcome o
  JOIN (SELECT DISTINCT request_id, actor FROM sale_requests) a USING (request_id)
  WHERE o.accepted
)
SELECT (SELECT COALESCE(MAX(id), 0) FROM sale_records) + row_number() OVER (ORDER BY ts, request_id) AS id,
       request_id, product_id, quantity, total_price, ts AS sale_date, actor AS attendee_name
FROM sold
"""

CHECKOUT_CARTS_SQL = _SALE_WALK + """,
lines AS (
  SELECT o.*, c.cart_id,
         COALESCE(p.name, CAST(o.product_id AS VARCHAR), 'null') || ': ' || COALESCE(o.message, o.reason) AS error
  FROM outcome o
  JOIN (SELECT DISTINCT request_id, cart_id FROM sale_requests) c USING (request_id)
  LEFT JOIN products p ON o.product_id = p.id
)
SELECT cart_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE accepted) AS accepted_lines,
       CAST(COALESCE(SUM(total_price) FILTER (WHERE accepted), 0) AS DECIMAL(38,2)) AS amount,
       bool_and(accepted) AS completed,
       COALESCE(list(error ORDER BY ts, request_id) FILTER (WHERE NOT accepted), []) AS errors
FROM lines GROUP BY cart_id
"""

STREAM_CHECKOUT_CARTS_SQL = _sale_walk("ingested_at, ts, request_id") + """,
lines AS (
  SELECT o.*, c.cart_id,
         COALESCE(p.name, CAST(o.product_id AS VARCHAR), 'null') || ': ' || COALESCE(o.message, o.reason) AS error
  FROM outcome o
  JOIN (SELECT DISTINCT request_id, cart_id FROM sale_requests) c USING (request_id)
  LEFT JOIN products p ON o.product_id = p.id
)
SELECT cart_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE accepted) AS accepted_lines,
       CAST(COALESCE(SUM(total_price) FILTER (WHERE accepted), 0) AS DECIMAL(38,2)) AS amount,
       bool_and(accepted) AS completed,
       COALESCE(list(error ORDER BY ts, request_id) FILTER (WHERE NOT accepted), []) AS errors
FROM lines GROUP BY cart_id
"""
