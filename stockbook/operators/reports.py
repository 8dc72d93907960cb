"""Owner and staff reports over one snapshot of products, sales and deliveries.

Every report is a declarative plan: filters and projections reach the Parquet
scan, grouped sums aggregate partially on the map side, and totals that feed a
ratio are scalar subqueries (one row), never a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_amount, line_product, money_text, sum_or_null, total
from ..sources.schemas import TOTAL

PRODUCT_COLUMNS = ["id", "name", "brand", "quantity", "price", "min_stock_level"]


def is_low(quantity, minimum):
    """At or under the minimum; NULL on either side is not low."""
    return F.coalesce(quantity <= minimum, F.lit(False))


def low_stock(products: DataFrame) -> DataFrame:
    """Products at or under their minimum stock level, all six columns."""
    return products.where(F.col("quantity") <= F.col("min_stock_level")).select(*PRODUCT_COLUMNS)


LOW_STOCK_SQL = """
SELECT id, name, brand, quantity, price, min_stock_level
FROM products WHERE quantity <= min_stock_level
"""


def low_stock_alert(products: DataFrame) -> DataFrame:
    """The low-stock list narrowed to what the alert shows."""
    return low_stock(products).select("name", "brand", "quantity", "min_stock_level")


LOW_STOCK_ALERT_SQL = """
SELECT name, brand, quantity, min_stock_level
FROM products WHERE quantity <= min_stock_level
"""


def sales_log(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Stored sales with their product's name and brand; unknown products drop out."""
    catalogue = products.select(F.col("id").alias("product_id"), "name", "brand")
    return sales.join(catalogue, "product_id", "inner").select(
        "sale_date", "name", "brand", "quantity", "total_price"
    )


SALES_LOG_SQL = """
SELECT s.sale_date, p.name, p.brand, s.quantity, s.total_price
FROM sale_records s JOIN products p ON s.product_id = p.id
"""


def scheduled_deliveries(deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Deliveries whose status is exactly 'Scheduled', for a known product."""
    catalogue = products.select(F.col("id").alias("product_id"), "name")
    return (
        deliveries.where(F.col("status") == "Scheduled")
        .join(catalogue, "product_id", "inner")
        .select(
            "id",
            "name",
            "quantity",
            "delivery_date",
            F.col("attendee_name").alias("scheduler"),
            "cost_price",
        )
    )


SCHEDULED_DELIVERIES_SQL = """
SELECT d.id, p.name, d.quantity, d.delivery_date, d.attendee_name AS scheduler, d.cost_price
FROM deliveries d JOIN products p ON d.product_id = p.id
WHERE d.status = 'Scheduled'
"""


def delivery_history(deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Every delivery of a known product, newest first (ties: higher id first)."""
    catalogue = products.select(F.col("id").alias("product_id"), "name", "brand")
    return (
        deliveries.join(catalogue, "product_id", "inner")
        .select(
            "id",
            F.col("delivery_date").alias("Date"),
            F.col("name").alias("Product"),
            F.col("brand").alias("Brand"),
            F.col("quantity").alias("Qty"),
            F.col("cost_price").alias("Unit Cost"),
            line_amount(F.col("cost_price"), F.col("quantity")).alias("Total Cost"),
            F.col("status").alias("Status"),
            F.col("attendee_name").alias("Handler"),
        )
        .orderBy(F.desc_nulls_last("Date"), F.desc("id"))
    )


def _revenue_rows(sales: DataFrame) -> DataFrame:
    return sales.select(F.col("total_price").alias("revenue_part"), F.lit(None).cast(TOTAL).alias("expense_part"))


def _expense_rows(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        F.lit(None).cast(TOTAL).alias("revenue_part"),
        line_product(F.col("cost_price"), F.col("quantity")).alias("expense_part"),
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    """Sum of stored sale amounts, unknown products included; 0.00 when empty."""
    return sales.agg(total(F.col("total_price")).alias("revenue"))


TOTAL_REVENUE_SQL = """
SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(38,2)) AS revenue FROM sale_records
"""


def total_expenses(deliveries: DataFrame) -> DataFrame:
    """Cost times quantity over every delivery, any status, any product; 0.00 when empty."""
    return deliveries.agg(total(line_product(F.col("cost_price"), F.col("quantity"))).alias("expenses"))


TOTAL_EXPENSES_SQL = """
SELECT CAST(COALESCE(SUM(cost_price * quantity), 0) AS DECIMAL(38,2)) AS expenses FROM deliveries
"""


def profit_and_loss(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Revenue, expenses and profit in one row.

    The two ledgers are stacked and summed in one aggregation, so the plan is two
    pruned scans feeding one partial/final aggregate with no join.
    """
    both = _revenue_rows(sales).unionByName(_expense_rows(deliveries))
    sums = both.agg(total(F.col("revenue_part")).alias("revenue"), total(F.col("expense_part")).alias("expenses"))
    return sums.select("revenue", "expenses", (F.col("revenue") - F.col("expenses")).cast(TOTAL).alias("profit"))


PROFIT_AND_LOSS_SQL = """
WITH r AS (SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(38,2)) AS revenue FROM sale_records),
     e AS (SELECT CAST(COALESCE(SUM(cost_price * quantity), 0) AS DECIMAL(38,2)) AS expenses FROM deliveries)
SELECT revenue, expenses, CAST(revenue - expenses AS DECIMAL(38,2)) AS profit FROM r, e
"""


def overview_kpis(sales: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, expenses, profit and the number of low-stock products, in one pass."""
    low = products.select(
        F.lit(None).cast(TOTAL).alias("revenue_part"),
        F.lit(None).cast(TOTAL).alias("expense_part"),
        (F.col("quantity") <= F.col("min_stock_level")).alias("low"),
    )
    both = (
        _revenue_rows(sales)
        .withColumn("low", F.lit(None).cast("boolean"))
        .unionByName(_expense_rows(deliveries).withColumn("low", F.lit(None).cast("boolean")))
        .unionByName(low)
    )
    sums = both.agg(
        total(F.col("revenue_part")).alias("revenue"),
        total(F.col("expense_part")).alias("expenses"),
        F.count_if(F.col("low")).alias("low_stock_count"),
    )
    return sums.select(
        "revenue",
        "expenses",
        (F.col("revenue") - F.col("expenses")).cast(TOTAL).alias("profit"),
        F.col("low_stock_count").cast("bigint"),
    )


OVERVIEW_KPIS_SQL = """
WITH r AS (SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(38,2)) AS revenue FROM sale_records),
     e AS (SELECT CAST(COALESCE(SUM(cost_price * quantity), 0) AS DECIMAL(38,2)) AS expenses FROM deliveries),
     l AS (SELECT COUNT(*) AS low_stock_count FROM products WHERE quantity <= min_stock_level)
SELECT revenue, expenses, CAST(revenue - expenses AS DECIMAL(38,2)) AS profit, low_stock_count FROM r, e, l
"""


def profit_statement(pnl: DataFrame) -> DataFrame:
    """The profit-and-loss row as money text, with a flag for profit >= 0."""
    return pnl.select(
        money_text(F.col("revenue")).alias("revenue_text"),
        money_text(F.col("expenses")).alias("expenses_text"),
        money_text(F.col("profit")).alias("profit_text"),
        (F.col("profit") >= 0).alias("profitable"),
    )


def revenue_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name over the sales log.

    Sales are summed per product id before the join (partial aggregation shrinks
    the data to one row per sold id), then merged by name.
    """
    per_id = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("total_price").alias("revenue"))
    )
    catalogue = products.select(F.col("id").alias("product_id"), "name")
    return (
        per_id.join(catalogue, "product_id", "inner")
        .groupBy("name")
        .agg(sum_or_null(F.col("revenue")).alias("revenue"))
    )


REVENUE_BY_PRODUCT_SQL = """
SELECT p.name, CAST(SUM(s.total_price) AS DECIMAL(38,2)) AS revenue
FROM sale_records s JOIN products p ON s.product_id = p.id
GROUP BY p.name
"""


def stock_distribution(products: DataFrame) -> DataFrame:
    """Units per product name and the name's share of all units (NULL when total is 0)."""
    all_units = products.select(F.sum("quantity")).scalar()
    return (
        products.groupBy("name")
        .agg(F.sum("quantity").alias("units"))
        .select("name", "units", F.try_divide(F.col("units").cast("double"), all_units.cast("double")).alias("share"))
    )


STOCK_DISTRIBUTION_SQL = """
SELECT name, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity) AS DOUBLE) / NULLIF(CAST((SELECT SUM(quantity) FROM products) AS DOUBLE), 0) AS share
FROM products GROUP BY name
"""


def product_names(products: DataFrame) -> DataFrame:
    """Distinct names in first-seen order (ascending smallest id)."""
    return products.groupBy("name").agg(F.min("id").alias("first_id")).orderBy("first_id")


PRODUCT_NAMES_SQL = """
SELECT name, MIN(id) AS first_id FROM products GROUP BY name ORDER BY first_id
"""


def daily_sales_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and revenue per calendar day and product name (known products only)."""
    per_day_id = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy(F.to_date("sale_date").alias("day"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )
    catalogue = products.select(F.col("id").alias("product_id"), "name")
    return (
        per_day_id.join(catalogue, "product_id", "inner")
        .groupBy("day", "name")
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            F.sum("units").cast("bigint").alias("units"),
            sum_or_null(F.col("revenue")).alias("revenue"),
        )
    )


DAILY_SALES_TREND_SQL = """
SELECT CAST(s.sale_date AS DATE) AS day, p.name, COUNT(*) AS sales,
       CAST(SUM(s.quantity) AS BIGINT) AS units, CAST(SUM(s.total_price) AS DECIMAL(38,2)) AS revenue
FROM sale_records s JOIN products p ON s.product_id = p.id
GROUP BY 1, 2
"""


def expenses_by_status(deliveries: DataFrame) -> DataFrame:
    """Deliveries, units and spend per stored status text (NULL is its own group)."""
    return deliveries.groupBy("status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("quantity").alias("units"),
        total(line_product(F.col("cost_price"), F.col("quantity"))).alias("expenses"),
    )


EXPENSES_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS deliveries, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(cost_price * quantity), 0) AS DECIMAL(38,2)) AS expenses
FROM deliveries GROUP BY status
"""


def pending_deliveries_by_product(deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, scheduled deliveries awaiting confirmation, their units and cost."""
    per_id = (
        deliveries.where(F.col("status") == "Scheduled")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("pending"),
            F.sum("quantity").alias("pending_units"),
            total(line_product(F.col("cost_price"), F.col("quantity"))).alias("committed_cost"),
        )
    )
    catalogue = products.select(F.col("id").alias("product_id"), "name")
    return per_id.join(catalogue, "product_id", "inner").select(
        "product_id", "name", "pending", "pending_units", "committed_cost"
    )


PENDING_DELIVERIES_BY_PRODUCT_SQL = """
SELECT d.product_id, p.name, COUNT(*) AS pending, CAST(SUM(d.quantity) AS BIGINT) AS pending_units,
       CAST(COALESCE(SUM(d.cost_price * d.quantity), 0) AS DECIMAL(38,2)) AS committed_cost
FROM deliveries d JOIN products p ON d.product_id = p.id
WHERE d.status = 'Scheduled'
GROUP BY d.product_id, p.name
"""


def repriced_sales_audit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose frozen amount differs from today's price times quantity."""
    catalogue = products.select(F.col("id").alias("product_id"), "price").where(F.col("price").isNotNull())
    current = line_amount(F.col("price"), F.col("quantity"))
    return (
        sales.where(F.col("total_price").isNotNull() & F.col("quantity").isNotNull())
        .join(catalogue, "product_id", "inner")
        .withColumn("current_amount", current)
        .where(F.col("total_price") != F.col("current_amount"))
        .select(
            "id",
            "product_id",
            "quantity",
            "total_price",
            "current_amount",
            (F.col("total_price") - F.col("current_amount")).cast("decimal(18,2)").alias("difference"),
        )
    )


REPRICED_SALES_AUDIT_SQL = """
SELECT s.id, s.product_id, s.quantity, s.total_price,
       CAST(p.price * s.quantity AS DECIMAL(18,2)) AS current_amount,
       CAST(s.total_price - CAST(p.price * s.quantity AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS difference
FROM sale_records s JOIN products p ON s.product_id = p.id
WHERE s.total_price IS NOT NULL AND s.quantity IS NOT NULL AND p.price IS NOT NULL
  AND s.total_price <> CAST(p.price * s.quantity AS DECIMAL(18,2))
"""


LOAD_INVENTORY_SQL = """
SELECT id, name, brand, quantity, price, min_stock_level FROM products
"""

DELIVERY_HISTORY_SQL = """
SELECT d.id, d.delivery_date AS "Date", p.name AS "Product", p.brand AS "Brand", d.quantity AS "Qty",
       d.cost_price AS "Unit Cost", CAST(d.cost_price * d.quantity AS DECIMAL(18,2)) AS "Total Cost",
       d.status AS "Status", d.attendee_name AS "Handler"
FROM deliveries d JOIN products p ON d.product_id = p.id
"""

STREAM_SALES_LOG_SQL = """
SELECT s.id, s.sale_date, p.name, p.brand, s.quantity, s.total_price
FROM sale_records s JOIN products p ON s.product_id = p.id
"""

PROFIT_STATEMENT_SQL = """
WITH r AS (SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(38,2)) AS revenue FROM sale_records),
     e AS (SELECT CAST(COALESCE(SUM(cost_price * quantity), 0) AS DECIMAL(38,2)) AS expenses FROM deliveries),
     t AS (SELECT revenue, expenses, revenue - expenses AS profit FROM r, e)
SELECT '$' || format('{:,.2f}', CAST(revenue AS DOUBLE)) AS revenue_text,
       '$' || format('{:,.2f}', CAST(expenses AS DOUBLE)) AS expenses_text,
       '$' || format('{:,.2f}', CAST(profit AS DOUBLE)) AS profit_text,
       profit >= 0 AS profitable
FROM t
"""
