"""Choosing products by name, as the sale, delivery and cart forms do.

Names are compared exactly (case, spaces and Unicode form all count). When
several products share a name, a sale, receipt or restock by name uses the
largest id, while a cart shows the price of the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_amount, total


def resolve_product_names(products: DataFrame) -> DataFrame:
    """One row per distinct name: resolved_id, first_id, cart_price and n_ids."""
    first = F.min(F.struct(F.col("id"), F.col("price")))
    return products.groupBy("name").agg(
        F.max("id").alias("resolved_id"),
        first.getField("id").alias("first_id"),
        first.getField("price").alias("cart_price"),
        F.count("id").alias("n_ids"),
    )


RESOLVE_PRODUCT_NAMES_SQL = """
WITH g AS (SELECT name, MAX(id) AS resolved_id, MIN(id) AS first_id, COUNT(id) AS n_ids
           FROM products GROUP BY name)
SELECT g.name, g.resolved_id, g.first_id, f.price AS cart_price, g.n_ids
FROM g JOIN products f ON f.id = g.first_id
"""


def with_product(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with the ``product_id`` that their name sells and the ``price`` shown for it, null for unknown names."""
    names = resolve_product_names(products).select(
        F.col("name").alias("product_name"),
        F.col("resolved_id").alias("product_id"),
        F.col("cart_price").alias("price"),
    )
    return cart_lines.join(names, "product_name", "left")


def price_cart(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price each cart line chosen by name; stock is not checked here."""
    return with_product(cart_lines, products).select(
        "request_id",
        "cart_id",
        "product_name",
        "product_id",
        "price",
        "quantity",
        line_amount(F.col("price"), F.col("quantity")).alias("total"),
    )


PRICE_CART_SQL = """
WITH g AS (SELECT name, MAX(id) AS product_id, MIN(id) AS first_id FROM products GROUP BY name),
     n AS (SELECT g.name, g.product_id, f.price FROM g JOIN products f ON f.id = g.first_id)
SELECT c.request_id, c.cart_id, c.product_name, n.product_id, n.price, c.quantity,
       CAST(n.price * c.quantity AS DECIMAL(18,2)) AS total
FROM cart_lines c LEFT JOIN n ON c.product_name = n.name
"""


def cart_totals(priced: DataFrame) -> DataFrame:
    """Per cart: number of lines, value at the shown prices, and unpriced lines."""
    return priced.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("lines"),
        total(F.col("total")).alias("total_value"),
        F.count_if(F.col("total").isNull()).cast("bigint").alias("unpriced_lines"),
    )


CART_TOTALS_SQL = """
WITH g AS (SELECT name, MAX(id) AS product_id, MIN(id) AS first_id FROM products GROUP BY name),
     n AS (SELECT g.name, g.product_id, f.price FROM g JOIN products f ON f.id = g.first_id),
     c AS (SELECT c.cart_id, CAST(n.price * c.quantity AS DECIMAL(18,2)) AS total
           FROM cart_lines c LEFT JOIN n ON c.product_name = n.name)
SELECT cart_id, COUNT(*) AS lines, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS total_value,
       COUNT(*) FILTER (WHERE total IS NULL) AS unpriced_lines
FROM c GROUP BY cart_id
"""
