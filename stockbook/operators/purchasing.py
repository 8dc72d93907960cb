"""What stock cost and earned, how long deliveries take, and what to order next."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_product, total
from ..functions.rules import missing_text
from ..functions.times import micros
from ..sources.schemas import MONEY, TOTAL
from .reports import low_stock

#: Price on an order form for a product that was never bought at a price.
DEFAULT_PRICE = Decimal("5.00")
#: Days of sales that show the demand, and the share of them that an order covers.
DEMAND_DAYS, COVER = 90, 3


def stock_value_and_margin(products: DataFrame, sale_records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per product, purchases, the cost of the stock on hand (first in, first out) and what sales earned beyond their cost.

    Units on hand are those received last. They are covered day by day from the
    newest receipts back; only the receipts of the day within which the stock is
    used up are taken one by one, so no product's whole history is sorted.
    """
    c = F.col
    receipts = deliveries.where((c("status") == "Received") & (c("quantity") >= 1) & c("cost_price").isNotNull()).select(
        "product_id", F.to_date("delivery_date").alias("day"), "delivery_date", "id", "quantity", "cost_price"
    )
    cost = line_product(c("cost_price"), c("quantity"))
    days = receipts.groupBy("product_id", "day").agg(F.sum("quantity").alias("units"), total(cost).alias("cost"))
    stock = products.select(c("id").alias("product_id"), F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).alias("stock"))
    later = F.coalesce(F.sum("units").over(Window.partitionBy("product_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.join(stock, "product_id").withColumn("left", c("stock") - later)
    whole = c("units") <= c("left")
    per_product = days.groupBy("product_id").agg(
        total(c("cost")).alias("purchases"), F.sum(F.when(whole, c("units"))).alias("_units"), total(F.when(whole, c("cost"))).alias("_value")
    )
    edge = days.where(~whole & (c("left") > 0)).select("product_id", "day", "left")
    newer = F.coalesce(
        F.sum("quantity").over(Window.partitionBy("product_id").orderBy(F.desc("delivery_date"), F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    taken = F.greatest(F.least(c("quantity"), c("left") - newer), F.lit(0))
    partly = receipts.join(edge, ["product_id", "day"]).withColumn("taken", taken).groupBy("product_id").agg(
        F.sum("taken").alias("_more"), total(line_product(c("cost_price"), c("taken"))).alias("_more_value")
    )
    revenue = sale_records.groupBy("product_id").agg(total(c("total_price")).alias("revenue"))
    money = lambda *names: sum((F.coalesce(name, F.lit(0)) for name in names), F.lit(0)).cast(TOTAL)
    rows = stock.join(revenue, "product_id", "left").join(per_product, "product_id", "left").join(partly, "product_id", "left").select(
        "product_id",
        money("revenue").alias("revenue"),
        money("purchases").alias("purchases"),
        (F.coalesce("_units", F.lit(0)) + F.coalesce("_more", F.lit(0))).cast("bigint").alias("valued_units"),
        money("_value", "_more_value").alias("stock_value"),
    )
    sold_cost = (c("purchases") - c("stock_value")).cast(TOTAL)
    return rows.withColumn("cost_of_sales", sold_cost).withColumn("margin", (c("revenue") - c("cost_of_sales")).cast(TOTAL))


def delivery_lead_times(outcomes: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product, the median and longest hours from creating a delivery to confirming it.

    ``outcomes`` are those of ``replay.delivery_outcomes``. A delivery dated after its confirmation counts with negative hours.
    """
    c = F.col
    created = deliveries.select(c("id").alias("delivery_id"), c("delivery_date").alias("created")).unionByName(
        outcomes.where(c("reason") == "scheduled").select("delivery_id", c("ts").alias("created"))
    )
    confirmed = outcomes.where(c("reason") == "confirmed").select("delivery_id", "product_id", "ts")
    hours = (micros(c("ts")) - micros(c("created"))) / 3.6e9
    known = products.select(c("id").alias("product_id"))
    return (
        confirmed.join(known, "product_id", "left_semi")
        .join(created, "delivery_id")
        .withColumn("hours", hours)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.median("hours").alias("median_hours"), F.max("hours").alias("longest_hours"))
    )


def draft_restock_requests(products: DataFrame, sale_records: DataFrame, deliveries: DataFrame, restock_requests: DataFrame) -> DataFrame:
    """Orders that bring low products back over their minimum with 30 days of demand to spare.

    Demand is a third of the last 90 days' sales, rounded up; units already on order
    count as there. The price is that of the latest delivery with one, the supplier
    the one last asked for a product of exactly this name.
    """
    c = F.col
    last_day = F.to_date(sale_records.select(F.max("sale_date")).scalar())
    recent = sale_records.where(F.to_date("sale_date") > F.date_sub(last_day, DEMAND_DAYS))
    demand = recent.groupBy(c("product_id").alias("id")).agg(F.ceil(F.sum("quantity") / COVER).alias("demand"))
    of_product = deliveries.groupBy(c("product_id").alias("id")).agg(
        F.sum(F.when(c("status") == "Scheduled", c("quantity"))).alias("pending"),
        F.max_by(F.when(c("cost_price") > 0, c("cost_price")), F.when(c("cost_price") > 0, F.struct("delivery_date", c("id")))).alias("last_price"),
    )
    suppliers = restock_requests.where(~missing_text(c("supplier_email"))).groupBy(c("product_name").alias("name")).agg(
        F.max_by("supplier_email", F.struct("ts", "request_id")).alias("supplier_email")
    )
    zero = lambda name: F.coalesce(c(name), F.lit(0))
    quantity = (c("min_stock_level") + zero("demand") - zero("pending") - c("quantity")).cast("bigint")
    price = F.coalesce("last_price", F.lit(DEFAULT_PRICE)).cast(MONEY)
    return (
        low_stock(products).join(demand, "id", "left").join(of_product, "id", "left").join(suppliers, "name", "left")
        .select(c("id").alias("product_id"), c("name").alias("product_name"), "supplier_email", quantity.alias("quantity"), price.alias("target_price"))
        .where(c("quantity") >= 1)
        .withColumn("estimated_cost", line_product(c("target_price"), c("quantity")).cast(TOTAL))
    )
