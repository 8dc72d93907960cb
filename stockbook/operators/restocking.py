"""Whether low stock is answered in time, and what would follow if it always were."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_product, total
from ..functions.rules import bad_quantity
from ..functions.times import micros
from .replay import acted
from .reports import is_low
from .sales import REQUEST_ORDER

#: Units in a lot, the order form's default, and days until an order arrives.
LOT, LEAD_DAYS = 50, 7
DAY = 86_400_000_000


def low_stock_periods(details: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product and unbroken period at or under its minimum, with the sales refused meanwhile.

    ``details`` are those of ``replay.replay_details``. Each product's states, its
    opening stock first, are read once in order.
    """
    c = F.col
    catalogue = products.select(c("id").alias("product_id"), "quantity", "min_stock_level", "price")
    states = acted(details).select("product_id", *REQUEST_ORDER, "stock_seen", F.when(c("reason") == "insufficient_stock", c("quantity")).alias("refused"))
    none = {name: F.lit(None).cast(states.schema[name].dataType).alias(name) for name in (*REQUEST_ORDER, "refused")}
    opening = catalogue.select("product_id", *(none[o] for o in REQUEST_ORDER), c("quantity").alias("stock_seen"), none["refused"])
    in_order = Window.partitionBy("product_id").orderBy(*(c(o).asc_nulls_first() for o in REQUEST_ORDER))
    low = is_low(c("stock_seen"), c("min_stock_level"))
    steps = (
        states.unionByName(opening)
        .join(catalogue.drop("quantity"), "product_id")
        .withColumn("low", low)
        .withColumn("begins", c("low") & ~F.coalesce(F.lag("low").over(in_order), F.lit(False)))
        .withColumn("period", F.count_if(c("begins")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(c("period") > 0)
    )
    refused = F.when(c("low"), c("refused"))
    begin = F.max_by(F.struct("request_id", "ts"), F.when(c("begins"), F.lit(1)))
    return steps.groupBy("product_id", "period").agg(
        begin.alias("_from"),
        F.min(F.when(~c("low"), c("ts"))).alias("low_until"),
        F.count(refused).alias("refused"),
        F.coalesce(F.sum(refused), F.lit(0)).alias("refused_units"),
        total(line_product(c("price"), refused)).alias("lost_revenue"),
    ).select("product_id", c("_from.request_id").alias("from_request_id"), c("_from.ts").alias("low_from"), "low_until", "refused", "refused_units", "lost_revenue")


class _Shelf:
    """One product while its requests pass by: with orders, and as it is sold without them."""

    def __init__(self, product: int, stock: int, minimum: int | None):
        self.product, self.stock, self.plain, self.minimum = product, stock, stock, minimum
        self.due, self.coming, self.last = None, 0, None
        self.orders = self.ordered = self.sold = self.refused = self.plain_sold = self.requests = 0

    def sell(self, request: int, at: int, quantity: int, lot: int, lead: int) -> None:
        if request == self.last:
            return
        self.last = request
        self.requests += 1
        if self.due is not None and self.due <= at:
            self.stock, self.due = self.stock + self.coming, None
        if self.plain >= quantity:
            self.plain, self.plain_sold = self.plain - quantity, self.plain_sold + quantity
        if self.stock >= quantity:
            self.stock, self.sold = self.stock - quantity, self.sold + quantity
        else:
            self.refused += quantity
        if self.minimum is not None and self.stock <= self.minimum and self.due is None:
            self.coming = ((self.minimum - self.stock) // lot + 1) * lot
            self.due, self.orders, self.ordered = at + lead, self.orders + 1, self.ordered + self.coming

    def row(self) -> tuple:
        return self.product, self.orders, self.ordered, self.sold, self.refused, self.sold - self.plain_sold


def simulate_restocking(sale_requests: DataFrame, products: DataFrame, lot: int = LOT, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Sales and orders per product if every low stock had led to an order at once.

    After a request that leaves the stock at or under the minimum, the fewest lots
    that lift it above are ordered, unless an order is open; they arrive ``lead_days``
    later. Requests stream through in order, one product at a time; copies of one count once.
    """
    c = F.col
    names = ("product_id", "orders", "ordered_units", "sold_units", "refused_units", "extra_units")

    def run(batches):
        shelf = None
        for batch in batches:
            done = []
            columns = (batch.column(name).to_pylist() for name in ("product_id", "request_id", "at", "quantity", "minimum"))
            for product, request, at, quantity, minimum in zip(*columns):
                if request is None:
                    if shelf and shelf.requests:
                        done.append(shelf.row())
                    shelf = _Shelf(product, quantity, minimum)
                elif shelf and shelf.product == product:
                    shelf.sell(request, at, quantity, lot, lead_days * DAY)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in np.array(done, np.int64).reshape(-1, len(names)).T], names)
        if shelf and shelf.requests:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in shelf.row()], names)

    none = F.lit(None).cast("bigint")
    sellable = products.where(c("quantity").isNotNull() & c("price").isNotNull())
    opening = sellable.select(c("id").alias("product_id"), none.alias("request_id"), none.alias("at"), "quantity", c("min_stock_level").alias("minimum"))
    asked = sale_requests.where(~bad_quantity(c("quantity")) & c("product_id").isNotNull()).select("product_id", "request_id", micros(c("ts")).alias("at"), "quantity", none.alias("minimum"))
    rows = opening.unionByName(asked).repartition("product_id").sortWithinPartitions("product_id", c("at").asc_nulls_first(), c("request_id").asc_nulls_first())
    return rows.mapInArrow(run, ", ".join(f"{name} bigint" for name in names))
