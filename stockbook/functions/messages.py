"""Outcome messages shown to staff, keyed by our reason codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason code -> message text the shop shows; '{n}' is the stock at that moment.
SALE_RECORDED = "Sale recorded successfully"
PRODUCT_NOT_FOUND = "Product not found"
INSUFFICIENT_STOCK = "Insufficient stock. Only {n} available."
DELIVERY_CONFIRMED = "Delivery confirmed and stock updated."
DELIVERY_NOT_SCHEDULED = "Delivery not found or already confirmed."
MISSING_FIELD = "Please fill in all fields."

ACCEPTED_REASONS = ("sold", "received", "scheduled", "confirmed")


def sale_message(reason: Column, stock: Column) -> Column:
    return (
        F.when(reason == "sold", F.lit(SALE_RECORDED))
        .when(reason == "not_found", F.lit(PRODUCT_NOT_FOUND))
        .when(
            reason == "insufficient_stock",
            F.format_string(INSUFFICIENT_STOCK.replace("{n}", "%d"), stock),
        )
        .otherwise(F.lit(None).cast("string"))
    )


def confirmation_message(reason: Column) -> Column:
    return F.when(reason == "confirmed", F.lit(DELIVERY_CONFIRMED)).otherwise(F.lit(DELIVERY_NOT_SCHEDULED))
