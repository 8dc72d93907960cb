"""Form rules every request must pass before it may touch a ledger.

Each function returns a nullable reason code: NULL when the request is valid,
else the first failing check. The order of checks is part of the agreement with
the shop's forms, so it is spelled out here once and reused by every job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERY_KINDS = ("receive", "schedule")


def _first(*checks) -> Column:
    expr = None
    for condition, reason in checks:
        expr = F.when(condition, F.lit(reason)) if expr is None else expr.when(condition, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def bad_quantity(quantity: Column) -> Column:
    return quantity.isNull() | (quantity < 1)


def bad_cost(cost: Column) -> Column:
    return cost.isNull() | (cost < 0)


def missing_text(value: Column) -> Column:
    """NULL or the empty string; a string of spaces counts as filled in."""
    return value.isNull() | (value == "")


def sale_reason(quantity: Column) -> Column:
    return _first((bad_quantity(quantity), "invalid_quantity"))


def delivery_reason(kind: Column, quantity: Column, cost: Column) -> Column:
    return _first(
        (kind.isNull() | ~kind.isin(*DELIVERY_KINDS), "invalid_kind"),
        (bad_quantity(quantity), "invalid_quantity"),
        (bad_cost(cost), "invalid_cost"),
    )


def confirmation_reason(delivery_id: Column) -> Column:
    return _first((delivery_id.isNull(), "missing_field"))


def cart_line_reason(quantity: Column) -> Column:
    return _first((bad_quantity(quantity), "invalid_quantity"))


def restock_reason(email: Column, product_name: Column, quantity: Column, price: Column) -> Column:
    return _first(
        (missing_text(email) | missing_text(product_name), "missing_field"),
        (bad_quantity(quantity), "invalid_quantity"),
        (bad_cost(price), "invalid_cost"),
    )


def command_reason(kind: Column, delivery_id: Column, quantity: Column, cost: Column) -> Column:
    """Reason for a row of the merged command table, by the feed it came from."""
    return (
        F.when(kind == "sale", sale_reason(quantity))
        .when(kind == "confirm", confirmation_reason(delivery_id))
        .otherwise(delivery_reason(kind, quantity, cost))
    )
