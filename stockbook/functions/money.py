"""Money arithmetic on decimals: line amounts, null-safe totals and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import AMOUNT, TOTAL


def line_product(price: Column, quantity: Column) -> Column:
    """Unit price times quantity at full width, for sums; NULL if either side is NULL."""
    return price * quantity.cast("decimal(20,0)")


def line_amount(price: Column, quantity: Column) -> Column:
    """Unit price times quantity as DECIMAL(18,2); NULL if either side is NULL."""
    return line_product(price, quantity).cast(AMOUNT)


def total(expr: Column) -> Column:
    """Sum as DECIMAL(38,2), 0.00 when there is nothing to sum."""
    return F.coalesce(F.sum(expr), F.lit(0)).cast(TOTAL)


def sum_or_null(expr: Column) -> Column:
    """Sum as DECIMAL(38,2) that stays NULL when every input is NULL."""
    return F.sum(expr).cast(TOTAL)


def money_text(amount: Column) -> Column:
    """'$' then the amount with thousands commas and two decimals: '$1,234.50', '$-250.00'.

    Amounts are already exact to the cent, so rounding half-up to two places
    is applied once, explicitly, before formatting.
    """
    return F.concat(F.lit("$"), F.format_number(F.round(amount.cast(TOTAL), 2), 2))
