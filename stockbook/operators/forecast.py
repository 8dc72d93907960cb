"""Expected demand per product for the next four weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 28
#: Four-week periods that a forecast looks back on, and how much less each one weighs than the next.
PERIODS, FADE = 13, 0.85


def forecast_demand(sale_records: DataFrame, products: DataFrame) -> DataFrame:
    """Units that each product will sell in the four weeks after the last sale of all, and the same forecast made four weeks earlier.

    A forecast is the mean of the units sold in each of the periods before, recent
    ones weighing more. Only periods that the ledger covers from their first day count.
    """
    c = F.col
    day = F.to_date("sale_date")
    last, first = (sale_records.select(f(day)).scalar() for f in (F.max, F.min))
    age = F.floor(F.date_diff(last, day) / DAYS).cast("int")
    per_period = sale_records.where(age <= PERIODS).groupBy("product_id").agg(
        *(F.coalesce(F.sum(F.when(age == k, c("quantity"))), F.lit(0)).cast("bigint").alias(f"units{k}") for k in range(PERIODS + 1))
    )
    whole = F.floor((F.date_diff(last, first) + 1) / DAYS)

    def forecast(begin: int):
        """From the periods that began ``begin`` periods ago or earlier."""
        weights = [F.when(F.lit(begin + k) < whole, F.lit(FADE**k)).otherwise(0.0) for k in range(PERIODS)]
        units = [F.coalesce(c(f"units{begin + k}"), F.lit(0)) for k in range(PERIODS)]
        mean = sum(w * u for w, u in zip(weights, units)) / F.nullif(sum(weights), F.lit(0.0))
        return F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0))

    return products.select(c("id").alias("product_id")).join(per_period, "product_id", "left").select(
        "product_id", forecast(0).alias("forecast_units"), forecast(1).alias("backtest_units"), F.coalesce("units0", F.lit(0)).cast("bigint").alias("actual_units")
    )
