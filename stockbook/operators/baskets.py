"""Products bought in the same cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one cart that are paired with the rest of it in one group of rows.
TOGETHER = 256


def bought_together(sold: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Every pair of products that share a cart, in how many carts, and how much more often than chance.

    ``sold`` has a row with ``cart_id, product_id`` for each line sold. A cart with
    many products is cut: some of them at a time meet all the others, so no task
    pairs the whole cart.
    """
    c = F.col
    items = sold.where(c("product_id").isNotNull()).select("cart_id", "product_id").distinct()
    sizes = items.groupBy("cart_id").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("_parts"))
    sized = items.join(sizes, "cart_id")
    one = sized.select("cart_id", c("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "_parts").cast("int").alias("_part"))
    others = sized.select("cart_id", c("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), c("_parts") - 1)).alias("_part"))
    pairs = one.join(others, ["cart_id", "_part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("carts"))
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    of = {side: counts.select(c("product_id").alias(f"product_{side}"), c("n").alias(f"carts_{side}")) for side in "ab"}
    every = sizes.select(F.count(F.lit(1))).scalar()
    lift = (c("carts") * every).cast("double") / (c("carts_a") * c("carts_b")).cast("double")
    return pairs.join(of["a"], "product_a").join(of["b"], "product_b").select("product_a", "product_b", "carts", "carts_a", "carts_b", lift.alias("lift"))
