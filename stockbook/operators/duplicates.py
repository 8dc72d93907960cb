"""Catalogue entries that are one product under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def same_text(texts: pd.Series) -> pd.Series:
    """Lower case, composed accents, no outer white space and single inner spaces; null stays null."""
    plain = lambda text: text if text is None else " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower()).split())
    return texts.map(plain)


def merged_products(products: DataFrame) -> DataFrame:
    """The catalogue with one row per product, under its largest id, and ``merged_ids``, all its ids.

    Entries are one product if their names and brands agree. One without a brand
    takes the only brand of its name; if that has several, it stays alone. Entries
    without a name stay alone too. Stock adds up; other values are those of the
    largest id, the brand that of the largest id with one.
    """
    c = F.col
    blank = lambda name: F.coalesce(c(name), F.lit("")) == ""
    known = products.withColumn("_name", same_text("name")).withColumn("_brand", F.coalesce(same_text("brand"), F.lit("")))
    known = known.withColumn("_branded", F.when(~blank("_brand"), c("id")))
    brands = known.where(c("_brand") != "").groupBy("_name").agg(F.min("_brand").alias("_first"), F.max("_brand").alias("_last"))
    several = c("_first") != c("_last")
    alone = blank("_name") | (blank("_brand") & F.coalesce(several, F.lit(False)))
    keyed = known.join(brands, "_name", "left").withColumn("_alone", F.when(alone, c("id"))).withColumn(
        "_brand", F.when(blank("_brand"), F.coalesce("_first", F.lit(""))).otherwise(c("_brand"))
    )
    newest = F.max_by(F.struct("name", "brand", "price", "min_stock_level"), "id")
    branded = F.max_by("brand", "_branded")
    return keyed.groupBy("_name", "_brand", "_alone").agg(
        F.max("id").alias("id"), newest.alias("_row"), branded.alias("_own"), F.sum("quantity").alias("quantity"), F.array_sort(F.collect_list("id")).alias("merged_ids")
    ).select("id", "_row.name", F.coalesce("_own", "_row.brand").alias("brand"), "quantity", "_row.price", "_row.min_stock_level", "merged_ids")


def under_remaining_ids(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Those ledger rows whose product has gone into another, with the ``product_id`` that remains."""
    gone = merged.where(F.size("merged_ids") > 1).select(F.col("id").alias("_stays"), F.explode("merged_ids").alias("product_id")).where("_stays != product_id")
    return rows.join(gone, "product_id").withColumn("product_id", F.col("_stays")).select(*rows.columns)
