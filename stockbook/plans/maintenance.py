"""Table-maintenance jobs bound to a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..sources import catalog
from ..sources.tables import new_output_dir, read_table, table_path, write_table


def create_ledger_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure products, sales (stored as sale_records) and deliveries exist in ``data_dir``."""
    locations = {
        "products": table_path(data_dir, "products"),
        "sales": table_path(data_dir, "sale_records"),
        "deliveries": table_path(data_dir, "deliveries"),
    }
    return catalog.create_ledger_tables(spark, locations)


def seed_catalogue_if_empty(spark: SparkSession, data_dir: str, starter: Iterable[tuple] = ()) -> DataFrame:
    """The catalogue, seeded with the starter rows only if it was empty (then written anew)."""
    products = read_table(spark, data_dir, "products")
    seeded = catalog.seed_catalogue_if_empty(spark, products, starter)
    if seeded is products:
        return products
    path = f"{new_output_dir(spark, 'seed_catalogue')}/products"
    write_table(seeded, path)
    return spark.read.parquet(path)


def migrate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy deliveries in the current schema, written to a new location."""
    merged = catalog.migrate_deliveries(
        read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "legacy_deliveries")
    )
    path = f"{new_output_dir(spark, 'migrate_deliveries')}/deliveries"
    write_table(merged, path)
    return spark.read.parquet(path)
