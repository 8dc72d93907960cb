"""Dashboard refreshes: every report of a page from one snapshot, published together.

The input tables are listed once (a DataFrame fixes its file list when it is
created) and cached, so every report reads the same rows and each table is
scanned once. Reports are written into a new version folder and committed by a
manifest written last, so readers never see a half-refreshed page.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..sources.tables import MANIFEST, latest_version, publish, read_markers, read_table, work_root
from ..sources.versions import content_digest


def _snapshot(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, name)
    if columns:
        df = df.select(*columns)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


#: What the owner's reports read of each table; None for all columns.
OWNER_INPUTS = {"products": None, "sale_records": ["product_id", "quantity", "total_price", "sale_date"], "deliveries": None}


def _owner_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/stockbook/owner_dashboard"


def refresh_owner_dashboard(spark: SparkSession, data_dir: str) -> str:
    """Publish the owner's reports from one snapshot; returns the folder of the new version."""
    tables = {name: _snapshot(spark, data_dir, name, columns) for name, columns in OWNER_INPUTS.items()}
    products, sales, deliveries = tables.values()
    try:
        pnl = reports.profit_and_loss(sales, deliveries)
        return publish(
            spark,
            _owner_root(spark),
            {
                "overview_kpis": reports.overview_kpis(sales, deliveries, products),
                "profit_statement": reports.profit_statement(pnl),
                "low_stock_alert": reports.low_stock_alert(products),
                "revenue_by_product": reports.revenue_by_product(sales, products),
                "stock_distribution": reports.stock_distribution(products),
                "sales_log": reports.sales_log(sales, products),
                "scheduled_deliveries": reports.scheduled_deliveries(deliveries, products),
                "delivery_history": reports.delivery_history(deliveries, products),
            },
            content_digest(tables),
        )
    finally:
        for df in (products, sales, deliveries):
            df.unpersist()


def owner_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the owner's reports; return the overview row."""
    return spark.read.parquet(f"{refresh_owner_dashboard(spark, data_dir)}/overview_kpis")


def read_published_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report of the newest complete version made from the tables as they are now, with its number of rows.

    If there is no such version, it is published first. Unfinished versions are never read.
    """
    tables = {name: read_table(spark, data_dir, name) for name in OWNER_INPUTS}
    now = content_digest({name: df.select(*OWNER_INPUTS[name] or df.columns) for name, df in tables.items()})
    folder = latest_version(spark, _owner_root(spark), now) or refresh_owner_dashboard(spark, data_dir)
    names = [row["table"] for row in read_markers(spark, f"{folder}/_MANIFEST", MANIFEST).collect()]
    counts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count", F.lit(folder.rstrip("/").rpartition("/")[2]).alias("version")
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def attendee_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staff page (inventory and pending deliveries) from one snapshot."""
    products = _snapshot(spark, data_dir, "products")
    deliveries = _snapshot(spark, data_dir, "deliveries")
    try:
        version = publish(
            spark,
            f"{work_root(spark)}/stockbook/attendee_dashboard",
            {"inventory": products, "pending_deliveries": reports.scheduled_deliveries(deliveries, products)},
        )
    finally:
        products.unpersist()
        deliveries.unpersist()
    return spark.read.parquet(f"{version}/pending_deliveries")
