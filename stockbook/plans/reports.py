"""Report jobs over the stored catalogue and ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast, names, purchasing, reports, validation
from ..sources import schemas
from ..sources.tables import check_files, new_output_dir, read_table, table_path, write_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with its declared schema, exactly as stored; a file that departs from it is an error."""
    check_files(spark, table_path(data_dir, "products"), schemas.TABLES["products"])
    return _t(spark, data_dir, "products")


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_stock(_t(spark, data_dir, "products"))


def low_stock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_stock_alert(_t(spark, data_dir, "products"))


def sales_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_log(_t(spark, data_dir, "sale_records"), _t(spark, data_dir, "products"))


def scheduled_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.scheduled_deliveries(_t(spark, data_dir, "deliveries"), _t(spark, data_dir, "products"))


def delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_history(_t(spark, data_dir, "deliveries"), _t(spark, data_dir, "products"))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_revenue(_t(spark, data_dir, "sale_records"))


def total_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_expenses(_t(spark, data_dir, "deliveries"))


def profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profit_and_loss(_t(spark, data_dir, "sale_records"), _t(spark, data_dir, "deliveries"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_kpis(
        _t(spark, data_dir, "sale_records"), _t(spark, data_dir, "deliveries"), _t(spark, data_dir, "products")
    )


def profit_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.profit_statement(profit_and_loss(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_product(_t(spark, data_dir, "sale_records"), _t(spark, data_dir, "products"))


def stock_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stock_distribution(_t(spark, data_dir, "products"))


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_names(_t(spark, data_dir, "products"))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sales_trend(_t(spark, data_dir, "sale_records"), _t(spark, data_dir, "products"))


def expenses_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expenses_by_status(_t(spark, data_dir, "deliveries"))


def pending_deliveries_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pending_deliveries_by_product(_t(spark, data_dir, "deliveries"), _t(spark, data_dir, "products"))


def repriced_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repriced_sales_audit(_t(spark, data_dir, "sale_records"), _t(spark, data_dir, "products"))


def stock_value_and_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchasing.stock_value_and_margin(_t(spark, data_dir, "products"), _t(spark, data_dir, "sale_records"), _t(spark, data_dir, "deliveries"))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_demand(_t(spark, data_dir, "sale_records"), _t(spark, data_dir, "products"))


def draft_restock_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders for low products, written as a table to review; nothing is sent or scheduled."""
    tables = (_t(spark, data_dir, name) for name in ("products", "sale_records", "deliveries", "restock_requests"))
    path = f"{new_output_dir(spark, 'draft_restock_requests')}/drafts"
    write_table(purchasing.draft_restock_requests(*tables), path)
    return spark.read.parquet(path)


def resolve_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.resolve_product_names(_t(spark, data_dir, "products"))


def price_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.price_cart(_t(spark, data_dir, "cart_lines"), _t(spark, data_dir, "products"))


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.cart_totals(price_cart(spark, data_dir))


def validate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_catalogue(_t(spark, data_dir, "products"))


def validate_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged ledger rows with their issues, as written to a quarantine table."""
    flagged = validation.validate_ledger_rows(
        _t(spark, data_dir, "sale_records"), _t(spark, data_dir, "deliveries"), _t(spark, data_dir, "products")
    )
    path = f"{new_output_dir(spark, 'validate_ledger_rows')}/quarantine"
    write_table(flagged, path)
    return spark.read.parquet(path)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failing rule of each request; invalid requests also go to a quarantine table."""
    checked = validation.validate_requests(
        _t(spark, data_dir, "sale_requests"),
        _t(spark, data_dir, "delivery_requests"),
        _t(spark, data_dir, "confirmations"),
        _t(spark, data_dir, "cart_lines"),
        _t(spark, data_dir, "restock_requests"),
    )
    out = new_output_dir(spark, "validate_requests")
    write_table(checked, f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return checked
