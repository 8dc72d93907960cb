"""Table maintenance, strict reads, message text, money text, catalogue checks and dashboards."""

import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockbook.operators import reports, validation
from stockbook.plans import maintenance, refresh
from stockbook.plans import reports as jobs
from stockbook.sources import catalog, schemas
from stockbook.sources.tables import SchemaMismatch, read_path, table_path

from .helpers import assert_same, rows_of_spark


def test_supplier_message_layout(spark):
    from stockbook.functions.text import supplier_body, supplier_subject

    row = spark.createDataFrame([("TestDrug", 100, "Owner")], "p string, q bigint, a string").select(
        supplier_subject(F.col("p")).alias("s"), supplier_body(F.col("p"), F.col("q"), F.col("a")).alias("b")
    ).first()
    assert row["s"] == "Order Request: TestDrug"
    lines = [
        "Dear Supplier,",
        "",
        "We would like to place an order for the following:",
        "",
        "Product: TestDrug",
        "Quantity: 100",
        "",
        "Please confirm availability and delivery date.",
        "",
        "Best regards,",
        "Owner",
    ]
    assert row["b"] == "\n" + "".join(f"    {line}\n" for line in lines) + "    "


def test_supplier_message_without_sender(spark):
    from stockbook.functions.text import supplier_body

    body = spark.createDataFrame([("X", 1, None)], "p string, q bigint, a string").select(
        supplier_body(F.col("p"), F.col("q"), F.col("a"))
    ).first()[0]
    assert body.endswith("    Best regards,\n    \n    ")


def test_profit_statement_text(spark):
    pnl = spark.createDataFrame(
        [(Decimal("1234.50"), Decimal("250.00"), Decimal("984.50")), (Decimal("0"), Decimal("250"), Decimal("-250")),
         (Decimal("0"), Decimal("0"), Decimal("0")), (Decimal("1234567.5"), Decimal("0"), Decimal("1234567.5"))],
        "revenue decimal(38,2), expenses decimal(38,2), profit decimal(38,2)",
    )
    got = [tuple(r) for r in reports.profit_statement(pnl).collect()]
    assert got == [
        ("$1,234.50", "$250.00", "$984.50", True),
        ("$0.00", "$250.00", "$-250.00", False),
        ("$0.00", "$0.00", "$0.00", True),
        ("$1,234,567.50", "$0.00", "$1,234,567.50", True),
    ]


def test_strict_read_rejects_drifted_tables(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([(1, "A")], "id bigint, name string").write.parquet(f"{folder}/missing")
    spark.createDataFrame([(1, "A", "b", 1, 1.5, 10)], "id int, name string, brand string, quantity bigint, price double, min_stock_level bigint").write.parquet(f"{folder}/retyped")
    with pytest.raises(SchemaMismatch):
        read_path(spark, f"{folder}/missing", schemas.PRODUCTS)
    with pytest.raises(SchemaMismatch):
        read_path(spark, f"{folder}/retyped", schemas.PRODUCTS)


def test_load_inventory_is_exactly_as_stored(spark, folder):
    assert_same(rows_of_spark(jobs.load_inventory(spark, folder)), rows_of_spark(spark.read.parquet(table_path(folder, "products"))))


def test_create_ledger_tables_creates_only_absent_ones(spark, folder):
    present = {r["table_name"]: r for r in maintenance.create_ledger_tables(spark, folder).collect()}
    assert all(r["existed"] for r in present.values())
    assert present["products"]["row_count"] == spark.read.parquet(table_path(folder, "products")).count()

    fresh = tempfile.mkdtemp(prefix="ledger-")
    spark.read.parquet(table_path(folder, "products")).write.parquet(f"{fresh}/products")
    locations = {"products": f"{fresh}/products", "sales": f"{fresh}/sales", "deliveries": f"{fresh}/deliveries"}
    first = {r["table_name"]: tuple(r) for r in catalog.create_ledger_tables(spark, locations).collect()}
    assert first["products"][1] is True and first["sales"][1] is False and first["sales"][2] == 0
    assert spark.read.parquet(f"{fresh}/deliveries").schema == schemas.DELIVERIES
    again = {r["table_name"]: tuple(r) for r in catalog.create_ledger_tables(spark, locations).collect()}
    assert all(again[name][1] for name in again) and again["products"][2] == first["products"][2]


def test_seed_only_an_empty_catalogue(spark):
    empty = spark.createDataFrame([], schemas.PRODUCTS)
    # Starter rows made up for the test.
    starter = [(name, None, 9, Decimal("2.50"), 3) for name in ("Gauze", "Tape", "Salve")]
    seeded = catalog.seed_catalogue_if_empty(spark, empty, starter)
    rows = [tuple(r) for r in seeded.orderBy("id").collect()]
    assert [r[0] for r in rows] == [1, 2, 3] and rows[0][1:] == ("Gauze", None, 9, Decimal("2.50"), 3)
    assert catalog.seed_catalogue_if_empty(spark, seeded, starter) is seeded
    one = spark.createDataFrame([(7, "Only", None, None, None, None)], schemas.PRODUCTS)
    assert catalog.seed_catalogue_if_empty(spark, one, starter).count() == 1
    defaults = catalog.seed_catalogue_if_empty(spark, empty, [("X", None, None, Decimal("1.00"), None)]).first()
    assert (defaults["quantity"], defaults["min_stock_level"]) == (0, 10)


def test_migration_is_idempotent_and_keeps_stored_nulls(spark, folder):
    migrated = maintenance.migrate_deliveries(spark, folder)
    legacy = spark.read.parquet(table_path(folder, "legacy_deliveries"))
    stored = spark.read.parquet(table_path(folder, "deliveries"))
    assert migrated.count() == legacy.count() + stored.count()
    legacy_rows = migrated.join(legacy.select("id"), "id", "left_semi")
    assert legacy_rows.where("status = 'Received' and cost_price = 0").count() == legacy.count()
    assert migrated.where("status is null").count() == stored.where("status is null").count()
    assert_same(rows_of_spark(catalog.migrate_deliveries(migrated)), rows_of_spark(migrated))


WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def _issues(rows):
    counts = {}
    for _, name, *_ in rows:
        counts[name] = counts.get(name, 0) + 1
    out = {}
    for pid, name, quantity, price, minimum in rows:
        trimmed = name.strip(WHITE_SPACE)
        codes = []
        if trimmed == "":
            codes.append("empty_name")
        elif trimmed != name:
            codes.append("padded_name")
        if counts[name] > 1:
            codes.append("shared_name")
        if quantity is None:
            codes.append("null_stock")
        if price is None:
            codes.append("null_price")
        if minimum is None:
            codes.append("null_min_stock")
        if codes:
            out[pid] = sorted(codes)
    return out


def test_validate_catalogue_matches_plain_python(spark, folder):
    products = spark.read.parquet(table_path(folder, "products"))
    rows = [tuple(r) for r in products.select("id", "name", "quantity", "price", "min_stock_level").collect()]
    got = {r["id"]: list(r["issues"]) for r in validation.validate_catalogue(products).collect()}
    assert got == _issues(rows)


def test_owner_dashboard_publishes_one_snapshot(spark, folder):
    overview = refresh.owner_dashboard_refresh(spark, folder).first()
    version = re.sub(r"/overview_kpis/?$", "", os.path.dirname(refresh.owner_dashboard_refresh(spark, folder).inputFiles()[0]))
    low = spark.read.parquet(f"{version}/low_stock_alert").count()
    assert low == overview["low_stock_count"]
    revenue = spark.read.parquet(f"{version}/revenue_by_product").agg(F.sum("revenue")).first()[0] or 0
    assert revenue <= overview["revenue"]
    manifest = {r["table"] for r in spark.read.json(f"{version}/_MANIFEST").collect()}
    assert {"overview_kpis", "profit_statement", "sales_log", "scheduled_deliveries", "delivery_history"} <= manifest
    pending = refresh.attendee_dashboard_refresh(spark, folder)
    assert_same(rows_of_spark(pending), rows_of_spark(jobs.scheduled_deliveries(spark, folder)))
