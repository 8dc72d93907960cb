"""Commits that outlive a stop, exact 64-bit ids, strict files and the tables that checks leave behind."""

import os
import shutil
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockbook.operators import replay, reports
from stockbook.plans import ledger
from stockbook.plans import reports as jobs
from stockbook.sources.schemas import TABLES
from stockbook.sources.tables import SchemaMismatch, committed, run_once, work_root

from .conftest import data_dir


def test_a_half_written_marker_blocks_nothing(spark):
    root = tempfile.mkdtemp(prefix="commit-")
    # What a writer leaves that was stopped before its marker was complete.
    os.makedirs(f"{root}/_COMMITTED-stopped/_temporary/0")
    assert committed(spark, root) is None
    folder = run_once(spark, root, lambda f: spark.range(3).write.parquet(f"{f}/rows"))
    assert committed(spark, root) == folder
    assert run_once(spark, root, lambda f: pytest.fail("applied twice")) == folder


def test_a_named_batch_refuses_changed_input(spark):
    source = tempfile.mkdtemp(prefix="batch-")
    for name in ("products", "deliveries", "sale_records", "sale_requests", "delivery_requests", "confirmations"):
        # Contents only: the source may be read-only.
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{source}/{name}.parquet")
    name = os.path.basename(source)
    count = ledger.apply_request_batch(spark, source, batch=name).count()
    assert ledger.apply_request_batch(spark, source, batch=name).count() == count
    fewer = tempfile.mkdtemp(prefix="feed-")
    spark.read.parquet(f"{source}/sale_requests.parquet").limit(5).coalesce(1).write.mode("append").parquet(fewer)
    part = next(f for f in os.listdir(fewer) if f.endswith(".parquet"))
    shutil.copyfile(f"{fewer}/{part}", f"{source}/sale_requests.parquet")
    spark.catalog.refreshByPath(f"{source}/sale_requests.parquet")
    with pytest.raises(ValueError, match="other input files"):
        ledger.apply_request_batch(spark, source, batch=name)
    assert ledger.apply_request_batch(spark, source).count() < count


def test_large_delivery_ids_stay_exact(spark):
    """Ids near 2**60 pass the stock scan next to sales, which have none."""
    big, at = (1 << 60) + 1, datetime(2026, 1, 1)
    products = spark.createDataFrame([(1, "A", None, 5, Decimal("2.00"), 1)], TABLES["products"])
    columns = "request_id bigint, kind string, ts timestamp_ntz, ingested_at timestamp_ntz, actor string, product_id bigint, delivery_id bigint, quantity bigint, cost_price decimal(12,2)"
    rows = [(1, "sale", at, at, "x", 1, None, 2, None), (2, "schedule", at, at, "x", 1, big, 4, Decimal("1.00")), (3, "confirm", at, at, "x", None, big, None, None)]
    commands = spark.createDataFrame(rows, columns)
    details = replay.replay_details(commands, products, spark.createDataFrame([], TABLES["deliveries"])).collect()
    assert {r["request_id"]: (r["reason"], r["delivery_id"], r["stock_after"]) for r in details} == {1: ("sold", None, 3), 2: ("scheduled", big, 3), 3: ("confirmed", big, 7)}


def test_totals_take_lines_beyond_one_amount(spark):
    row = (1, 1, 10_000_000, datetime(2026, 1, 1), "x", "Received", Decimal("9999999999.99"))
    deliveries = spark.createDataFrame([row], TABLES["deliveries"])
    assert reports.total_expenses(deliveries).first()[0] == Decimal("99999999999900000.00")


def test_inventory_refuses_a_drifted_file(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    products = spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet")
    for number, part in enumerate((products, products.drop("price"))):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/lost/products.parquet")
        part = products if number == 0 else products.withColumn("price", F.col("price").cast("string"))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/retyped/products.parquet")
    assert jobs.load_inventory(spark, data_dir("sf0.001")).count() == products.count()
    for drifted in ("lost", "retyped"):
        with pytest.raises(SchemaMismatch):
            jobs.load_inventory(spark, f"{folder}/{drifted}")


@pytest.mark.parametrize("job,flag", [("validate_requests", "reason IS NOT NULL"), ("validate_ledger_rows", "true")])
def test_flagged_rows_go_to_quarantine(spark, job, flag):
    root = f"{work_root(spark).removeprefix('file:')}/stockbook/{job}"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    flagged = getattr(jobs, job)(spark, data_dir("odd")).where(flag)
    (new,) = set(os.listdir(root)) - before
    stored = spark.read.parquet(f"{root}/{new}/quarantine")
    assert stored.count() == flagged.count() > 0
    assert stored.exceptAll(flagged).isEmpty()
