"""What jobs leave behind: every ledger job is seen in stock, sales and deliveries, batches build on each other, dashboards are found."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from stockbook.plans import ledger
from stockbook.plans import reports as jobs
from stockbook.sources import versions
from stockbook.sources.tables import latest_version, publish, read_table, work_root
from stockbook.sources.versions import newest, of_folder

from . import model
from .conftest import data_dir
from .helpers import assert_same, rows_of_spark


def total(df, column="quantity"):
    return df.agg(F.sum(column)).first()[0] or 0


def new_ledger(spark):
    return tempfile.mkdtemp(prefix="ledger-", dir=work_root(spark).removeprefix("file:"))


def state(spark, ledger_dir, source):
    """Units in stock, sales and deliveries, as any later job reads them."""
    version = newest(spark, ledger_dir) or of_folder(source)
    return {name: read_table(spark, version, name) for name in versions.TABLES}


JOBS = {
    # job: whether stock, sales and deliveries change
    "record_sales": (True, True, False),
    "checkout_carts": (True, True, False),
    "append_sale_rows": (True, True, False),
    "receive_stock": (True, False, True),
    "schedule_deliveries": (False, False, True),
    "confirm_deliveries": (True, False, True),
    "request_restock": (False, False, True),
    "apply_request_batch": (True, True, True),
    "publish_sales_day": (True, True, False),
    "publish_deliveries_day": (True, False, True),
}


@pytest.mark.parametrize("job", JOBS)
def test_every_job_reaches_the_ledger_and_the_reports(spark, job):
    source, root = data_dir("sf0.001"), new_ledger(spark)
    before = {name: rows_of_spark(df) for name, df in state(spark, root, source).items()}
    getattr(ledger, job)(spark, source, ledger=root).count()
    after = state(spark, root, source)
    assert tuple(rows_of_spark(after[name]) != before[name] for name in versions.TABLES) == JOBS[job]
    for name, df in after.items():
        assert df.select("id").distinct().count() == df.count(), name
    version = newest(spark, root)
    assert jobs.total_revenue(spark, version).first()[0] == total(after["sale_records"], "total_price")
    assert jobs.stock_distribution(spark, version).count() > 0


def test_batches_build_on_each_other(spark):
    source, root = data_dir("sf0.001"), new_ledger(spark)
    stock = [total(read_table(spark, source, "products"))]
    for name in ("monday", "monday", "tuesday"):
        ledger.record_sales(spark, source, ledger=root, batch=name)
        stock.append(total(newest(spark, root).read(spark, "products")))
    # The same batch again sells nothing; the next one sells from what is left.
    assert stock[0] > stock[1] == stock[2] > stock[3]
    sales = newest(spark, root).read(spark, "sale_records")
    sold = total(sales) - total(read_table(spark, source, "sale_records"))
    assert sold == stock[0] - stock[3]


def test_sales_day_is_complete_and_sold_once(spark, folder):
    got = ledger.publish_sales_day(spark, folder)
    stored, new = read_table(spark, folder, "sale_records"), ledger.append_sale_rows(spark, folder).drop("request_id")
    assert_same(rows_of_spark(got), rows_of_spark(stored.unionByName(new)))
    assert_same(rows_of_spark(ledger.publish_sales_day(spark, folder)), rows_of_spark(got))
    root = ledger.ledger_of(spark, "publish_sales_day", folder)
    products, _, commands = model.load(folder)
    _, final = model.replay(products, {}, commands, kinds={"sale"})
    assert {r["id"]: r["quantity"] for r in newest(spark, root).read(spark, "products").collect()} == final


def test_changed_input_gives_a_new_sales_day(spark):
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="day-")
    for name in ("products", "sale_records", "sale_requests"):
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    first = ledger.publish_sales_day(spark, folder).count()
    kept = read_table(spark, source, "sale_requests").where("request_id % 2 = 0")
    shutil.move(f"{folder}/sale_requests.parquet", f"{folder}/before")
    kept.write.parquet(f"{folder}/sale_requests.parquet")
    second = ledger.publish_sales_day(spark, folder)
    stored = read_table(spark, folder, "sale_records").count()
    assert stored < second.count() < first
    assert second.count() - stored == ledger.record_sales(spark, folder).where("accepted").count()


def test_deliveries_day_matches_serial_model(spark, folder):
    got = {r["id"]: r for r in ledger.publish_deliveries_day(spark, folder).collect()}
    products, stored, commands = model.load(folder)
    outcome, final = model.replay(products, stored, commands, kinds={"receive", "schedule", "confirm"})
    made = {commands[r]["delivery_id"]: out for r, out in outcome.items() if out[3] in ("received", "scheduled")}
    confirmed = {commands[r]["delivery_id"] for r, out in outcome.items() if out[3] == "confirmed"}
    assert set(got) == set(stored) | set(made)
    for i, row in got.items():
        before = stored[i]["status"] if i in stored else {"received": "Received", "scheduled": "Scheduled"}[made[i][3]]
        assert row["status"] == ("Received" if i in confirmed else before)
    root = ledger.ledger_of(spark, "publish_deliveries_day", folder)
    assert {r["id"]: r["quantity"] for r in newest(spark, root).read(spark, "products").collect()} == final
    assert_same(rows_of_spark(ledger.publish_deliveries_day(spark, folder)), rows_of_spark(newest(spark, root).read(spark, "deliveries")))


def test_a_stopped_commit_leaves_the_version_before(spark, monkeypatch):
    source, root = data_dir("sf0.001"), new_ledger(spark)
    ledger.receive_stock(spark, source, ledger=root)
    kept = newest(spark, root)

    def stopped(spark, path, row, schema):
        spark.range(0).write.json(f"{path}/_temporary/0")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "write_marker", stopped)
        with pytest.raises(KeyboardInterrupt):
            ledger.record_sales(spark, source, ledger=root, batch="monday")
    assert newest(spark, root) == kept
    ledger.record_sales(spark, source, ledger=root, batch="monday")
    assert newest(spark, root).number == kept.number + 1


def test_two_writers_do_not_lose_a_change(spark):
    source, root = data_dir("sf0.001"), new_ledger(spark)

    def build(draft):
        ledger.schedule_deliveries(spark, source, ledger=root)
        draft.replace("products", draft.read("products"))

    with pytest.raises(RuntimeError, match="meanwhile"):
        versions.commit(spark, root, build, of_folder(source))
    assert newest(spark, root).number == 1


@pytest.mark.parametrize("merge", [2, 100])
def test_changed_rows_replace_earlier_ones(spark, monkeypatch, merge):
    monkeypatch.setattr(versions, "MERGE", merge)
    source, root = data_dir("sf0.001"), new_ledger(spark)
    rows = read_table(spark, source, "products").where("quantity > 0")
    for number in range(1, 5):
        change = rows.where(f"id % {number} = 0").withColumn("quantity", F.lit(-number).cast("bigint"))
        before = newest(spark, root) or of_folder(source)
        versions.commit(spark, root, lambda draft: draft.change("products", change), before)
    want = {r["id"]: max([n for n in range(1, 5) if r["id"] % n == 0]) for r in rows.collect()}
    assert len(newest(spark, root).tables["products"]) == (2 if merge == 2 else 5)
    got = newest(spark, root).read(spark, "products")
    assert got.count() == read_table(spark, source, "products").count()
    assert {r["id"]: -r["quantity"] for r in got.where("quantity < 0").collect()} == want


def test_readers_find_the_newest_complete_dashboard(spark):
    root = tempfile.mkdtemp(prefix="dashboards-")
    assert latest_version(spark, root) is None
    publish(spark, root, {"kpis": spark.range(1)})
    newest_one = publish(spark, root, {"kpis": spark.range(2)})
    # A refresh that was stopped before its manifest.
    spark.range(3).write.parquet(f"{root}/v=99999999999999999999-stopped/kpis")
    found = latest_version(spark, root)
    assert found.endswith(newest_one) and spark.read.parquet(f"{found}/kpis").count() == 2
