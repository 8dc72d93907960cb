"""Sale admission, replay and their derived tables against the serial model."""

from collections import Counter

from pyspark.sql import functions as F

from stockbook.operators import replay as rp
from stockbook.operators import sales
from stockbook.plans import ledger

from . import model
from .helpers import assert_same, norm, rows_of_spark


def test_record_sales_matches_serial_model(spark, folder):
    products, stored, commands = model.load(folder)
    expected, _ = model.replay(products, stored, commands, kinds={"sale"})
    got = ledger.record_sales(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        kind, pid, accepted, reason, after = expected[row["request_id"]]
        assert (row["reason"], row["accepted"], row["stock_after"]) == (reason, accepted, after), row


def test_replay_matches_serial_model(spark, folder):
    products, stored, commands = model.load(folder)
    expected, final = model.replay(products, stored, commands)
    got = rows_of_spark(ledger.replay_ledger(spark, folder))
    want = Counter(tuple(norm(v) for v in (rid, *out)) for rid, out in expected.items())
    assert_same(got, want)
    closing = {r["product_id"]: r["closing_stock"] for r in ledger.closing_stock(spark, folder).collect()}
    assert closing == final


def test_closing_stock_balances(spark, folder):
    for r in ledger.closing_stock(spark, folder).collect():
        if r["opening_stock"] is not None and r["closing_stock"] is not None:
            assert r["closing_stock"] == r["opening_stock"] + r["received_units"] - r["sold_units"]
            assert r["closing_stock"] >= 0


def test_new_sale_ids_follow_the_ledger(spark, folder):
    rows = ledger.append_sale_rows(spark, folder).orderBy("id").collect()
    stored_max = spark.read.parquet(f"{folder}/sale_records.parquet").agg(F.max("id")).first()[0]
    assert [r["id"] for r in rows] == list(range(stored_max + 1, stored_max + 1 + len(rows)))
    keys = [(r["sale_date"], r["request_id"]) for r in rows]
    assert keys == sorted(keys)


def _requests(spark, rows):
    schema = "request_id bigint, ts timestamp_ntz, ingested_at timestamp_ntz, actor string, cart_id bigint, product_id bigint, quantity bigint"
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i + 1, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i), "clerk", cart, pid, q) for i, (cart, pid, q) in enumerate(rows)],
        schema,
    )


def _catalogue(spark, rows):
    # Products made up for the test.
    return spark.createDataFrame(rows, "id bigint, name string, brand string, quantity bigint, price decimal(12,2), min_stock_level bigint")


def test_rejected_sale_consumes_nothing(spark):
    from decimal import Decimal

    products = _catalogue(spark, [(5, "Cough Syrup", "Benylin", 10, Decimal("18.00"), 5)])
    outcome = sales.sale_outcomes(_requests(spark, [(1, 5, 7), (1, 5, 5), (1, 5, 3)]), products)
    got = [(r["reason"], r["stock_after"], r["message"]) for r in outcome.orderBy("request_id").collect()]
    assert got == [
        ("sold", 3, "Sale recorded successfully"),
        ("insufficient_stock", 3, "Insufficient stock. Only 3 available."),
        ("sold", 0, "Sale recorded successfully"),
    ]


def test_odd_sales(spark):
    from decimal import Decimal

    products = _catalogue(
        spark,
        [(1, "A", None, 10, Decimal("2.50"), 5), (2, "B", None, None, Decimal("1.00"), 5), (3, "C", None, 4, None, 5)],
    )
    # Made-up requests: repeated id, unknown, NULL product, zero and negative quantity.
    reqs = _requests(spark, [(1, 1, 2), (1, 99, 1), (2, None, 1), (2, 1, 0), (3, 1, -1), (3, 2, 1), (3, 3, 1)])
    reqs = reqs.unionByName(reqs.where("request_id = 1"))
    outcome = {r["request_id"]: r for r in sales.sale_outcomes(reqs, products).collect()}
    assert len(outcome) == 7
    assert [outcome[i]["reason"] for i in range(1, 8)] == [
        "sold",
        "not_found",
        "not_found",
        "invalid_quantity",
        "invalid_quantity",
        "invalid_product",
        "invalid_product",
    ]
    assert outcome[1]["total_price"] == Decimal("5.00") and outcome[1]["stock_after"] == 8
    carts = {r["cart_id"]: r for r in sales.checkout_carts(sales.sale_outcomes(reqs, products), products).collect()}
    assert carts[1]["errors"] == ["99: Product not found"] and not carts[1]["completed"]
    assert carts[2]["errors"] == ["null: Product not found", "A: invalid_quantity"]


def test_confirmation_needs_an_earlier_schedule(spark, folder):
    details = rp.replay_details(
        ledger._commands(spark, folder), ledger._t(spark, folder, "products"), ledger._t(spark, folder, "deliveries")
    )
    winners = details.where("reason = 'confirmed'").groupBy("delivery_id").count().where("count > 1")
    assert winners.count() == 0


def test_nightly_batch_publishes_consistent_snapshots(spark, folder):
    import uuid

    from stockbook.sources.tables import work_root
    from stockbook.sources.versions import newest

    name = f"test-{uuid.uuid4().hex[:8]}"
    outcomes = ledger.apply_request_batch(spark, folder, batch=name)
    first = rows_of_spark(outcomes)
    assert_same(first, rows_of_spark(ledger.apply_request_batch(spark, folder, batch=name)))
    assert_same(first, rows_of_spark(ledger.replay_ledger(spark, folder)))

    published = newest(spark, f"{work_root(spark)}/stockbook/batches/{name}")
    products = published.read(spark, "products")
    closing = {r["product_id"]: r["closing_stock"] for r in ledger.closing_stock(spark, folder).collect()}
    assert {r["id"]: r["quantity"] for r in products.collect()} == closing

    sold = outcomes.where("reason = 'sold'").count()
    before = spark.read.parquet(f"{folder}/sale_records.parquet").count()
    assert published.read(spark, "sale_records").count() == before + sold

    deliveries = published.read(spark, "deliveries")
    stored = spark.read.parquet(f"{folder}/deliveries.parquet")
    made = outcomes.where("reason in ('received', 'scheduled')").count()
    assert deliveries.count() == stored.count() + made
    confirmed = outcomes.where("reason = 'confirmed'").count()
    received_now = deliveries.where("status = 'Received'").count()
    received_before = stored.where("status = 'Received'").count()
    received_new = outcomes.where("reason = 'received'").count()
    assert received_now == received_before + received_new + confirmed
