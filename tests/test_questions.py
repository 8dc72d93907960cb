"""Owner's questions and till jobs against plain Python over the same tables, clean and odd."""

import datetime as dt
import math
import unicodedata
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

import pytest

from stockbook.operators import baskets, duplicates
from stockbook.plans import ledger
from stockbook.plans import refresh
from stockbook.plans import reports as jobs
from stockbook.sources.tables import read_table, work_root
from stockbook.sources.versions import newest

from . import model
from .conftest import data_dir
from .helpers import duck
from .test_runs import new_ledger

CENT = Decimal("0.01")


def rows(folder, table, order="1"):
    result = duck(folder).execute(f"SELECT * FROM {table} ORDER BY {order}")
    names = [d[0] for d in result.description]
    return [dict(zip(names, r)) for r in result.fetchall()]


def by(df, *keys):
    found = df.collect()
    result = {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in found}
    assert len(result) == len(found)
    return result


def test_stock_value_and_margin(spark, folder):
    got = by(jobs.stock_value_and_margin(spark, folder), "product_id")
    revenue, receipts = defaultdict(Decimal), defaultdict(list)
    for s in rows(folder, "sale_records"):
        revenue[s["product_id"]] += s["total_price"] or 0
    for d in rows(folder, "deliveries", "delivery_date DESC, id DESC"):
        if d["status"] == "Received" and (d["quantity"] or 0) >= 1 and d["cost_price"] is not None:
            receipts[d["product_id"]].append((d["quantity"], d["cost_price"]))
    partly = uncovered = 0
    for p in rows(folder, "products"):
        left, value, units = max(p["quantity"] or 0, 0), Decimal(0), 0
        for quantity, cost in receipts[p["id"]]:
            taken = min(quantity, left)
            partly += 0 < taken < quantity
            left, value, units = left - taken, value + taken * cost, units + taken
        uncovered += left > 0
        purchases = sum((q * c for q, c in receipts[p["id"]]), Decimal(0))
        want = (revenue[p["id"]], purchases, units, value, purchases - value, revenue[p["id"]] - purchases + value)
        assert tuple(got.pop(p["id"]))[1:] == want
    assert not got and partly and uncovered


def sold_requests(folder):
    products, _, commands = model.load(folder)
    outcome, _ = model.replay(products, {}, commands, kinds={"sale"})
    return [r for r, out in outcome.items() if out[2]], commands


def test_bought_together(spark, folder):
    carts = defaultdict(set)
    cart_of = {r["request_id"]: r["cart_id"] for r in rows(folder, "sale_requests")}
    sold, commands = sold_requests(folder)
    for r in sold:
        carts[cart_of[r]].add(commands[r]["product_id"])
    n, both = defaultdict(int), defaultdict(int)
    for items in carts.values():
        for item in items:
            n[item] += 1
        for pair in combinations(sorted(items), 2):
            both[pair] += 1
    got = by(ledger.bought_together(spark, folder), "product_a", "product_b")
    assert {k: tuple(r)[2:5] for k, r in got.items()} == {(a, b): (k, n[a], n[b]) for (a, b), k in both.items()}
    for (a, b), r in got.items():
        assert r["lift"] == pytest.approx(r["carts"] * len(carts) / (n[a] * n[b]))


def test_a_huge_cart_is_paired_in_parts(spark):
    sold = spark.createDataFrame([(1, i) for i in range(300)] + [(1, 5), (2, 7), (2, 9), (3, None)], "cart_id long, product_id long")
    got = by(baskets.bought_together(sold, together=16), "product_a", "product_b")
    assert len(got) == 300 * 299 // 2 and got[7, 9]["carts"] == 2 and got[5, 6]["carts"] == 1


def test_delivery_lead_times(spark, folder):
    products, stored, commands = model.load(folder)
    outcome, _ = model.replay(products, stored, commands, kinds={"receive", "schedule", "confirm"})
    created = {d["id"]: d["delivery_date"] for d in rows(folder, "deliveries")}
    created |= {commands[r]["delivery_id"]: commands[r]["ts"] for r, out in outcome.items() if out[3] == "scheduled"}
    hours = defaultdict(list)
    for r, (_, product, _, reason, _) in outcome.items():
        if reason == "confirmed" and product in products:
            hours[product].append((commands[r]["ts"] - created[commands[r]["delivery_id"]]).total_seconds() / 3600)
    got = by(ledger.delivery_lead_times(spark, folder), "product_id")
    assert set(got) == set(hours) and {len(h) % 2 for h in hours.values()} == {0, 1}
    for product, h in hours.items():
        assert tuple(got[product])[1:] == (len(h), pytest.approx(median(h)), pytest.approx(max(h)))


def test_draft_restock_requests(spark, folder):
    sales, deliveries = rows(folder, "sale_records"), rows(folder, "deliveries", "delivery_date, id")
    last = max(s["sale_date"] for s in sales).date()
    demand, pending, price, email = defaultdict(int), defaultdict(int), {}, {}
    for s in sales:
        if (last - s["sale_date"].date()).days < 90:
            demand[s["product_id"]] += s["quantity"] or 0
    for d in deliveries:
        if d["status"] == "Scheduled":
            pending[d["product_id"]] += d["quantity"] or 0
        if (d["cost_price"] or 0) > 0:
            price[d["product_id"]] = d["cost_price"]
    for r in rows(folder, "restock_requests", "ts, request_id"):
        if r["supplier_email"]:
            email[r["product_name"]] = r["supplier_email"]
    want = {}
    for p in rows(folder, "products"):
        i, stock, minimum = p["id"], p["quantity"], p["min_stock_level"]
        if stock is not None and minimum is not None and stock <= minimum:
            quantity = minimum + math.ceil(demand[i] / 3) - pending[i] - stock
            if quantity >= 1:
                cost = price.get(i, Decimal("5.00"))
                want[i] = (i, p["name"], email.get(p["name"]), quantity, cost, cost * quantity)
    assert {i: tuple(r) for i, r in by(jobs.draft_restock_requests(spark, folder), "product_id").items()} == want
    assert any(r[4] == 5 for r in want.values())


def plain_till(folder):
    """Lines of the till in order, with what became of them."""
    products = {p["id"]: p for p in rows(folder, "products")}
    ids = defaultdict(list)
    for i, p in products.items():
        ids[p["name"]].append(i)
    for line in rows(folder, "cart_lines", "ts, request_id"):
        named, q = ids.get(line["product_name"]), line["quantity"]
        p = products[max(named)] if named else None
        shown = products[min(named)]["price"] if named else None
        if q is None or q < 1:
            yield line, None, None, "invalid_quantity"
        elif p is None:
            yield line, None, None, "Product not found"
        elif p["quantity"] is None or p["price"] is None:
            yield line, None, None, "invalid_product"
        elif p["quantity"] >= q:
            p["quantity"] -= q
            yield line, p["price"] * q, None if shown is None else shown * q, None
        else:
            yield line, None, None, f"Insufficient stock. Only {p['quantity']} available."


def test_sell_named_carts(spark, folder):
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), []])
    for line, charged, shown, error in plain_till(folder):
        cart = want[line["cart_id"]]
        cart[0] += 1
        if error:
            cart[4].append(f"{line['product_name']}: {error}")
        else:
            cart[1], cart[2] = cart[1] + 1, cart[2] + charged
            cart[3] += charged - shown if shown is not None else 0
    got = by(ledger.sell_named_carts(spark, folder), "cart_id")
    assert {k: list(r)[1:] for k, r in got.items()} == dict(want)


def test_failed_lines_are_retried_and_none_is_sold_twice(spark):
    source, root = data_dir("sf0.001"), new_ledger(spark)
    failed = sum(len(r["errors"]) for r in ledger.sell_named_carts(spark, source, ledger=root).collect())
    assert newest(spark, root).read(spark, "failed_cart_lines").count() == failed
    again = ledger.retry_failed_lines(spark, root)
    # New stock lets some of the open lines through.
    ledger.receive_stock(spark, source, ledger=root)
    later = ledger.retry_failed_lines(spark, root)
    sums = lambda df: df.agg({"lines": "sum", "sold_lines": "sum"}).first()
    assert sums(again)["sum(lines)"] == failed
    left = failed - sums(again)["sum(sold_lines)"]
    assert sums(later)["sum(lines)"] == left and sums(later)["sum(sold_lines)"] > 0
    parts = [p.path for p in newest(spark, root).tables["sale_records"][1:]]
    sold = spark.read.parquet(*parts)
    assert sold.select("request_id").distinct().count() == sold.count()
    assert sold.count() + newest(spark, root).read(spark, "failed_cart_lines").count() == read_table(spark, source, "cart_lines").count()


def test_read_published_dashboard(spark, folder):
    got = by(refresh.read_published_dashboard(spark, folder), "report")
    names = ["low_stock_alert", "revenue_by_product", "stock_distribution", "sales_log", "scheduled_deliveries", "delivery_history"]
    want = {name: getattr(jobs, name)(spark, folder).count() for name in names} | {"overview_kpis": 1, "profit_statement": 1}
    assert {name: r["row_count"] for name, r in got.items()} == want
    # A newer version of other tables, and one left unfinished, change nothing.
    (version,) = {r["version"] for r in got.values()}
    refresh.owner_dashboard_refresh(spark, data_dir("sf0.001" if folder.endswith("odd") else "odd"))
    spark.range(3).write.parquet(f"{work_root(spark)}/stockbook/owner_dashboard/v=999-{folder.rpartition('/')[2]}/overview_kpis")
    assert {r["version"] for r in refresh.read_published_dashboard(spark, folder).collect()} == {version}
    refresh.owner_dashboard_refresh(spark, folder)
    assert version not in {r["version"] for r in refresh.read_published_dashboard(spark, folder).collect()}


def test_low_stock_periods(spark, folder):
    products, stored, commands = model.load(folder)
    outcome, _ = model.replay(products, stored, commands)
    low = lambda i, stock: stock is not None and products[i]["min"] is not None and stock <= products[i]["min"]
    stock, open_, want = {i: p["stock"] for i, p in products.items()}, {}, []
    for i in products:
        if low(i, stock[i]):
            open_[i] = [i, None, None, None, 0, 0, Decimal(0)]
    for r in sorted(outcome, key=lambda r: (commands[r]["ts"], r)):
        kind, i, _, reason, after = outcome[r]
        if i not in products or reason in ("invalid_quantity", "invalid_cost", "invalid_kind"):
            continue
        if reason == "confirmed" or after is not None:
            stock[i] = after
        if i in open_ and reason == "insufficient_stock":
            q = commands[r]["quantity"]
            open_[i][4:] = [open_[i][4] + 1, open_[i][5] + q, open_[i][6] + q * products[i]["price"]]
        if low(i, stock[i]) and i not in open_:
            open_[i] = [i, r, commands[r]["ts"], None, int(reason == "insufficient_stock"), 0, Decimal(0)]
        elif i in open_ and not low(i, stock[i]):
            want.append([*open_[i][:3], commands[r]["ts"], *open_.pop(i)[4:]])
    got = by(ledger.low_stock_periods(spark, folder), "product_id", "from_request_id")
    assert {k: list(r) for k, r in got.items()} == {(w[0], w[1]): w for w in [*want, *open_.values()]}


def test_simulate_restocking(spark, folder):
    products, _, commands = model.load(folder)
    sold, _ = sold_requests(folder)
    plain = defaultdict(int)
    for r in sold:
        plain[commands[r]["product_id"]] += commands[r]["quantity"]
    want, stock, due = {}, {i: p["stock"] for i, p in products.items()}, {}
    for r in sorted((c for c in commands.values() if c["kind"] == "sale"), key=lambda c: (c["ts"], c["request_id"])):
        i, q = r["product_id"], r["quantity"]
        if i not in products or q is None or q < 1 or stock[i] is None or products[i]["price"] is None:
            continue
        row = want.setdefault(i, [0, 0, 0, 0])
        if i in due and due[i][0] <= r["ts"]:
            stock[i] += due.pop(i)[1]
        if stock[i] >= q:
            stock[i], row[2] = stock[i] - q, row[2] + q
        else:
            row[3] += q
        minimum = products[i]["min"]
        if minimum is not None and stock[i] <= minimum and i not in due:
            units = next(n for n in range(50, 10**9, 50) if stock[i] + n > minimum)
            due[i] = (r["ts"] + dt.timedelta(days=7), units)
            row[0], row[1] = row[0] + 1, row[1] + units
    got = {i: list(r)[1:] for i, r in by(ledger.simulate_restocking(spark, folder), "product_id").items()}
    assert got == {i: [*row, row[2] - plain[i]] for i, row in want.items()}


def test_merge_duplicate_products(spark, folder):
    plain = lambda text: " ".join(unicodedata.normalize("NFC", (text or "").lower()).split())
    products = rows(folder, "products")
    brands = defaultdict(set)
    for p in products:
        brands[plain(p["name"])].add(plain(p["brand"]))
    groups = defaultdict(list)
    for p in products:
        name, brand = plain(p["name"]), plain(p["brand"])
        others = brands[name] - {""}
        if not brand and len(others) == 1:
            (brand,) = others
        groups[(name, brand) if name and (brand or not others) else p["id"]].append(p)
    root = new_ledger(spark)
    got = by(ledger.merge_duplicate_products(spark, folder, ledger=root), "id")
    assert len(got) == len(groups)
    for group in groups.values():
        last, stock = group[-1], [p["quantity"] for p in group if p["quantity"] is not None]
        row = got[last["id"]]
        branded = [p["brand"] for p in group if plain(p["brand"])]
        assert tuple(row) == (last["id"], last["name"], (branded or [last["brand"]])[-1], sum(stock) if stock else None, last["price"], last["min_stock_level"], [p["id"] for p in group])
    version = newest(spark, root)
    assert jobs.profit_and_loss(spark, version).first() == jobs.profit_and_loss(spark, folder).first()
    gone = {p["id"] for p in products} - set(got)
    for name in ("sale_records", "deliveries"):
        assert not gone & {r[0] for r in version.read(spark, name).select("product_id").distinct().collect()}
    assert duplicates.merged_products(version.read(spark, "products")).where("size(merged_ids) > 1").isEmpty()


def test_made_up_duplicates_merge(spark):
    entries = [(1, "Café  Rub", None, 1), (2, " café rub", "Ä", None), (3, "CAFÉ RUB", "ä ", 4), (4, "Other", "X", 1), (5, "other", "Y", 1), (6, "OTHER", " ", 1), (7, " ", "X", 1), (8, "", "X", 1)]
    products = spark.createDataFrame([(i, n, b, q, None, None) for i, n, b, q in entries], read_table(spark, data_dir("sf0.001"), "products").schema)
    got = by(duplicates.merged_products(products), "id")
    assert {i: r["merged_ids"] for i, r in got.items()} == {3: [1, 2, 3], **{i: [i] for i in (4, 5, 6, 7, 8)}}
    assert (got[3]["quantity"], got[3]["brand"]) == (5, "ä ")


def test_forecast_beats_the_last_four_weeks(spark):
    folder = data_dir("sf0.001")
    sales = read_table(spark, folder, "sale_records")
    last = sales.selectExpr("max(to_date(sale_date))").first()[0]
    units = [defaultdict(int), defaultdict(int)]
    for s in rows(folder, "sale_records"):
        age = (last - s["sale_date"].date()).days // 28
        if age < 2:
            units[age][s["product_id"]] += s["quantity"] or 0
    got = by(jobs.forecast_demand(spark, folder), "product_id")
    assert all(r["actual_units"] == units[0][i] and 0 <= r["forecast_units"] < math.inf and 0 <= r["backtest_units"] < math.inf for i, r in got.items())
    error = sum((r["backtest_units"] - r["actual_units"]) ** 2 for r in got.values())
    assert error <= sum((units[1][i] - units[0][i]) ** 2 for i in got)


def test_close_months(spark, folder):
    products, stored, commands = model.load(folder)
    months = defaultdict(dict)
    for r, c in commands.items():
        months[c["ingested_at"].date().replace(day=1)][r] = c
    sales, deliveries = rows(folder, "sale_records"), {d["id"]: d for d in rows(folder, "deliveries")}
    revenue = sum(s["total_price"] or 0 for s in sales)
    cost = lambda d: (d["cost_price"] or 0) * (d["quantity"] or 0)
    want = {}
    for month in sorted(months):
        outcome, stock = model.replay(products, stored, months[month])
        for r, (_, product, _, reason, _) in outcome.items():
            c = months[month][r]
            if reason == "sold":
                revenue += products[product]["price"] * c["quantity"]
            elif reason in ("received", "scheduled"):
                deliveries[c["delivery_id"]] = {"product_id": product, "quantity": c["quantity"], "cost_price": c["cost"], "status": reason.capitalize()}
        for r, out in outcome.items():
            if out[3] == "confirmed":
                deliveries[months[month][r]["delivery_id"]]["status"] = "Received"
        stored = {i: {k: d[k] for k in ("product_id", "quantity", "status")} for i, d in deliveries.items()}
        for i, p in products.items():
            p["stock"] = stock[i]
        expenses = sum(map(cost, deliveries.values()))
        low = sum(p["stock"] is not None and p["min"] is not None and p["stock"] <= p["min"] for p in products.values())
        pending = sum(d["status"] == "Scheduled" and d["product_id"] in products for d in deliveries.values())
        sold = sum(out[3] == "sold" for out in outcome.values())
        want[month] = (month, sold, revenue, expenses, revenue - expenses, low, pending)
    got = {m: tuple(r) for m, r in by(ledger.close_months(spark, folder), "month").items()}
    assert got == want
