"""Ledger jobs: sell, receive, schedule, confirm, restock and replay.

Every job takes its requests from ``data_dir`` and commits new stock, sales,
deliveries and everything else it writes together, as a version of a ledger (see
``sources.versions``), never over an input. Given a ``ledger``, it builds on the
newest version there; without one it starts from the stored tables of ``data_dir``
and makes a ledger of its own. With a ``batch`` name it is applied once, however
often it runs. The result is what was stored.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import deliveries as dl
from ..operators import baskets, duplicates, feeds, purchasing, replay, reports, restocking, sales
from ..sources.tables import input_digest, new_output_dir, read_table, table_path, work_root, write_table
from ..sources.versions import TABLES, Draft, Version, commit, content_digest, newest, of_folder


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.commands_from_feeds(
        _t(spark, data_dir, "sale_requests"), _t(spark, data_dir, "delivery_requests"), _t(spark, data_dir, "confirmations")
    )


def _apply(spark: SparkSession, job: str, data_dir: str, build, ledger: str | None, batch: str | None, inputs: str | None = None) -> Version:
    """Run ``build`` on the newest version of the ledger, or on the stored tables, and commit the next version."""
    before = (newest(spark, ledger) if ledger else None) or of_folder(data_dir)
    return commit(spark, ledger or new_output_dir(spark, job), build, before, batch, inputs)


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.lookup_products(_t(spark, data_dir, "sale_requests"), _t(spark, data_dir, "products"))


def _sell(draft: Draft, requests: DataFrame) -> DataFrame:
    """Decide every sale request, lower the stock and append the new sales, each beside its request id."""
    outcome = draft.write("sale_outcomes", sales.sale_outcomes(requests, draft.read("products")))
    draft.replace("products", sales.closing_stock_after_sales(draft.read("products"), outcome))
    draft.append("sale_records", sales.append_sale_rows(outcome.where(F.col("accepted")), draft.read("sale_records")))
    return outcome


def record_sales(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    """Admit or reject every sale request."""
    version = _apply(spark, "record_sales", data_dir, lambda draft: _sell(draft, _t(spark, data_dir, "sale_requests")), ledger, batch)
    return sales.record_sales(spark.read.parquet(f"{version.folder}/sale_outcomes"))


def append_sale_rows(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    """Sell, and return the rows that the sales ledger gained."""
    version = _apply(spark, "append_sale_rows", data_dir, lambda draft: _sell(draft, _t(spark, data_dir, "sale_requests")), ledger, batch)
    return spark.read.parquet(f"{version.folder}/sale_records_appended")


def ledger_of(spark: SparkSession, job: str, data_dir: str) -> str:
    """The ledger that a daily job keeps for a data folder; ``newest`` finds what it committed last."""
    return f"{work_root(spark)}/stockbook/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:20]}"


def _publish_day(spark: SparkSession, job: str, data_dir: str, build, requests: list[str], state: list[str], ledger: str | None) -> Version:
    """Commit a day's requests once.

    In a ledger of the caller's, the day builds on the newest version and is known by
    its requests. In the job's own it starts from the stored tables and is known by
    those too, so that a change in any of them gives a new result.
    """
    names = requests if ledger else requests + state
    day = content_digest({name: _t(spark, data_dir, name) for name in names})
    before = (newest(spark, ledger) if ledger else None) or of_folder(data_dir)
    return commit(spark, ledger or ledger_of(spark, job, data_dir), build, before, day)


def publish_sales_day(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Sell the day's requests, commit stock and sales together and read the complete sales ledger back."""
    version = _publish_day(
        spark, "publish_sales_day", data_dir, lambda draft: _sell(draft, _t(spark, data_dir, "sale_requests")),
        ["sale_requests"], ["products", "sale_records"], ledger,
    )
    return version.read(spark, "sale_records")


def publish_deliveries_day(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Receive, schedule and confirm the day's deliveries, commit them with the stock and read the deliveries ledger back."""

    def build(draft: Draft) -> None:
        commands = feeds.delivery_commands(_t(spark, data_dir, "delivery_requests"), _t(spark, data_dir, "confirmations"))
        draft.write("quarantine", feeds.invalid_commands(commands))
        outcome = draft.write("delivery_outcomes", replay.delivery_outcomes(commands, draft.read("deliveries")))
        draft.replace("deliveries", replay.deliveries_after_replay(outcome, draft.read("deliveries")))
        moved = outcome.where(F.col("reason").isin("received", "confirmed")).select("product_id", "quantity")
        draft.replace("products", dl.add_stock(draft.read("products"), moved))

    version = _publish_day(
        spark, "publish_deliveries_day", data_dir, build, ["delivery_requests", "confirmations"], ["deliveries", "products"], ledger
    )
    return version.read(spark, "deliveries")


def checkout_carts(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    """Check out every cart; failed lines are written out for retry."""

    def build(draft: Draft) -> None:
        draft.write("failed_lines", _sell(draft, _t(spark, data_dir, "sale_requests")).where(~F.col("accepted")))

    version = _apply(spark, "checkout_carts", data_dir, build, ledger, batch)
    return sales.checkout_carts(spark.read.parquet(f"{version.folder}/sale_outcomes"), version.read(spark, "products"))


def _sell_lines(draft: Draft, lines: DataFrame) -> DataFrame:
    """Sell cart lines chosen by name; returns those that failed."""
    outcome = draft.write("line_outcomes", sales.sell_named_lines(lines, draft.read("products")))
    draft.replace("products", sales.closing_stock_after_sales(draft.read("products"), outcome))
    draft.append("sale_records", sales.append_sale_rows(outcome.where(F.col("accepted")), draft.read("sale_records")))
    return outcome.where(~F.col("accepted")).select(*lines.columns)


def sell_named_carts(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Sell carts filled by product name; failed lines stay in the ledger, open for ``retry_failed_lines``."""
    build = lambda draft: draft.append("failed_cart_lines", _sell_lines(draft, _t(spark, data_dir, "cart_lines")))
    version = _publish_day(spark, "sell_named_carts", data_dir, build, ["cart_lines"], ["products"], ledger)
    return sales.named_carts(spark.read.parquet(f"{version.folder}/line_outcomes"))


def retry_failed_lines(spark: SparkSession, ledger: str) -> DataFrame:
    """Try the open cart lines of a ledger once more, on the stock there is now; lines that sell are open no longer."""
    build = lambda draft: draft.replace("failed_cart_lines", _sell_lines(draft, draft.read("failed_cart_lines")))
    version = commit(spark, ledger, build, newest(spark, ledger))
    return sales.named_carts(spark.read.parquet(f"{version.folder}/line_outcomes"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy in one cart, over the sale requests that stock allows."""
    outcome = sales.sale_outcomes(_t(spark, data_dir, "sale_requests"), _t(spark, data_dir, "products"))
    sold = outcome.where(F.col("accepted")).select("cart_id", "product_id")
    return baskets.bought_together(_stored(spark, sold, f"{new_output_dir(spark, 'bought_together')}/sold"))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from scheduling to confirming, per product."""
    deliveries = _t(spark, data_dir, "deliveries")
    commands = feeds.delivery_commands(_t(spark, data_dir, "delivery_requests"), _t(spark, data_dir, "confirmations"))
    outcomes = _stored(spark, replay.delivery_outcomes(commands, deliveries), f"{new_output_dir(spark, 'delivery_lead_times')}/outcomes")
    return purchasing.delivery_lead_times(outcomes, deliveries, _t(spark, data_dir, "products"))


def low_stock_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each product stayed low during the replay, and which sales were lost meanwhile."""
    return restocking.low_stock_periods(_replay(spark, data_dir, new_output_dir(spark, "low_stock_periods")), _t(spark, data_dir, "products"))


def simulate_restocking(spark: SparkSession, data_dir: str) -> DataFrame:
    return restocking.simulate_restocking(_t(spark, data_dir, "sale_requests"), _t(spark, data_dir, "products"))


def merge_duplicate_products(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    """Merge entries that are one product, and give their sales and deliveries the id that remains."""

    def build(draft: Draft) -> None:
        merged = draft.write("merged_products", duplicates.merged_products(draft.read("products")))
        draft.replace("products", merged.drop("merged_ids"))
        for name in ("sale_records", "deliveries"):
            draft.change(name, duplicates.under_remaining_ids(draft.read(name), merged))

    return spark.read.parquet(f"{_apply(spark, 'merge_duplicate_products', data_dir, build, ledger, batch).folder}/merged_products")


def unmet_demand_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    products = _t(spark, data_dir, "products")
    outcome = sales.sale_outcomes(_t(spark, data_dir, "sale_requests"), products)
    return sales.unmet_demand_by_product(outcome, products)


def receive_stock(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    """Apply direct receipts: more stock, a 'Received' delivery for each, and the rejects with their reasons."""

    def build(draft: Draft) -> None:
        requests = _t(spark, data_dir, "delivery_requests")
        products, received = dl.receive_stock(requests, draft.read("products"))
        draft.append("deliveries", received)
        draft.write("rejected_requests", dl.invalid_delivery_requests(requests))
        draft.replace("products", products)

    return _apply(spark, "receive_stock", data_dir, build, ledger, batch).read(spark, "products")


def schedule_deliveries(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    """Add the scheduled deliveries to the ledger and return them."""
    build = lambda draft: draft.append("deliveries", dl.schedule_deliveries(_t(spark, data_dir, "delivery_requests")))
    version = _apply(spark, "schedule_deliveries", data_dir, build, ledger, batch)
    return spark.read.parquet(f"{version.folder}/deliveries_appended")


def _confirm(spark: SparkSession, job: str, data_dir: str, ledger: str | None, batch: str | None) -> Version:
    def build(draft: Draft) -> None:
        decided = draft.write("confirmations", dl.confirm_deliveries(_t(spark, data_dir, "confirmations"), draft.read("deliveries")))
        draft.replace("deliveries", dl.confirmed_deliveries_snapshot(draft.read("deliveries"), decided))
        added = decided.where(F.col("accepted")).select("product_id", F.col("quantity_added").alias("quantity"))
        draft.replace("products", dl.add_stock(draft.read("products"), added))

    return _apply(spark, job, data_dir, build, ledger, batch)


def confirm_deliveries(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    """Confirm scheduled deliveries: they read 'Received' and their units reach the stock."""
    version = _confirm(spark, "confirm_deliveries", data_dir, ledger, batch)
    return spark.read.parquet(f"{version.folder}/confirmations").drop("actor", *sales.REQUEST_ORDER[:-1])


def confirmed_deliveries_snapshot(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    return _confirm(spark, "confirmed_deliveries_snapshot", data_dir, ledger, batch).read(spark, "deliveries")


def _restock(spark: SparkSession, job: str, data_dir: str, ledger: str | None, batch: str | None) -> str:
    """Validate restock forms, schedule accepted ones and write their messages to the outbox; nothing is sent."""

    def build(draft: Draft) -> None:
        decided = draft.write("restock_outcomes", dl.restock_outcomes(_t(spark, data_dir, "restock_requests"), draft.read("products")))
        draft.append("deliveries", dl.restock_deliveries(decided))
        draft.write("outbox", dl.supplier_messages(decided))

    return _apply(spark, job, data_dir, build, ledger, batch).folder


def request_restock(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    return dl.request_restock(spark.read.parquet(f"{_restock(spark, 'request_restock', data_dir, ledger, batch)}/restock_outcomes"))


def supplier_messages(spark: SparkSession, data_dir: str, ledger: str | None = None, batch: str | None = None) -> DataFrame:
    return spark.read.parquet(f"{_restock(spark, 'supplier_messages', data_dir, ledger, batch)}/outbox")


def merge_request_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "merge_request_feeds")
    return _stored(spark, feeds.distinct_requests(_commands(spark, data_dir)), f"{out}/commands")


def _replay(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    details = replay.replay_details(_commands(spark, data_dir), _t(spark, data_dir, "products"), _t(spark, data_dir, "deliveries"))
    return _stored(spark, details, f"{out}/replay_details")


def replay_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.replay_ledger(_replay(spark, data_dir, new_output_dir(spark, "replay_ledger")))


def closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    details = _replay(spark, data_dir, new_output_dir(spark, "closing_stock"))
    return replay.closing_stock(details, _t(spark, data_dir, "products"))


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    details = _replay(spark, data_dir, new_output_dir(spark, "daily_closing_stock"))
    return replay.daily_closing_stock(details, _t(spark, data_dir, "products"))


def low_stock_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    products = _t(spark, data_dir, "products")
    details = _replay(spark, data_dir, new_output_dir(spark, "low_stock_after_replay"))
    return reports.low_stock(replay.products_after_replay(replay.closing_stock(details, products), products))


def profit_and_loss_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    details = _replay(spark, data_dir, new_output_dir(spark, "profit_and_loss_after_replay"))
    return replay.profit_and_loss_after_replay(details, _t(spark, data_dir, "sale_records"), _t(spark, data_dir, "deliveries"))


def open_deliveries_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    details = _replay(spark, data_dir, new_output_dir(spark, "open_deliveries_after_replay"))
    return replay.open_deliveries_after_replay(details, _t(spark, data_dir, "deliveries"))


def apply_commands(draft: Draft, commands: DataFrame, order: list[str] = sales.REQUEST_ORDER, few: bool = False) -> DataFrame:
    """Replay commands on the draft's tables; write outcomes and rejects, and change only the rows they touch.

    ``few`` tells that they concern a small part of the tables, to which these are cut first.
    """
    c = F.col
    products, deliveries = draft.read("products"), draft.read("deliveries")
    if few:
        products, deliveries = replay.concerned(commands, products, deliveries)
    draft.write("quarantine", feeds.invalid_commands(commands))
    details = draft.write("outcomes", replay.replay_details(commands, products, deliveries, order))
    draft.change("products", replay.products_touched(details, products))
    draft.append("sale_records", sales.append_sale_rows(details.where(c("reason") == "sold"), draft.read("sale_records"), order))
    draft.change("deliveries", replay.deliveries_touched(details, deliveries))
    return details


def apply_request_batch(spark: SparkSession, data_dir: str, batch: str | None = None, ledger: str | None = None) -> DataFrame:
    """The nightly ledger job: validate, de-duplicate and replay the three feeds.

    Its version holds the outcomes and the quarantined requests beside new stock,
    sales and deliveries. Without a ledger, a named batch has one of its own under
    ``<shared folder>/stockbook/batches/<batch>``. Rerunning a named batch after its
    input files have changed is an error.
    """
    inputs = ["sale_requests", "delivery_requests", "confirmations"] + ["products", "deliveries", "sale_records"] * (not ledger)
    digest = input_digest(spark, [table_path(data_dir, name) for name in inputs]) if batch else None
    before = (newest(spark, ledger) if ledger else None) or of_folder(data_dir)
    root = ledger or f"{work_root(spark)}/stockbook/batches/{batch or uuid.uuid4().hex}"
    version = commit(spark, root, lambda draft: apply_commands(draft, _commands(spark, data_dir)), before, batch, digest)
    return replay.replay_ledger(spark.read.parquet(f"{version.folder}/outcomes"))


def close_months(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Apply the feeds month by month of arrival, each on what the last close committed, and report each month's figures.

    Months that are closed already stay as they are, so a stopped run goes on after the last of them.
    """
    commands = _commands(spark, data_dir)
    month = F.trunc("ingested_at", "month")
    if not ledger:
        tables = ("sale_requests", "delivery_requests", "confirmations", *TABLES)
        ledger = f"{ledger_of(spark, 'close_months', data_dir)}/{content_digest({name: _t(spark, data_dir, name) for name in tables})}"
    figures = []
    # A handful of months, whatever the number of requests.
    for (first_day,) in sorted(commands.select(month).distinct().collect()):
        arrived = commands.where(month == F.lit(first_day))
        before = newest(spark, ledger) or of_folder(data_dir)
        version = commit(spark, ledger, lambda draft: apply_commands(draft, arrived), before, f"month {first_day}")
        stock, sold, deliveries = (version.read(spark, name) for name in TABLES)
        outcomes = spark.read.parquet(f"{version.folder}/outcomes")
        figures.append(
            reports.overview_kpis(sold, deliveries, stock).select(
                F.lit(first_day).alias("month"),
                outcomes.where("reason = 'sold'").select(F.count(F.lit(1))).scalar().alias("sold"),
                "revenue",
                "expenses",
                "profit",
                "low_stock_count",
                reports.scheduled_deliveries(deliveries, stock).select(F.count(F.lit(1))).scalar().alias("pending"),
            )
        )
    if not figures:
        return spark.createDataFrame([], "month date, sold bigint, revenue decimal(38,2), expenses decimal(38,2), profit decimal(38,2), low_stock_count bigint, pending bigint")
    return reduce(DataFrame.unionByName, figures)
