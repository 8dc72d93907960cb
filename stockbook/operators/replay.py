"""Replay sales, receipts, schedules and confirmations interleaved in time order.

A delivery funds only sales that come after it, so stock movements of every
kind go through one ordered scan per product. What does not depend on stock is
settled beforehand, in parallel:

* form rules (the first failing reason per request);
* confirmations. Whether a confirmation succeeds depends only on its delivery:
  the first confirmation ordered after the delivery became pending wins (a
  stored 'Scheduled' row is pending from the start; a scheduled request from
  its own position on). That is a first-row window per delivery id over the
  confirmations joined to their delivery; the scan then only adds the
  delivered quantity at the right moment.

The same operator serves batch replay in (ts, request_id) order and streaming
micro-batches in arrival order (ingested_at, ts, request_id), where the stored
tables are the state left by earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.messages import ACCEPTED_REASONS
from ..functions.money import line_product, total
from ..sources.schemas import AMOUNT, MONEY, TOTAL
from .deliveries import confirmed_deliveries_snapshot
from .feeds import distinct_requests
from .sales import REQUEST_ORDER, cents_to_amount, sale_reason_of
from .scan import ADD, KEEP, NULLIFY, SALE, scan_stock

OUTCOME_COLUMNS = ["request_id", "kind", "product_id", "accepted", "reason", "stock_after"]


def _cents(amount) -> F.Column:
    return (amount * 100).cast("bigint")


def _from_cents(cents) -> F.Column:
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def delivery_registry(deliveries: DataFrame, commands: DataFrame, order: list[str]) -> DataFrame:
    """Every delivery a confirmation may name: stored rows and applied receive/schedule requests.

    ``open_from_start`` marks stored 'Scheduled' rows; requested deliveries exist
    from their own position ``d_pos`` on, and are pending only if scheduled.
    """
    stored = deliveries.select(
        F.col("id").alias("delivery_id"),
        F.col("product_id").alias("d_product"),
        F.col("quantity").alias("d_qty"),
        (F.coalesce(F.col("status") == "Scheduled", F.lit(False))).alias("open_from_start"),
        F.lit(True).alias("d_stored"),
        F.lit(False).alias("d_scheduled"),
        F.lit(None).cast(commands.select(F.struct(*order)).schema[0].dataType).alias("d_pos"),
    )
    requested = commands.where(
        F.col("kind").isin("receive", "schedule") & F.col("pre_reason").isNull()
    ).select(
        "delivery_id",
        F.col("product_id").alias("d_product"),
        F.col("quantity").alias("d_qty"),
        F.lit(False).alias("open_from_start"),
        F.lit(False).alias("d_stored"),
        (F.col("kind") == "schedule").alias("d_scheduled"),
        F.struct(*order).alias("d_pos"),
    )
    return stored.unionByName(distinct_requests(requested))


def settle_confirmations(commands: DataFrame, registry: DataFrame, order: list[str]) -> DataFrame:
    """Valid confirmations with their delivery's product, quantity and verdict.

    A confirmation is eligible when its delivery was pending at that moment; the
    first eligible one per delivery wins. It is found as a partly aggregated
    minimum, so many confirmations of one delivery are no large group.
    """
    confirms = distinct_requests(commands.where((F.col("kind") == "confirm") & F.col("pre_reason").isNull()))
    confirms = confirms.withColumn("_pos", F.struct(*order)).drop("product_id", "quantity")
    before = F.coalesce(F.col("d_pos") < F.col("_pos"), F.lit(False))
    eligible = F.col("open_from_start") | (F.col("d_scheduled") & before)
    winners = (
        confirms.select("delivery_id", "_pos")
        .join(registry.select("delivery_id", "open_from_start", "d_scheduled", "d_pos"), "delivery_id")
        .where(eligible)
        .groupBy("delivery_id")
        .agg(F.min("_pos").alias("_won"))
    )
    decided = confirms.join(registry.join(winners, "delivery_id", "left"), "delivery_id", "left")
    exists = F.coalesce(F.col("d_stored"), F.lit(False)) | before
    confirmed = F.coalesce(F.col("_pos") == F.col("_won"), F.lit(False))
    return decided.select(
        *[c for c in confirms.columns if c != "_pos"],
        F.when(exists, F.col("d_product")).alias("product_id"),
        F.when(confirmed, F.col("d_qty")).alias("quantity"),
        F.when(confirmed, F.lit("confirmed")).otherwise(F.lit("not_scheduled")).alias("base_reason"),
        F.when(confirmed & F.col("d_qty").isNull(), F.lit(NULLIFY))
        .when(confirmed, F.lit(ADD))
        .otherwise(F.lit(KEEP))
        .alias("op"),
    )


def delivery_outcomes(commands: DataFrame, deliveries: DataFrame, order: list[str] = REQUEST_ORDER) -> DataFrame:
    """Outcome of every valid receipt, schedule and confirmation, without the stock they lead to.

    Sales never affect these, so no product's requests need to be taken in turn.
    Columns are those of ``replay_details`` that describe a delivery.
    """
    c = F.col
    cmds = commands.where(c("kind") != "sale").withColumn(
        "pre_reason", rules.command_reason(c("kind"), c("delivery_id"), c("quantity"), c("cost_price"))
    )
    columns = ["request_id", "kind", "ts", "actor", "delivery_id", "product_id", "quantity", "reason"]
    made = distinct_requests(cmds.where(c("pre_reason").isNull() & c("kind").isin("receive", "schedule"))).withColumn(
        "reason", F.when(c("kind") == "receive", F.lit("received")).otherwise(F.lit("scheduled"))
    )
    settled = settle_confirmations(cmds, delivery_registry(deliveries, cmds, order), order).withColumnRenamed("base_reason", "reason")
    return made.select(*columns, "cost_price").unionByName(settled.select(*columns, F.lit(None).cast(MONEY).alias("cost_price")))


def concerned(commands: DataFrame, products: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Only those products and deliveries that a few commands can touch or read."""
    named = commands.where(F.col("kind") == "confirm").select(F.col("delivery_id").alias("id")).distinct()
    deliveries = deliveries.join(named, "id", "left_semi")
    ids = commands.select(F.col("product_id").alias("id")).unionByName(deliveries.select(F.col("product_id").alias("id"))).distinct()
    return products.join(ids, "id", "left_semi"), deliveries


def replay_details(commands: DataFrame, products: DataFrame, deliveries: DataFrame, order: list[str] = REQUEST_ORDER) -> DataFrame:
    """Outcome of every distinct command, with the columns the derived reports need.

    Columns: request_id, kind, product_id, accepted, reason, stock_after, the
    order columns, actor, delivery_id, quantity (units moved or asked for),
    cost_price (receipts and schedules) and total_price (admitted sales).
    """
    c = F.col
    cmds = commands.withColumn("pre_reason", rules.command_reason(c("kind"), c("delivery_id"), c("quantity"), c("cost_price")))
    registry = delivery_registry(deliveries, cmds, order)
    confirms = settle_confirmations(cmds, registry, order)

    keep = ["request_id", "kind", *[o for o in order if o != "request_id"], "actor", "delivery_id"]
    moves = cmds.where(c("pre_reason").isNull() & c("kind").isin("sale", "receive", "schedule")).select(
        *keep,
        "product_id",
        "quantity",
        _cents(c("cost_price")).alias("cost_cents"),
        F.when(c("kind") == "receive", F.lit("received")).when(c("kind") == "schedule", F.lit("scheduled")).alias("base_reason"),
        F.when(c("kind") == "sale", F.lit(SALE)).when(c("kind") == "receive", F.lit(ADD)).otherwise(F.lit(KEEP)).alias("op"),
    )
    confirm_moves = confirms.select(
        *keep, "product_id", "quantity", F.lit(None).cast("bigint").alias("cost_cents"), "base_reason", "op"
    )
    every = moves.unionByName(confirm_moves).withColumn("qty", c("quantity"))
    scanned = scan_stock(every.where(c("product_id").isNotNull()), products, order).withColumn(
        "reason", F.coalesce(c("base_reason"), sale_reason_of(c("scan_code")))
    )
    unkeyed = distinct_requests(every.where(c("product_id").isNull())).select(
        *every.columns,
        F.lit(None).cast("byte").alias("scan_code"),
        F.lit(None).cast("bigint").alias("stock_after"),
        F.lit(None).cast("bigint").alias("stock_seen"),
        F.lit(None).cast("bigint").alias("unit_cents"),
        F.coalesce(c("base_reason"), F.lit("not_found")).alias("reason"),
    )
    invalid = distinct_requests(cmds.where(c("pre_reason").isNotNull())).select(
        *keep,
        "product_id",
        "quantity",
        _cents(c("cost_price")).alias("cost_cents"),
        F.lit(None).cast("byte").alias("scan_code"),
        F.lit(None).cast("bigint").alias("stock_after"),
        F.lit(None).cast("bigint").alias("stock_seen"),
        F.lit(None).cast("bigint").alias("unit_cents"),
        c("pre_reason").alias("reason"),
    )
    columns = [*keep, "product_id", "quantity", "cost_cents", "stock_after", "stock_seen", "unit_cents", "reason"]
    both = scanned.select(*columns).unionByName(unkeyed.select(*columns)).unionByName(invalid.select(*columns))
    return both.select(
        *keep,
        "product_id",
        c("reason").isin(*ACCEPTED_REASONS).alias("accepted"),
        "reason",
        "stock_after",
        "stock_seen",
        "quantity",
        _from_cents(c("cost_cents")).alias("cost_price"),
        F.when(c("reason") == "sold", cents_to_amount(c("unit_cents"), c("quantity"))).cast(AMOUNT).alias("total_price"),
    )


def replay_ledger(details: DataFrame) -> DataFrame:
    return details.select(*OUTCOME_COLUMNS)


# Reasons of requests that reached a product's stock in the scan.
SCANNED_REASONS = ("sold", "insufficient_stock", "invalid_product", "received", "scheduled", "confirmed", "not_scheduled")


def acted(details: DataFrame) -> DataFrame:
    """Requests that acted on a product in the replay (product known or not)."""
    return details.where(F.col("reason").isin(*SCANNED_REASONS) & F.col("product_id").isNotNull())


def closing_stock(details: DataFrame, products: DataFrame, order: list[str] = REQUEST_ORDER) -> DataFrame:
    """Per product: opening, sold and received units, and closing stock with its low flag.

    The closing stock is the stock after the product's last scanned request,
    found by a grouped maximum over the order keys (partial aggregation, no
    per-product window).
    """
    c = F.col
    per_id = acted(details).groupBy(c("product_id").alias("id")).agg(
        F.sum(F.when(c("reason") == "sold", c("quantity"))).alias("sold_units"),
        F.sum(F.when(c("reason").isin("received", "confirmed"), c("quantity"))).alias("received_units"),
        F.max(F.struct(*[c(o) for o in order], c("stock_seen").alias("s"))).getField("s").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    closing = F.when(c("_n").isNull(), c("quantity")).otherwise(c("_last"))
    return products.join(per_id, "id", "left").select(
        c("id").alias("product_id"),
        c("quantity").alias("opening_stock"),
        F.coalesce(c("sold_units"), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(c("received_units"), F.lit(0)).cast("bigint").alias("received_units"),
        closing.alias("closing_stock"),
        F.coalesce(closing <= c("min_stock_level"), F.lit(False)).alias("low"),
    )


def daily_closing_stock(details: DataFrame, products: DataFrame, order: list[str] = REQUEST_ORDER) -> DataFrame:
    """Per known product and calendar day with replayed requests: units moved and stock at day end."""
    c = F.col
    known = products.select(F.col("id").alias("product_id"))
    per_day = (
        acted(details)
        .groupBy("product_id", F.to_date("ts").alias("day"))
        .agg(
            F.sum(F.when(c("reason") == "sold", c("quantity"))).alias("sold_units"),
            F.sum(F.when(c("reason").isin("received", "confirmed"), c("quantity"))).alias("received_units"),
            F.max(F.struct(*[c(o) for o in order], c("stock_seen").alias("s"))).getField("s").alias("closing_stock"),
        )
    )
    return per_day.join(known, "product_id", "left_semi").select(
        "product_id",
        "day",
        F.coalesce(c("sold_units"), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(c("received_units"), F.lit(0)).cast("bigint").alias("received_units"),
        "closing_stock",
    )


def products_after_replay(closing: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogue with stock replaced by the replay's closing stock."""
    return products.join(
        closing.select(F.col("product_id").alias("id"), F.col("closing_stock")), "id", "left"
    ).select("id", "name", "brand", F.col("closing_stock").alias("quantity"), "price", "min_stock_level")


def stock_moves(details: DataFrame) -> DataFrame:
    """Requests that changed a stock, with the units that it ``moved`` by; null after a delivery of unknown size."""
    c = F.col
    units = F.when(c("reason") == "sold", -c("quantity")).otherwise(c("quantity"))
    return details.where(c("reason").isin("sold", "received", "confirmed") & c("product_id").isNotNull()).withColumn("moved", units)


def products_touched(details: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue rows whose stock the replay may have changed, with their closing stock."""
    moves = stock_moves(details).groupBy(F.col("product_id").alias("id")).agg(F.sum("moved").alias("_moved"), F.count_if(F.col("moved").isNull()).alias("_unknown"))
    closing = F.when(F.col("_unknown") == 0, F.col("quantity") + F.col("_moved"))
    return products.join(moves, "id").withColumn("quantity", closing).select(*products.columns)


def low_stock_alerts(details: DataFrame, products: DataFrame) -> DataFrame:
    """Requests that took a product's stock from above its minimum to at or under it."""
    c = F.col
    levels = products.select(c("id").alias("product_id"), "min_stock_level")
    fell = stock_moves(details).where(c("moved") < 0).join(levels, "product_id")
    return fell.where((c("stock_seen") <= c("min_stock_level")) & (c("stock_seen") - c("moved") > c("min_stock_level"))).select(
        "request_id", "product_id", c("stock_seen").alias("stock_after"), "min_stock_level"
    )


def profit_and_loss_after_replay(details: DataFrame, sale_records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Revenue and expenses of the stored ledgers plus what the replay added, in one aggregation."""
    c = F.col
    none = F.lit(None).cast(TOTAL)
    parts = (
        sale_records.select(c("total_price").cast(TOTAL).alias("rev"), none.alias("exp"))
        .unionByName(deliveries.select(none.alias("rev"), line_product(c("cost_price"), c("quantity")).cast(TOTAL).alias("exp")))
        .unionByName(
            details.where(c("reason").isin("sold", "received", "scheduled")).select(
                F.when(c("reason") == "sold", c("total_price")).cast(TOTAL).alias("rev"),
                F.when(c("reason") != "sold", line_product(c("cost_price"), c("quantity"))).cast(TOTAL).alias("exp"),
            )
        )
    )
    sums = parts.agg(total(c("rev")).alias("revenue"), total(c("exp")).alias("expenses"))
    return sums.select("revenue", "expenses", (c("revenue") - c("expenses")).cast(TOTAL).alias("profit"))


def open_deliveries_after_replay(details: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries still pending after the replay: stored 'Scheduled' rows and new schedules, unconfirmed."""
    c = F.col
    taken = details.where(c("reason") == "confirmed").select(c("delivery_id").alias("id")).distinct()
    stored = deliveries.where(c("status") == "Scheduled").select(
        "id", "product_id", "quantity", "delivery_date", c("attendee_name").alias("scheduler"), "cost_price"
    )
    scheduled = details.where(c("reason") == "scheduled").select(
        c("delivery_id").alias("id"),
        "product_id",
        "quantity",
        c("ts").alias("delivery_date"),
        c("actor").alias("scheduler"),
        "cost_price",
    )
    return stored.unionByName(scheduled).join(taken, "id", "left_anti")


def _made(details: DataFrame) -> DataFrame:
    """Ledger rows of new receipts and schedules, under their delivery ids."""
    c = F.col
    return details.where(c("reason").isin("received", "scheduled")).select(
        c("delivery_id").alias("id"),
        "product_id",
        "quantity",
        c("ts").alias("delivery_date"),
        c("actor").alias("attendee_name"),
        F.when(c("reason") == "received", F.lit("Received")).otherwise(F.lit("Scheduled")).alias("status"),
        "cost_price",
    )


def _confirmed(details: DataFrame) -> DataFrame:
    return details.where(F.col("reason") == "confirmed").select("delivery_id", "actor", F.lit(True).alias("accepted"))


def deliveries_after_replay(details: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The deliveries ledger after the replay: new receipts and schedules appended under
    their delivery ids, and confirmed deliveries marked 'Received' under the confirming actor."""
    return confirmed_deliveries_snapshot(deliveries.unionByName(_made(details)), _confirmed(details))


def deliveries_touched(details: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Those rows of ``deliveries_after_replay`` that are new or confirmed."""
    confirmed = _confirmed(details)
    stored = deliveries.join(confirmed.select(F.col("delivery_id").alias("id")), "id", "left_semi")
    return confirmed_deliveries_snapshot(stored.unionByName(_made(details)), confirmed)


# Every distinct command with its outcome: form rules, confirmations settled by
# a first-row window per delivery, then a recursive walk over each known
# product's requests in (ts, request_id) order.
def _replay_walk(arrival: bool) -> str:
    """The outcome CTE of a replay in (ts, request_id) order, or in arrival order."""
    if arrival:
        order = "ingested_at, ts, request_id"
        before = (
            "COALESCE(reg.d_ing < c.ingested_at OR (reg.d_ing = c.ingested_at AND (reg.d_ts < c.ts "
            "OR (reg.d_ts = c.ts AND reg.d_rid < c.request_id))), false)"
        )
    else:
        order = "ts, request_id"
        before = "COALESCE(reg.d_ts < c.ts OR (reg.d_ts = c.ts AND reg.d_rid < c.request_id), false)"
    ev_order = ", ".join(f"ev.{c.strip()}" for c in order.split(","))
    return """
WITH RECURSIVE cmd AS (
  SELECT DISTINCT * FROM (
    SELECT request_id, 'sale' AS kind, ts, ingested_at, actor, product_id, CAST(NULL AS BIGINT) AS delivery_id, quantity,
           CAST(NULL AS DECIMAL(12,2)) AS cost_price
    FROM sale_requests
    UNION ALL
    SELECT request_id, kind, ts, ingested_at, actor, product_id, delivery_id, quantity, cost_price FROM delivery_requests
    UNION ALL
    SELECT request_id, 'confirm', ts, ingested_at, actor, CAST(NULL AS BIGINT), delivery_id, CAST(NULL AS BIGINT),
           CAST(NULL AS DECIMAL(12,2))
    FROM confirmations
  )
), c AS (
  SELECT *,
         CASE WHEN kind = 'sale' THEN CASE WHEN quantity IS NULL OR quantity < 1 THEN 'invalid_quantity' END
              WHEN kind = 'confirm' THEN CASE WHEN delivery_id IS NULL THEN 'missing_field' END
              WHEN kind IS NULL OR kind NOT IN ('receive', 'schedule') THEN 'invalid_kind'
              WHEN quantity IS NULL OR quantity < 1 THEN 'invalid_quantity'
              WHEN cost_price IS NULL OR cost_price < 0 THEN 'invalid_cost' END AS pre
  FROM cmd
), reg AS (
  SELECT id AS delivery_id, product_id AS d_product, quantity AS d_qty, COALESCE(status = 'Scheduled', false) AS open0,
         true AS stored, false AS sched, CAST(NULL AS TIMESTAMP) AS d_ing, CAST(NULL AS TIMESTAMP) AS d_ts, CAST(NULL AS BIGINT) AS d_rid
  FROM deliveries
  UNION ALL
  SELECT delivery_id, product_id, quantity, false, false, kind = 'schedule', ingested_at, ts, request_id
  FROM c WHERE pre IS NULL AND kind IN ('receive', 'schedule')
), conf AS (
  SELECT c.request_id, c.ts, c.ingested_at, c.delivery_id, reg.d_product, reg.d_qty, reg.open0, reg.stored, reg.sched,
         {before} AS before
  FROM c LEFT JOIN reg USING (delivery_id)
  WHERE c.kind = 'confirm' AND c.pre IS NULL
), conf3 AS (
  SELECT *, COALESCE(stored, false) OR before AS exists_now,
         COALESCE(open0, false) OR (COALESCE(sched, false) AND before) AS eligible
  FROM conf
), conf4 AS (
  SELECT *, eligible AND row_number() OVER (PARTITION BY delivery_id, eligible ORDER BY {order}) = 1 AS won
  FROM conf3
), ev AS (
  SELECT request_id, ts, ingested_at, product_id, quantity AS qty, cost_price,
         CASE kind WHEN 'sale' THEN 'sale' WHEN 'receive' THEN 'add' ELSE 'keep' END AS op,
         CASE kind WHEN 'receive' THEN 'received' WHEN 'schedule' THEN 'scheduled' END AS base
  FROM c WHERE pre IS NULL AND kind IN ('sale', 'receive', 'schedule')
  UNION ALL
  SELECT request_id, ts, ingested_at, CASE WHEN exists_now THEN d_product END, CASE WHEN won THEN d_qty END, CAST(NULL AS DECIMAL(12,2)),
         CASE WHEN won AND d_qty IS NULL THEN 'nullify' WHEN won THEN 'add' ELSE 'keep' END,
         CASE WHEN won THEN 'confirmed' ELSE 'not_scheduled' END
  FROM conf4
), m AS MATERIALIZED (
  SELECT ev.*, row_number() OVER (PARTITION BY ev.product_id ORDER BY {ev_order}) AS rn
  FROM ev JOIN products p ON ev.product_id = p.id
), w(product_id, rn, request_id, stock, priced, code) AS (
  SELECT id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), quantity, price IS NOT NULL, CAST(NULL AS VARCHAR) FROM products
  UNION ALL
  SELECT w.product_id, m.rn, m.request_id,
         CASE WHEN m.op = 'sale' THEN CASE WHEN w.stock IS NOT NULL AND w.priced AND w.stock >= m.qty
                                           THEN w.stock - m.qty ELSE w.stock END
              WHEN m.op = 'add' THEN w.stock + m.qty
              WHEN m.op = 'nullify' THEN NULL
              ELSE w.stock END,
         w.priced,
         CASE WHEN m.op <> 'sale' THEN m.base
              WHEN w.stock IS NULL OR NOT w.priced THEN 'invalid_product'
              WHEN w.stock >= m.qty THEN 'sold' ELSE 'insufficient_stock' END
  FROM w JOIN m ON m.product_id = w.product_id AND m.rn = w.rn + 1
), outcome AS (
  SELECT c.request_id, c.kind, c.ts, c.actor, c.delivery_id,
         CASE WHEN c.kind = 'confirm' THEN ev.product_id ELSE c.product_id END AS product_id,
         COALESCE(c.pre, w.code, ev.base, 'not_found') AS reason,
         CASE WHEN w.code IS NOT NULL AND w.code <> 'invalid_product' THEN w.stock END AS stock_after,
         w.stock AS stock_seen, w.rn, ev.qty, ev.cost_price
  FROM c LEFT JOIN ev USING (request_id) LEFT JOIN w ON w.request_id = c.request_id AND w.rn > 0
)
""".replace("{order}", order).replace("{before}", before).replace("{ev_order}", ev_order)


_REPLAY_WALK = _replay_walk(arrival=False)

REPLAY_LEDGER_SQL = _REPLAY_WALK + """
SELECT request_id, kind, product_id, reason IN ('sold', 'received', 'scheduled', 'confirmed') AS accepted,
       reason, stock_after
FROM outcome
"""

_CLOSING = """,
per AS (
  SELECT product_id, SUM(CASE WHEN reason = 'sold' THEN qty END) AS sold,
         SUM(CASE WHEN reason IN ('received', 'confirmed') THEN qty END) AS recv, COUNT(*) AS n
  FROM outcome WHERE rn IS NOT NULL GROUP BY product_id
), lastrow AS (
  SELECT product_id, stock_seen FROM (
    SELECT product_id, stock_seen, row_number() OVER (PARTITION BY product_id ORDER BY rn DESC) AS k
    FROM outcome WHERE rn IS NOT NULL
  ) WHERE k = 1
), closing AS (
  SELECT p.id AS product_id, p.quantity AS opening_stock,
         CAST(COALESCE(per.sold, 0) AS BIGINT) AS sold_units,
         CAST(COALESCE(per.recv, 0) AS BIGINT) AS received_units,
         CASE WHEN per.n IS NULL THEN p.quantity ELSE l.stock_seen END AS closing_stock, p.min_stock_level
  FROM products p LEFT JOIN per ON per.product_id = p.id LEFT JOIN lastrow l ON l.product_id = p.id
)
"""

CLOSING_STOCK_SQL = _REPLAY_WALK + _CLOSING + """
SELECT product_id, opening_stock, sold_units, received_units, closing_stock,
       COALESCE(closing_stock <= min_stock_level, false) AS low
FROM closing
"""

LOW_STOCK_AFTER_REPLAY_SQL = _REPLAY_WALK + _CLOSING + """
SELECT p.id, p.name, p.brand, c.closing_stock AS quantity, p.price, p.min_stock_level
FROM products p JOIN closing c ON c.product_id = p.id
WHERE c.closing_stock <= p.min_stock_level
"""

DAILY_CLOSING_STOCK_SQL = _REPLAY_WALK + """,
days AS (
  SELECT product_id, CAST(ts AS DATE) AS day, reason, qty, stock_seen,
         row_number() OVER (PARTITION BY product_id, CAST(ts AS DATE) ORDER BY rn DESC) AS k
  FROM outcome WHERE rn IS NOT NULL
)
SELECT product_id, day,
       CAST(COALESCE(SUM(CASE WHEN reason = 'sold' THEN qty END), 0) AS BIGINT) AS sold_units,
       CAST(COALESCE(SUM(CASE WHEN reason IN ('received', 'confirmed') THEN qty END), 0) AS BIGINT) AS received_units,
       MAX(CASE WHEN k = 1 THEN stock_seen END) AS closing_stock
FROM days GROUP BY product_id, day
"""

PROFIT_AND_LOSS_AFTER_REPLAY_SQL = _REPLAY_WALK + """,
r AS (
  SELECT (SELECT COALESCE(SUM(total_price), 0) FROM sale_records)
         + (SELECT COALESCE(SUM(CAST(p.price * o.qty AS DECIMAL(18,2))), 0)
            FROM outcome o JOIN products p ON o.product_id = p.id WHERE o.reason = 'sold') AS revenue,
         (SELECT COALESCE(SUM(cost_price * quantity), 0) FROM deliveries)
         + (SELECT COALESCE(SUM(CAST(cost_price * qty AS DECIMAL(18,2))), 0)
            FROM outcome WHERE reason IN ('received', 'scheduled')) AS expenses
)
SELECT CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(expenses AS DECIMAL(38,2)) AS expenses,
       CAST(revenue - expenses AS DECIMAL(38,2)) AS profit
FROM r
"""

OPEN_DELIVERIES_AFTER_REPLAY_SQL = _REPLAY_WALK + """,
taken AS (SELECT DISTINCT delivery_id FROM outcome WHERE reason = 'confirmed')
SELECT id, product_id, quantity, delivery_date, attendee_name AS scheduler, cost_price
FROM deliveries WHERE status = 'Scheduled' AND id NOT IN (SELECT delivery_id FROM taken)
UNION ALL
SELECT delivery_id, product_id, qty, ts, actor, cost_price
FROM outcome WHERE reason = 'scheduled' AND delivery_id NOT IN (SELECT delivery_id FROM taken)
"""


STREAM_LEDGER_SQL = _replay_walk(arrival=True) + """
SELECT o.request_id, o.kind, o.product_id, o.reason IN ('sold', 'received', 'scheduled', 'confirmed') AS accepted,
       o.reason, o.stock_after, COALESCE(o.stock_after <= p.min_stock_level, false) AS low_stock
FROM outcome o LEFT JOIN products p ON o.product_id = p.id
"""

STREAM_LOW_STOCK_ALERTS_SQL = _replay_walk(arrival=True) + """
SELECT w1.request_id, w1.product_id, w1.stock AS stock_after, p.min_stock_level
FROM w w1 JOIN w w0 ON w0.product_id = w1.product_id AND w0.rn = w1.rn - 1
JOIN products p ON p.id = w1.product_id
WHERE w1.rn > 0 AND w0.stock > p.min_stock_level AND w1.stock <= p.min_stock_level
"""
