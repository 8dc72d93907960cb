"""The ordered stock scan: apply stock movements to each product in request order.

Admitting a sale depends on the stock left by every earlier request for the same
product, and a rejected sale consumes nothing, so a later smaller one can still
succeed. That is a sequential fold per product, not a running sum (a cumulative
window would wrongly reject the later, smaller sale).

Plan: the catalogue joins the event stream as one ``open`` row per product, so a
single hash shuffle on ``product_id`` and a sort within partitions (external,
spills to disk) bring every product's rows together in order, opening row
first. ``mapInArrow`` then walks each partition's Arrow batches once, carrying
only the current product's stock between batches, so memory stays at one batch
however many requests a product has. Within a batch, each product's run of rows
is first tried as one vectorised step: if stock never goes short over the run,
every sale is admitted and stock is a cumulative sum; only short runs and those
where stock runs short are walked row by row. Unknown products are simply those with no
open row. Prices cross into Python as integer cents and never as decimals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, LongType, StructField, StructType

# Event kinds understood by the scan.
OPEN = 0  # the product's opening row: stock, whether it has a price
SALE = 1  # admit if stock >= qty, then deduct
ADD = 2  # add qty to stock (NULL stock stays NULL)
NULLIFY = 3  # a delivery of unknown size arrives: stock becomes NULL
KEEP = 4  # no stock change; report the stock at that moment

# Runs of fewer rows are walked one by one, which takes less time than setting up a step over all of them.
SHORT = 50

# Sale outcomes written by the scan.
SOLD = 1
INSUFFICIENT = 2
NOT_FOUND = 3
INVALID_PRODUCT = 4

SALE_REASONS = {SOLD: "sold", INSUFFICIENT: "insufficient_stock", NOT_FOUND: "not_found", INVALID_PRODUCT: "invalid_product"}

_SCAN_COLUMNS = ["product_id", "op", "qty", "opening", "has_stock", "price_cents", "has_price"]
_DROPPED = _SCAN_COLUMNS[1:]
_RESULTS = [
    ("scan_code", ByteType()),
    ("stock_after", LongType()),
    ("stock_seen", LongType()),
    ("unit_cents", LongType()),
]


class _Product:
    """The scan's state: the product being walked and its stock so far."""

    def __init__(self):
        self.product = None
        self.known = False
        self.stock = None
        self.cents = None
        self.last_request = None

    def start(self, product):
        self.product, self.known, self.stock, self.cents = product, False, None, None


def _walk_rows(st, i, end, ops, qtys, rids, codes, after, seen, units, keep):
    """Row-at-a-time walk of rows [i, end) of one product, for runs where stock runs short."""
    stock = st.stock
    for j in range(i, end):
        if rids[j] == st.last_request:
            # An exact copy of the previous request: applied once only.
            keep[j] = False
            continue
        st.last_request = rids[j]
        op = ops[j]
        if op == SALE:
            q = qtys[j]
            if not st.known:
                codes[j] = NOT_FOUND
            elif stock is None or st.cents is None:
                codes[j] = INVALID_PRODUCT
            elif stock >= q:
                stock -= q
                codes[j] = SOLD
                after[j] = stock
                units[j] = st.cents
            else:
                codes[j] = INSUFFICIENT
                after[j] = stock
        elif not st.known:
            pass
        elif op == ADD:
            if stock is not None:
                stock += qtys[j]
            after[j] = stock
        elif op == NULLIFY:
            stock = None
        else:
            after[j] = stock
        if st.known:
            seen[j] = stock
    st.stock = stock


def _walk(batches, short: int = SHORT):
    """Walk sorted rows; per product, vectorise each run of ``short`` rows or more where stock never goes short."""
    st = _Product()
    for batch in batches:
        n = len(batch)
        pids, ops_np, qty_np, rid_np = (batch.column(c).to_numpy() for c in ("product_id", "op", "qty", "request_id"))
        ops, qtys, rids = ops_np.tolist(), qty_np.tolist(), rid_np.tolist()
        openings, has_stock, prices, has_price = (batch.column(c).to_numpy(zero_copy_only=False).tolist() for c in ("opening", "has_stock", "price_cents", "has_price"))
        codes = [0] * n
        after = [None] * n
        seen = [None] * n
        units = [None] * n
        keep = [True] * n
        cuts = [0, *(np.flatnonzero(pids[1:] != pids[:-1]) + 1).tolist(), n]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if pids[a] != st.product:
                st.start(pids[a])
            i = a
            if ops[i] == OPEN:
                st.known = True
                st.stock = int(openings[i]) if has_stock[i] else None
                st.cents = int(prices[i]) if has_price[i] else None
                keep[i] = False
                i += 1
            if i == b:
                continue
            if b - i < short:
                _walk_rows(st, i, b, ops, qtys, rids, codes, after, seen, units, keep)
                continue
            run_ops = ops_np[i:b]
            run_rids = rid_np[i:b]
            fast = (
                st.known
                and st.stock is not None
                and st.cents is not None
                and not (run_ops == NULLIFY).any()
                and rids[i] != st.last_request
                and not (run_rids[1:] == run_rids[:-1]).any()
            )
            if fast:
                run_qty = qty_np[i:b]
                moves = np.where(run_ops == SALE, -run_qty, np.where(run_ops == ADD, run_qty, 0))
                level = st.stock + np.cumsum(moves)
                if level.min() >= 0:
                    levels = level.tolist()
                    after[i:b] = levels
                    seen[i:b] = levels
                    for j in np.flatnonzero(run_ops == SALE).tolist():
                        codes[i + j] = SOLD
                        units[i + j] = st.cents
                    st.stock = levels[-1]
                    st.last_request = rids[b - 1]
                    continue
            _walk_rows(st, i, b, ops, qtys, rids, codes, after, seen, units, keep)
        # The other columns pass through as they are, so 64-bit ids next to NULLs stay exact.
        out = batch.drop_columns(_DROPPED)
        for name, values, kind in (("scan_code", codes, pa.int8()), ("stock_after", after, pa.int64()), ("stock_seen", seen, pa.int64()), ("unit_cents", units, pa.int64())):
            out = out.append_column(name, pa.array(values, kind))
        yield out.filter(pa.array(keep, pa.bool_()))


def opening_rows(products: DataFrame) -> DataFrame:
    """One ``open`` event per product: its stock and price (as cents) now."""
    return products.select(
        F.col("id").alias("product_id"),
        F.lit(OPEN).cast("byte").alias("op"),
        F.lit(0).cast("bigint").alias("qty"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("opening"),
        F.col("quantity").isNotNull().alias("has_stock"),
        F.coalesce((F.col("price") * 100).cast("bigint"), F.lit(0)).alias("price_cents"),
        F.col("price").isNotNull().alias("has_price"),
    )


def scan_stock(events: DataFrame, products: DataFrame, order: list[str]) -> DataFrame:
    """Run the scan over ``events`` (non-null product_id, op, qty, request_id, order columns, payload).

    Copies of a request (same request_id, same order keys) sort next to each
    other and are applied once, so callers need not de-duplicate first and the
    largest feed is shuffled only once.

    Returns every event row with its payload plus ``scan_code`` (a sale outcome,
    0 for other kinds), ``stock_after`` (the reported stock: NULL for unknown
    products and for sales that are not found or invalid), ``stock_seen`` (the
    product's stock right after the row, for every known product) and
    ``unit_cents`` (the product's price when a sale is admitted).
    """
    payload = [c for c in events.columns if c not in ("product_id", "op", "qty")]
    sort_keys = [c for c in order if c in payload]
    blank = {c: F.lit(None).cast(events.schema[c].dataType) for c in payload}
    blank["request_id"] = F.lit(-1).cast("bigint")
    opens = opening_rows(products).select(
        *[F.col(c) for c in _SCAN_COLUMNS], *[blank[c].alias(c) for c in payload]
    )
    moves = events.select(
        "product_id",
        F.col("op").cast("byte").alias("op"),
        F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("qty"),
        F.lit(0).cast("bigint").alias("opening"),
        F.lit(False).alias("has_stock"),
        F.lit(0).cast("bigint").alias("price_cents"),
        F.lit(False).alias("has_price"),
        *payload,
    )
    stream = (
        opens.unionByName(moves)
        .repartition("product_id")
        .sortWithinPartitions("product_id", F.col("op") != OPEN, *sort_keys)
    )
    out_schema = StructType(
        [StructField("product_id", LongType())]
        + [events.schema[c] for c in payload]
        + [StructField(n, t) for n, t in _RESULTS]
    )
    return stream.mapInArrow(_walk, out_schema)
