"""Property test of the stock scan's per-partition walk, across arbitrary batch cuts."""

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockbook.operators import scan

OPS = [scan.SALE, scan.ADD, scan.NULLIFY, scan.KEEP]


def plain_walk(rows):
    """One request at a time, no batching: the rules as plainly as possible."""
    out, stock, known, cents, last = {}, {}, set(), {}, None
    for pid, op, qty, rid, opening, has_stock, price, has_price in rows:
        if op == scan.OPEN:
            known.add(pid)
            stock[pid] = opening if has_stock else None
            cents[pid] = price if has_price else None
            continue
        if rid == last:
            continue
        last = rid
        code, after = 0, None
        s = stock.get(pid)
        if op == scan.SALE:
            if pid not in known:
                code = scan.NOT_FOUND
            elif s is None or cents[pid] is None:
                code = scan.INVALID_PRODUCT
            elif s >= qty:
                s -= qty
                code, after = scan.SOLD, s
            else:
                code, after = scan.INSUFFICIENT, s
        elif pid in known and op == scan.ADD:
            s = None if s is None else s + qty
            after = s
        elif pid in known and op == scan.NULLIFY:
            s = None
        elif pid in known:
            after = s
        if pid in known:
            stock[pid] = s
        out[rid] = (code, after, s if pid in known else None)
    return out


@st.composite
def partitions(draw):
    rows, rid = [], 0
    for pid in range(draw(st.integers(1, 4))):
        if draw(st.booleans()):
            has_stock, has_price = draw(st.booleans()), draw(st.integers(0, 5)) > 0
            rows.append((pid, scan.OPEN, 0, -1, draw(st.integers(0, 30)), has_stock, 250, has_price))
        for _ in range(draw(st.integers(0, 25))):
            rid += 1
            op = draw(st.sampled_from(OPS + [scan.SALE] * 4))
            row = (pid, op, draw(st.integers(1, 12)), rid, 0, False, 0, False)
            rows.append(row)
            if draw(st.integers(0, 9)) == 0:
                rows.append(row)  # an exact copy of the request
    cuts = sorted(set(draw(st.lists(st.integers(0, len(rows)), max_size=4))))
    return rows, cuts


@settings(max_examples=300, deadline=None)
@given(partitions())
def test_walk_matches_plain_walk_across_batches(case):
    rows, cuts = case
    columns = ["product_id", "op", "qty", "request_id", "opening", "has_stock", "price_cents", "has_price"]
    kinds = dict.fromkeys(columns, pa.int64()) | {"has_stock": pa.bool_(), "has_price": pa.bool_()}
    frame = pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], schema=pa.schema(list(kinds.items())))
    edges = [0, *cuts, len(rows)]
    batches = [frame.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:]) if b > a]
    want = plain_walk(rows)
    for short in (0, 10, scan.SHORT):
        got = pd.DataFrame([r for batch in scan._walk(iter(batches), short) for r in batch.to_pylist()])
        assert len(got) == len(want)
        for r in got.itertuples():
            after = None if pd.isna(r.stock_after) else int(r.stock_after)
            seen = None if pd.isna(r.stock_seen) else int(r.stock_seen)
            assert (int(r.scan_code), after, seen) == want[r.request_id], r
            if r.scan_code == scan.SOLD:
                assert r.unit_cents == 250
