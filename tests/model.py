"""A plain, serial Python model of the shop's ledger rules, used as the test oracle.

It walks requests one at a time exactly as the shop applies them and is
deliberately simple: no Spark, no batching, no cleverness.
"""

from __future__ import annotations

from .helpers import duck

ACCEPTED = {"sold", "received", "scheduled", "confirmed"}


def load(folder: str):
    con = duck(folder)
    products = {
        r[0]: {"stock": r[1], "price": r[2], "min": r[3]}
        for r in con.execute("SELECT id, quantity, price, min_stock_level FROM products").fetchall()
    }
    stored = {
        r[0]: {"product_id": r[1], "quantity": r[2], "status": r[3]}
        for r in con.execute("SELECT id, product_id, quantity, status FROM deliveries").fetchall()
    }
    commands = {}
    for r in con.execute("SELECT request_id, ts, ingested_at, product_id, quantity FROM sale_requests").fetchall():
        commands[r[0]] = dict(request_id=r[0], kind="sale", ts=r[1], ingested_at=r[2], product_id=r[3], quantity=r[4], delivery_id=None, cost=None)
    for r in con.execute(
        "SELECT request_id, ts, ingested_at, kind, product_id, quantity, delivery_id, cost_price FROM delivery_requests"
    ).fetchall():
        commands[r[0]] = dict(request_id=r[0], kind=r[3], ts=r[1], ingested_at=r[2], product_id=r[4], quantity=r[5], delivery_id=r[6], cost=r[7])
    for r in con.execute("SELECT request_id, ts, ingested_at, delivery_id FROM confirmations").fetchall():
        commands[r[0]] = dict(request_id=r[0], kind="confirm", ts=r[1], ingested_at=r[2], product_id=None, quantity=None, delivery_id=r[3], cost=None)
    return products, stored, commands


def form_reason(cmd):
    kind, q = cmd["kind"], cmd["quantity"]
    if kind == "confirm":
        return "missing_field" if cmd["delivery_id"] is None else None
    if kind not in ("sale", "receive", "schedule"):
        return "invalid_kind"
    if q is None or q < 1:
        return "invalid_quantity"
    if kind != "sale" and (cmd["cost"] is None or cmd["cost"] < 0):
        return "invalid_cost"
    return None


def replay(products, stored, commands, arrival=False, kinds=None):
    """Outcomes {request_id: (kind, product_id, accepted, reason, stock_after)} and final stock."""
    stock = {pid: p["stock"] for pid, p in products.items()}
    registry = {d: dict(v) for d, v in stored.items()}
    pending = {d for d, v in stored.items() if v["status"] == "Scheduled"}
    key = (lambda c: (c["ingested_at"], c["ts"], c["request_id"])) if arrival else (lambda c: (c["ts"], c["request_id"]))
    out = {}
    for cmd in sorted((c for c in commands.values() if kinds is None or c["kind"] in kinds), key=key):
        rid, kind, pid, q = cmd["request_id"], cmd["kind"], cmd["product_id"], cmd["quantity"]
        reason = form_reason(cmd)
        after = None
        if reason is None and kind == "sale":
            if pid is None or pid not in products:
                reason = "not_found"
            elif stock[pid] is None or products[pid]["price"] is None:
                reason = "invalid_product"
            elif stock[pid] >= q:
                stock[pid] -= q
                reason, after = "sold", stock[pid]
            else:
                reason, after = "insufficient_stock", stock[pid]
        elif reason is None and kind in ("receive", "schedule"):
            registry[cmd["delivery_id"]] = {"product_id": pid, "quantity": q, "status": kind}
            if kind == "receive":
                reason = "received"
                if pid in products and stock[pid] is not None:
                    stock[pid] += q
            else:
                reason = "scheduled"
                pending.add(cmd["delivery_id"])
            after = stock[pid] if pid in products else None
        elif reason is None and kind == "confirm":
            d = registry.get(cmd["delivery_id"])
            pid = d["product_id"] if d else None
            if cmd["delivery_id"] in pending:
                pending.discard(cmd["delivery_id"])
                reason = "confirmed"
                if pid in products:
                    if d["quantity"] is None:
                        stock[pid] = None
                    elif stock[pid] is not None:
                        stock[pid] += d["quantity"]
            else:
                reason = "not_scheduled"
            after = stock[pid] if pid in products else None
        out[rid] = (kind, pid, reason in ACCEPTED, reason, after)
    return out, stock
