"""Reports and lookups against SQL stating their expected result, on clean and deliberately odd data."""

import pytest

from stockbook.operators import names, replay
from stockbook.plans import reports as jobs
from stockbook.sources import catalog


def test_product_names_are_in_first_seen_order(spark, folder):
    ids = [r["first_id"] for r in jobs.product_names(spark, folder).collect()]
    assert ids == sorted(ids)


def test_share_adds_up_to_one(spark, folder):
    shares = [r["share"] for r in jobs.stock_distribution(spark, folder).collect() if r["share"] is not None]
    assert abs(sum(shares) - 1) < 1e-9


def test_delivery_history_is_newest_first(spark, folder):
    rows = jobs.delivery_history(spark, folder).collect()
    keys = [(r["Date"], r["id"]) for r in rows]
    assert keys == sorted(keys, reverse=True)
