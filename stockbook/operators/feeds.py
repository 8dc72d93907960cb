"""The three request feeds merged into one de-duplicated command table.

A repeated row in a feed is an exact copy of the first, so de-duplication is a
plain ``distinct``: a hash aggregate keyed by the whole row that collapses copies
on the map side before its shuffle, so a burst of copies of one request never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..sources.schemas import COMMANDS


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per request_id (rows sharing a request_id are exact copies)."""
    return feed.distinct()


def _as_commands(feed: DataFrame, kind) -> DataFrame:
    present = set(feed.columns)
    columns = []
    for field in COMMANDS.fields:
        if field.name == "kind":
            columns.append(kind.cast("string").alias("kind"))
        elif field.name in present:
            columns.append(F.col(field.name).cast(field.dataType))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return feed.select(*columns)


def delivery_commands(delivery_requests: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Union of the two delivery feeds in the command shape (copies not yet removed)."""
    return _as_commands(delivery_requests, F.col("kind")).unionByName(_as_commands(confirmations, F.lit("confirm")))


def commands_from_feeds(sale_requests: DataFrame, delivery_requests: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Union of all feeds in the command shape (copies not yet removed)."""
    return _as_commands(sale_requests, F.lit("sale")).unionByName(delivery_commands(delivery_requests, confirmations))


def merge_request_feeds(sale_requests: DataFrame, delivery_requests: DataFrame, confirmations: DataFrame) -> DataFrame:
    """One command row per distinct request_id, ready for ordered replay."""
    return distinct_requests(commands_from_feeds(sale_requests, delivery_requests, confirmations))


def invalid_commands(commands: DataFrame) -> DataFrame:
    """Distinct commands that break a form rule, with the first failing reason."""
    reason = rules.command_reason(F.col("kind"), F.col("delivery_id"), F.col("quantity"), F.col("cost_price"))
    return distinct_requests(commands.withColumn("reason", reason).where(F.col("reason").isNotNull()))


MERGE_REQUEST_FEEDS_SQL = """
SELECT DISTINCT * FROM (
  SELECT request_id, 'sale' AS kind, ts, ingested_at, actor, cart_id, product_id,
         CAST(NULL AS BIGINT) AS delivery_id, quantity, CAST(NULL AS DECIMAL(12,2)) AS cost_price
  FROM sale_requests
  UNION ALL
  SELECT request_id, kind, ts, ingested_at, actor, CAST(NULL AS BIGINT), product_id, delivery_id, quantity, cost_price
  FROM delivery_requests
  UNION ALL
  SELECT request_id, 'confirm', ts, ingested_at, actor, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), delivery_id,
         CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(12,2))
  FROM confirmations
)
"""
