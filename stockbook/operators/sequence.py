"""Consecutive numbering of rows in a global order, without a one-task window.

A window with no partition would pull every row into one task. Instead the rows
are range-partitioned on the order keys and sorted within partitions; each row's
rank is its partition's offset (a prefix sum over per-partition counts, one row
per partition) plus its position inside the partition. The ranged rows are
checkpointed to the shared checkpoint folder first, so the counts and the
positions come from one materialisation even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... following ``order`` (which must be a total order)."""
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so broadcasting it is safe.
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
        .drop("_part", "_pos", "_first", "_offset")
    )
