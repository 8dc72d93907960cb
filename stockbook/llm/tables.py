"""Reading corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import new_output_dir, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spare(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if columns of ``df`` have it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


#: Spark's setting for the bytes of rows that go to a Python worker at once, and what holds for tables written here.
BATCH_BYTES, FEW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Batches for Python are cut by bytes, not only by rows, so that long texts fit in memory.

    A limit that the session sets itself stays; otherwise none is left behind.
    """
    if spark.conf.get(BATCH_BYTES, None):
        yield
        return
    spark.conf.set(BATCH_BYTES, str(FEW_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read a table that outlives any executor instead of
    recomputing ``df`` for each of their passes.
    """
    path = new_output_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
