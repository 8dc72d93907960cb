"""Tables written between steps: what they hold, and how their rows reach Python."""

import pyarrow as pa
from pyspark.sql import functions as F

from stockbook.llm import tables


def batch_rows(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"rows": pa.array([len(batch)], pa.int64())})


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    counts = [r["rows"] for r in tables.stored(texts.mapInArrow(batch_rows, "rows long"), "batch_rows").collect()]
    assert sum(counts) == 40 and max(counts) <= 5
    assert spark.conf.get(tables.BATCH_BYTES, None) is None


def test_a_limit_of_the_session_stays(spark):
    spark.conf.set(tables.BATCH_BYTES, "1000000")
    try:
        with tables.small_batches(spark):
            assert spark.conf.get(tables.BATCH_BYTES) == "1000000"
        assert spark.conf.get(tables.BATCH_BYTES) == "1000000"
    finally:
        spark.conf.unset(tables.BATCH_BYTES)
