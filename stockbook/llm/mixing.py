"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. Histograms of words by source and hash bucket
show where a source's budget runs out; only that boundary bucket is cut into
finer buckets, level by level. Documents below the threshold get one copy more
than the rest of their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: Hash bits per histogram and number of nested histograms: 2**36 final buckets hold under one document each up to 10**10 documents.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its size and target.

    Sources by code point, null last, take the weights in turn. A target is the
    lower of ``most`` times the source's size and ``weight * level``; the level
    that uses up the budget is the largest of those found by taking the first
    sources, by size over weight, as full.
    """
    by_name = Window.orderBy(F.col("_source").isNull(), "_source")
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), "_key")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    every = Window.partitionBy()
    sources = (
        sizes.groupBy("_key")
        .agg(F.first("_source").alias("_source"), F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
        .withColumn("_cap", most * F.col("source_size"))
        .withColumn("_left", share * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(onward))
    )
    return sources.select(
        "_key", "source_size", F.least("_cap", F.col("_weight") * F.max("_level").over(every)).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    The mix holds ``share`` times all words; no source gives more than ``most``
    times its own. Returns ``doc_id, source, size, source_size, target, copies,
    taken``, one row per input row. Null texts have size 0; null sources form
    one source of their own; rows that repeat a ``doc_id`` share their fate.
    """
    sizes = stored(
        docs.select(
            "doc_id",
            F.col("source").alias("_source"),
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_key"),
            word_count(F.col("text")).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - BITS * LEVELS).alias("_hash"),
        ),
        "mix_sizes",
    )
    targets = stored(source_targets(sizes, weights, share, most), "mix_targets")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # _prefix: the hash bits settled so far; _rest: the words still wanted from the documents that begin with them.
    edges = targets.select(
        "_key", copies.alias("_copies"), F.lit(0).cast("long").alias("_prefix"), (F.col("target") - copies * F.col("source_size")).alias("_rest")
    )
    for level in range(1, LEVELS + 1):
        below = BITS * (LEVELS - level)
        inside = sizes.join(edges, "_key").filter(F.shiftright("_hash", below + BITS) == F.col("_prefix"))
        order = Window.partitionBy("_key").orderBy("_bucket")
        buckets = (
            inside.groupBy("_key", "_copies", "_rest", F.shiftright("_hash", below).alias("_bucket"))
            .agg(F.sum("size").alias("_words"))
            .withColumn("_upto", F.sum("_words").over(order))
            .withColumn("_last", F.max("_bucket").over(Window.partitionBy("_key")))
        )
        reached = (F.col("_upto") > F.col("_rest")) | (F.col("_bucket") == F.col("_last"))
        edges = stored(
            buckets.filter(reached & (F.col("_upto") - F.col("_words") <= F.col("_rest")))
            .groupBy("_key", "_copies")
            .agg(F.min(F.struct("_bucket", (F.col("_rest") - F.col("_upto") + F.col("_words")).alias("_rest"), "_words")).alias("_edge"))
            .select("_key", "_copies", F.col("_edge._bucket").alias("_prefix"), F.col("_edge._rest").alias("_rest"), F.col("_edge._words").alias("_words")),
            "mix_edges",
        ).drop(*["_words"] * (level < LEVELS))
    # The last bucket comes in when that leaves the source nearer to its target.
    threshold = F.col("_prefix") + F.when(F.col("_rest") * 2 > F.col("_words"), 1).otherwise(0)
    plan = targets.join(edges.select("_key", "_copies", threshold.alias("_threshold")), "_key")
    taken = F.col("_copies") + F.when(F.col("_hash") < F.col("_threshold"), 1).otherwise(0)
    return (
        sizes.join(plan, "_key")
        .withColumn("copies", taken.cast("int"))
        .select("doc_id", F.col("_source").alias("source"), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
