"""Prepare documents for training: drop toxic ones and near copies, cut repeats, mix sources, encode.

Each stage takes the documents that the one before kept. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.llm import mixing, neardup, pieces, repeats, toxicity
from stockbook.llm.tables import read_corpus_table, spare, stored
from stockbook.operators.sequence import number_rows

#: Chance of being toxic from which a document goes.
TOXIC = 0.7


#: Name of the column that keeps the ids documents came with.
GIVEN = "_given"


def with_own_ids(docs: DataFrame, once: bool = False) -> DataFrame:
    """``docs`` with a ``doc_id`` of its own for each row; the last column keeps the one it had.

    Ids that are all there and distinct stay. Otherwise rows are numbered in the
    order of their ids, those without one last; with ``once``, rows equal in all
    columns become one first.
    """
    given = docs.withColumn(spare(docs, GIVEN), F.col("doc_id"))
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return given
    last, mark, row = (spare(docs, name) for name in ("_last", "_mark", "_row"))
    rows = (given.distinct() if once else given).withColumn(last, F.col("doc_id").isNull()).withColumn(mark, F.xxhash64(*docs.columns))
    return number_rows(rows, [last, "doc_id", mark], row).withColumn("doc_id", F.col(row)).select(given.columns)


def with_given_ids(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the ids that ``with_own_ids`` replaced."""
    return rows.withColumn("doc_id", F.col(spare(docs, GIVEN))).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = toxicity.model_from_labels(docs, read_corpus_table(spark, data_dir, "labels"))
    score = spare(docs, "score")
    return toxicity.score_toxicity(docs, model, score).filter(F.col(score) < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents tied by similarity, the one with the least id stays; a repeated row stays once."""
    rows = with_own_ids(docs, once=True)
    copies = stored(neardup.near_duplicates(rows).filter("doc_id != component_id").select("doc_id"), "near_copies")
    return with_given_ids(rows.join(copies, "doc_id", "left_anti"), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents stay even if all of their text is repeated, then with an empty text."""
    kept = with_given_ids(repeats.without_repeats(with_own_ids(docs)), docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    rows = with_own_ids(docs)
    copies = mixing.mix_sources(rows).filter("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias(spare(docs, "_copy")))
    return with_given_ids(rows.join(copies, "doc_id"), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return pieces.encode_documents(docs, decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each but the last returns."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
