"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

A linear model over the words and word beginnings of a text minimises the
non-negative positive-unlabelled risk: the loss of unlabelled texts taken as
clean, less the part that the toxic ones among them account for, which is known
from the class prior and never counted below zero.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .tables import read_corpus_table

WORDS = re.compile(r"[^\W_]+")
SLOTS = 1 << 20
#: Most rows of each kind that a fit reads: confirmed toxic and unlabelled documents.
TOXIC_ROWS, UNLABELLED_ROWS = 6_000, 14_000
FEATURES = 512
#: Distinct words whose features a worker remembers.
MAX_WORDS = 1 << 16


def word_features(word: str) -> set[int]:
    """Hash slots of a word and of its first four and five letters."""
    return {zlib.crc32(f"{len(x)} {x}".encode()) % SLOTS for x in (word[:4], word[:5], word)}


def text_features(text: str) -> set[int]:
    return set().union(*map(word_features, set(WORDS.findall(text.lower()))))


@dataclass
class ToxicityModel:
    """Weights of the chosen hash slots, and the log-odds of a text that has none of them."""

    weights: dict[int, float]
    bias: float

    def log_odds(self, text: str, seen: dict[str, tuple[int, ...]]) -> float:
        """``seen`` keeps the weighted slots of words between calls."""
        words = set(WORDS.findall(text.lower()))
        if len(seen) > MAX_WORDS:
            seen.clear()
        for word in words.difference(seen):
            seen[word] = tuple(s for s in word_features(word) if s in self.weights)
        return self.bias + sum(self.weights[s] for s in sorted({s for w in words for s in seen[w]}))


def choose_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Slots much more frequent in toxic texts than in clean ones, whose rates follow from the prior."""
    rates = [np.bincount(np.concatenate(x), minlength=SLOTS) / len(x) for x in (toxic, unlabelled)]
    clean = np.maximum(0, rates[1] - prior * rates[0]) / (1 - prior)
    gain = np.where(rates[0] * len(toxic) >= 3, (rates[0] - clean) / np.sqrt(rates[0] + clean + 1e-3), 0)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    return np.sort(best[gain[best] > 0])


def fit_weights(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4):
    """Weights and bias that minimise the non-negative risk under logistic loss (Adam, full batches)."""
    w = np.zeros(toxic.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        single = w.astype(np.float32)
        at_toxic, at_rest = toxic @ single[:-1] + w[-1], unlabelled @ single[:-1] + w[-1]
        as_clean = np.logaddexp(0, at_rest).mean() - prior * np.logaddexp(0, at_toxic).mean()
        chance_toxic, chance_rest = 1 / (1 + np.exp(-at_toxic)), 1 / (1 + np.exp(-at_rest))
        # Derivatives by the outputs: texts taken as clean, and toxic texts taken as toxic.
        clean = (-prior * chance_toxic / len(toxic), chance_rest / len(unlabelled))
        if as_clean >= 0:
            by_toxic, by_rest = clean[0] - prior * (1 - chance_toxic) / len(toxic), clean[1]
        else:
            by_toxic, by_rest = -clean[0], -clean[1]
        slope = np.append(by_toxic.astype(np.float32) @ toxic + by_rest.astype(np.float32) @ unlabelled + decay * w[:-1], by_toxic.sum() + by_rest.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], w[-1]


def fit_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Fit on ``confirmed`` (``doc_id`` of toxic documents) and on unlabelled rows of ``docs``.

    The fit reads at most ``toxic_rows`` and ``unlabelled_rows`` documents, those
    with the lowest hashes of their ids. Without confirmed documents every text
    gets the prior as its score.
    """
    prior = min(max(prior, 1e-3), 0.5)
    base = float(np.log(prior / (1 - prior)))
    by_hash = lambda ids, n: ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = by_hash(confirmed, toxic_rows).withColumn("kind", F.lit(1)).unionByName(by_hash(docs, unlabelled_rows).withColumn("kind", F.lit(0)))

    def run(batches):
        for batch in batches:
            found = [np.fromiter(text_features(t or ""), np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"kind": batch.column("kind"), "slots": pa.array(found, pa.list_(pa.int32()))})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("kind", "text")
    rows = sample.mapInArrow(run, "kind int, slots array<int>").toArrow()
    kinds = rows.column("kind").to_numpy()
    slots = rows.column("slots").combine_chunks()
    slots = np.split(slots.values.to_numpy(), slots.offsets.to_numpy()[1:-1]) if len(kinds) else []
    toxic, rest = ([s for s, k in zip(slots, kinds) if k == kind] for kind in (1, 0))
    if not toxic or not rest:
        return ToxicityModel({}, base)
    features = choose_features(toxic, rest, prior)
    column = np.full(SLOTS, -1, np.int32)
    column[features] = np.arange(len(features))

    def matrix(texts):
        out = np.zeros((len(texts), len(features)), np.float32)
        for i, found in enumerate(texts):
            at = column[found]
            out[i, at[at >= 0]] = 1
        return out

    weights, bias = fit_weights(matrix(toxic), matrix(rest), prior)
    return ToxicityModel(dict(zip(features.tolist(), weights.tolist())), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, out: str = "score") -> DataFrame:
    """All columns of ``docs`` with ``out``, the chance from 0 to 1 that the whole text is toxic.

    Null and empty texts get the score of a text without any telling word. A
    column of ``docs`` that is already named so is replaced.
    """
    docs = docs.drop(out)

    def run(batches):
        seen: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            odds = np.fromiter((model.log_odds(t.as_py() or "", seen) for t in batch.column("text")), float, len(batch))
            yield batch.append_column(out, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500)))))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(out, DoubleType())]))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of a document's id puts it into ``fold``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def model_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the toxic documents among ``labels``; the share they hold of all labelled rows is the class prior."""
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return fit_toxicity(docs, labels.filter("toxic = 1"), share)


def score_corpus(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out third."""
    held_out = in_fold(F.col("doc_id"), 3, 1)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = model_from_labels(docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
