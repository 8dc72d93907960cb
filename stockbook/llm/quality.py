"""Quality scores by regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of transformed statistics. Each class has a
mean and a covariance shrunk towards the diagonal; a score compares the two
log densities, whose Mahalanobis terms use Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus_table, stored
from .toxicity import in_fold

UPPER, LOWER, DIGIT = (np.isin(np.arange(256), list(x)) for x in (range(65, 91), range(97, 123), range(48, 58)))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STOPS = np.isin(np.arange(256), list(b".,;:'\"-()?"))
SIGNS = (np.arange(256) > 32) & (np.arange(256) < 127) & ~(UPPER | LOWER | DIGIT | STOPS)
STATISTICS = ("words", "word_length", "upper", "digits", "stops", "signs", "line_length", "distinct", "top_word", "repeats", "distinct_lines", "distinct_pairs")


def statistics(text: str) -> list[float]:
    """Statistics of a text in the order of ``STATISTICS``; shares are taken as square roots, counts as logarithms."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    share = lambda kind: float(counts[kind].sum()) / max(len(data), 1)
    pairs = list(zip(words, words[1:]))
    return [
        np.log1p(len(words)),
        np.log1p((len(data) - int(counts[SPACE].sum())) / n),
        *(share(kind) ** 0.5 for kind in (UPPER, DIGIT, STOPS, SIGNS)),
        np.log1p(len(words) / len(lines)),
        # A text of many words repeats some of them anyway, so distinct words count as a power of all.
        np.log1p(len(set(words))) / np.log1p(n),
        (max(Counter(words).values(), default=0) / n) ** 0.5,
        (sum(a == b for a, b in pairs) / n) ** 0.5,
        len(set(lines)) / len(lines),
        len(set(pairs)) / max(len(pairs), 1),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each whole text; null texts count as empty."""

    def run(batches):
        for batch in batches:
            rows = [statistics(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "statistics": pa.array(rows, pa.list_(pa.float64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


@dataclass
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor of its covariance and log determinant."""

    classes: list[tuple[float, np.ndarray, np.ndarray, float]]
    #: Divides the difference of log densities, which statistics that depend on each other overstate.
    temperature: float

    def score(self, x: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(x), 0.5)
        density = [p - 0.5 * (((x - mean) @ factor.T) ** 2).sum(1) - 0.5 * log_det for p, mean, factor, log_det in self.classes]
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / self.temperature, -500, 500)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.05, temperature: float = 4.0) -> Discriminant:
    """Fit classes 0 and 1 from ``statistics, label`` rows.

    Tasks add up counts, sums and products of the statistics, so what reaches the
    driver is one small matrix per class. With rows of one class only, or none,
    every score is one half.
    """
    size = len(STATISTICS) + 1

    def moments(batches):
        total = np.zeros((2, size, size))
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, size - 1)
            x = np.column_stack([np.ones(len(values)), values])
            label = batch.column("label").to_numpy()
            total += [x[label == k].T @ x[label == k] for k in (0, 1)]
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(total.size), pa.int32()), "value": pa.array(total.ravel())})

    rows = labelled.select("statistics", "label").mapInArrow(moments, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    total = np.zeros(2 * size * size)
    for at, value in rows:
        total[at] = value
    total = total.reshape(2, size, size)
    classes = []
    for m in total[total[:, 0, 0] > 0]:
        n, mean = m[0, 0], m[0, 1:] / m[0, 0]
        covariance = m[1:, 1:] / n - np.outer(mean, mean)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-4 * np.eye(size - 1)
        factor = np.linalg.cholesky(covariance)
        classes.append((float(np.log(n / total[:, 0, 0].sum())), mean, np.linalg.inv(factor), float(2 * np.log(np.diag(factor)).sum())))
    return Discriminant(classes, temperature)


def score_statistics(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a document is of class 1."""

    def run(batches):
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(model.score(values))})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "statistics").mapInArrow(run, f"doc_id {kind}, score double")


def score_corpus(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fifth."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    rows = stored(with_statistics(read_corpus_table(spark, data_dir, "documents")), "quality_statistics")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out & F.col("quality").isin(0, 1))
    model = fit_discriminant(rows.join(labels.select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id"))
    return score_statistics(rows, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
