"""Languages of texts, told by the nearest of several typical letter patterns of each language.

A text becomes a unit vector of TF-IDF weights of its letter trigrams. The labelled
texts of a language are clustered, so that kinds of writing within it have centroids
of their own. A text takes the language of the centroid with the largest cosine; one
farther away than that centroid's own texts are is an outlier, which may be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from .shingles import text_slices
from .tables import read_corpus_table
from .toxicity import in_fold

#: Trigrams are told apart by hash slots.
SLOT_BITS = 13
SLOTS = 1 << SLOT_BITS
#: About how many texts of a language its centroids are learned from, and how many centroids it has at most.
TEXTS, CENTROIDS = 1000, 4
#: Share of a centroid's own texts that lie beyond its reach.
BEYOND = 0.01
UNKNOWN = "und"
#: Texts whose trigrams are counted together, and bytes of them at a time.
ROWS, PIECE = 64, 1 << 20
#: Lower-case letters and all bytes of other scripts as they are, everything else as blanks.
FOLD = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint32)


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """How often each slot occurs in each text, a matrix for every few texts in order; null texts are empty."""
    blank = lambda n: pa.scalar(" " * n, pa.large_string())
    padded = pc.binary_join_element_wise(blank(1), pc.utf8_lower(column.cast(pa.large_string()).fill_null("")), blank(2), blank(0))
    for start in range(0, len(padded), ROWS):
        for _, data, offsets in text_slices(padded.slice(start, ROWS), PIECE):
            n = len(offsets) - 1
            counts = np.zeros(n * SLOTS, np.int64)
            # Texts end in two blanks, so trigrams across two texts are blank.
            for low in range(0, len(data) - 2, PIECE):
                letters = FOLD[data[low : low + PIECE + 2]]
                slots = ((letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
                rows = np.searchsorted(offsets, np.arange(low, low + len(slots)), "right") - 1 if n > 1 else 0
                counts += np.bincount(rows * SLOTS + slots.astype(np.int64), minlength=n * SLOTS)
            yield counts.reshape(n, SLOTS)


def text_vectors(column: pa.Array, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Unit vectors of TF-IDF weights, a matrix for every few texts."""
    for counts in trigram_counts(column):
        weights = np.log1p(counts.astype(np.float32)) * idf
        yield weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, most: int = CENTROIDS, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors by spherical k-means, and the least cosine at which a text is within reach of each."""
    first = np.argmax(vectors @ vectors.sum(0))
    chosen, nearest = [first], vectors @ vectors[first]
    while len(chosen) < most and nearest.min() < 0.999:
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(rounds):
        owner = np.argmax(vectors @ centroids.T, 1)
        # A few odd texts make no kind of writing: a cluster far below its fair share goes to the others.
        large = np.flatnonzero(4 * most * np.bincount(owner) >= len(owner))
        sums = np.stack([vectors[owner == k].sum(0) for k in large])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centroids.T
    owner = np.argmax(cosines, 1)
    reach = [np.quantile(cosines[owner == k, k], BEYOND) if (owner == k).any() else 1.0 for k in range(len(centroids))]
    return centroids, np.array(reach, float)


@dataclass
class LanguageModel:
    """IDF weights by slot, and language, unit vector and reach of each centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray


def fit_idf(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each slot, counted over all rows of ``docs``."""

    def run(batches):
        held, total = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for counts in trigram_counts(batch.column("text")):
                held += np.count_nonzero(counts, axis=0)
                total += len(counts)
        yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, SLOTS), "n": np.append(total, held)})

    counts = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).orderBy("slot").toArrow()
    n = counts.column("n").to_numpy()
    return np.log((1 + n[0]) / (1 + n[1:])).astype(np.float32) if len(n) else np.zeros(SLOTS, np.float32)


def fit_languages(docs: DataFrame, texts: int = TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows in which either is null are left out.

    Trigram statistics cover all rows. Centroids are learned from about ``texts``
    rows of each language, those with the lowest hashes of ``doc_id`` and text
    length, in one task per language. The languages themselves must be few enough for
    the driver, which keeps the centroids of all.
    """
    docs = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    idf = fit_idf(docs)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.length("text")), 11) / float(1 << 53)
    counts = {lang: n for lang, n in docs.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(idf, [], np.empty((0, SLOTS), np.float32), np.empty(0))
    # Chosen where they lie: only vectors of the chosen texts move.
    shares = F.map_from_arrays(F.lit(list(counts)), F.lit([texts / n for n in counts.values()]))
    chosen = docs.select("lang", "text", place.alias("place")).filter(F.col("place") < F.element_at(shares, F.col("lang")))

    def vectors(batches):
        for batch in batches:
            start = 0
            for found in text_vectors(batch.column("text"), idf):
                part = batch.slice(start, len(found))
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, SLOTS, dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("place"), lists], ["lang", "place", "vector"])
                start += len(found)

    def learn(table: pa.Table) -> pa.Table:
        found = table.sort_by("place").column("vector").combine_chunks().flatten().to_numpy().reshape(-1, SLOTS)
        units, reach = cluster(found, centroids)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(units), "centroid": pa.array(list(units), pa.list_(pa.float32())), "reach": reach})

    sample = chosen.select("lang", "place", "text").mapInArrow(vectors, "lang string, place double, vector array<float>")
    rows = sample.groupBy("lang").applyInArrow(learn, "lang string, centroid array<float>, reach double").collect()
    # A text equally far from several languages gets the most frequent one.
    rows.sort(key=lambda r: (-counts[r["lang"]], r["lang"], r["centroid"]))
    units = np.array([r["centroid"] for r in rows], np.float32).reshape(-1, SLOTS)
    return LanguageModel(idf, [r["lang"] for r in rows], units, np.array([r["reach"] for r in rows]))


def identify_languages(docs: DataFrame, model: LanguageModel, reject: bool = True) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` and ``outlier``, replacing columns of these names.

    ``score`` is the cosine of the whole text to the nearest centroid, from 0 to 1.
    Texts that are null or have no letter get the language ``UNKNOWN`` and score 0,
    and so does every text if the model has learned no language. With ``reject``,
    outliers get ``UNKNOWN`` too, else the language of the nearest centroid.
    """
    docs = docs.drop("lang_pred", "score", "outlier")

    def run(batches):
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            text = batch.column("text")
            written = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
            if len(model.languages) and len(batch):
                cosines = np.concatenate([found @ model.centroids.T for found in text_vectors(text, model.idf)])
                nearest = np.where(written, np.argmax(cosines, 1), -1)
                score = np.where(written, np.clip(cosines.max(1).astype(float), 0, 1), 0.0)
                outlier = (nearest < 0) | (score < model.reach[nearest])
            else:
                nearest, score, outlier = np.full(len(batch), -1), np.zeros(len(batch)), np.ones(len(batch), bool)
            chosen = names[np.where(outlier, -1, nearest) if reject else nearest]
            yield batch.append_column("lang_pred", pa.array(chosen, pa.string())).append_column("score", pa.array(score)).append_column("outlier", pa.array(outlier))

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("outlier", BooleanType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def identify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out third; outliers keep the nearest language."""
    held_out = F.coalesce(in_fold(F.col("doc_id"), 3, 1), F.lit(False))
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model, reject=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "outlier")
