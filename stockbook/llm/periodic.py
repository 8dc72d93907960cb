"""Stretches of a text that repeat a few words over and over, and the text without the repeats.

A run of period q and at least 4q words agrees with itself q words later over 3q
words or more. Grams of that guaranteed length are indexed, and each is paired with
its next occurrence in the document: within a run that is one period on. Such a
pair is a seed on the diagonal of its lag. It is extended both ways as far as
words agree, unless an earlier extension on that diagonal went past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .tables import read_corpus_table

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of documents searched together; a longer document is searched alone.
SLICE_WORDS = 1 << 17
RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _keys(*parts: np.ndarray) -> np.ndarray:
    """A number for each row of some columns of small numbers: equal rows, and only they, have equal ones."""
    keys, bound = np.zeros(len(parts[0]), np.int64), 1
    for part in parts:
        most = int(part.max()) + 1
        if bound * most >= 1 << 62:
            distinct, keys = np.unique(keys, return_inverse=True)
            bound = len(distinct)
        keys, bound = keys * most + part, bound * most
    return keys


def seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags of grams that return after at most their own length; each lag comes once, from one gram length.

    Grams of k words find the periods from k/3 to k: a run agrees with itself over
    at least three periods, and its grams of a period or more return after exactly one.
    """
    size = LEAST_WORDS - 1
    if len(words) <= size:
        return
    at, least = np.arange(len(words) - size + 1), 1
    keys = _keys(*(words[k : k + len(at)] for k in range(size)))
    while len(at):
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        first = at[order[:-1][same]]
        lags = at[order[1:][same]] - first
        near = (lags >= least) & (lags <= size)
        yield first[near], lags[near]
        # A longer gram can only return where each gram within it does.
        again = np.append(same, False) | np.append(False, same)
        known = np.full(len(words), -1, np.int64)
        known[at[order[again]]] = np.append(0, np.cumsum(~same))[again]
        least, longer = size + 1, 3 * (size + 1)
        offsets = (0, size, 2 * size, longer - size)
        at = np.flatnonzero(known[: max(0, len(words) - longer + 1)] >= 0)
        for offset in offsets[1:]:
            at = at[known[at + offset] >= 0]
        if len(at):
            keys = _keys(*(known[at + offset] for offset in offsets))
        size = longer


def _agreeing(words: np.ndarray, lag: int, start: int, step: int) -> int:
    """How many words from ``start`` on, going by ``step``, equal the ones ``lag`` later."""
    found, width = 0, 32
    while True:
        if step > 0:
            one = words[start + found : start + found + width]
            other = words[start + found + lag : start + found + lag + width]
            one = one[: len(other)]
        else:
            low = max(0, start - found - width + 1)
            one, other = (words[low + d : max(0, start - found + 1) + d][::-1] for d in (0, lag))
        differ = np.flatnonzero(one != other)
        if len(differ):
            return found + int(differ[0])
        found += len(one)
        if len(one) < width:
            return found
        width *= 2


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as start, length and smallest period, in this order."""
    runs = []
    for at, lags in seeds(words):
        order = np.lexsort((at, lags))
        at, lags = at[order], lags[order]
        # Neighbouring seeds of one lag lie in one run: only the first of them is extended.
        first = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(lags) != 0)]) if len(at) else []
        covered: dict[int, int] = {}
        for start, lag in zip(at[first].tolist(), lags[first].tolist()):
            if start < covered.get(lag, 0):
                continue
            begin = start - _agreeing(words, lag, start - 1, -1)
            covered[lag] = end = start + _agreeing(words, lag, start, 1)
            if end - begin + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((begin, end - begin + lag, lag))
    return sorted(runs)


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs and the collapsed text of each document, given as lists of words."""
    numbers, ends, known = [], [0], 0
    for words in texts:
        # Documents share no numbers, so nothing agrees across them.
        table = {w: known + i for i, w in enumerate(dict.fromkeys(words))}
        numbers.append(np.fromiter(map(table.__getitem__, words), np.int64, len(words)))
        known += len(table)
        ends.append(ends[-1] + len(words))
    runs = find_runs(np.concatenate(numbers))
    owners = np.searchsorted(ends, [r[0] for r in runs], "right") - 1
    for i, words in enumerate(texts):
        low, high = np.searchsorted(owners, [i, i + 1])
        own = [(start - ends[i], length, period) for start, length, period in runs[low:high]]
        if own:
            depth = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                depth[start + period] += 1
                depth[start + length] -= 1
            words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield own, b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``runs`` and ``collapsed``, replacing columns of these names.

    Words are what white space of ASCII separates, numbered from 0. A run is a
    stretch of consecutive words with smallest period q that is at least ``LEAST_WORDS``
    and ``LEAST_PERIODS`` * q words long and cannot be longer. ``runs`` lists start,
    length and period of each, by start, then period. ``collapsed`` joins by single
    spaces the words that no run holds after its first q words. Null and empty texts
    have no runs and an empty ``collapsed``. Rows are independent, so repeated and
    missing ids do not matter.
    """
    docs = docs.drop("runs", "collapsed")

    def run(batches):
        for batch in batches:
            column, start = batch.column("text"), 0
            runs, collapsed, held, size = [], [], [], 0
            for row in range(len(batch)):
                held.append((column[row].as_py() or "").encode().split())
                size += len(held[-1])
                if size >= SLICE_WORDS or row == len(batch) - 1:
                    for own, text in _search(held):
                        runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
                        collapsed.append(text.decode())
                    part = batch.slice(start, row + 1 - start)
                    yield part.append_column("runs", pa.array(runs, _RUNS)).append_column("collapsed", pa.array(collapsed, pa.string()))
                    start, runs, collapsed, held, size = row + 1, [], [], [], 0

    kind = StructType.fromDDL(f"runs {RUNS}")["runs"]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, kind, StructField("collapsed", StringType())]))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of runs of equal length the one with the smallest start, then period, is given.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        (-F.col("best.n")).alias("length"),
        F.col("best.period").alias("period"),
        F.floor(-1000 * F.col("best.n") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def find_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_digests(periodic_runs(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")))
