"""Periodic runs, languages and whitening against plain versions, on small made-up rows with nulls, repeats and clashing names."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockbook.llm import language, periodic, whitening

# A column clashes with each name that an operator adds.
TEXTS = "doc_id long, text string, lang string, runs string, collapsed int, score string, outlier string, lang_pred int"


def texts_frame(spark, texts, langs=None):
    rows = [(i, t, langs and langs[i], "x", 1, "x", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TEXTS)


def plain_runs(words):
    """Every stretch that agrees with itself q words later, unless a smaller period explains it."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            if len(run) >= max(6, 4 * q) and not any(run[:-p] == run[p:] for p in range(1, q)):
                found.append((start, len(run), q))
            i += i == start
    return sorted(found)


def repeating_words(rng, most=300):
    words = []
    while len(words) < most:
        block = [rng.choice("abcdé") for _ in range(rng.randint(1, 30))]
        words += block * rng.randint(1, 6) if rng.random() < 0.6 else [str(rng.randrange(99))]
    return words[: rng.randint(0, most)]


def test_runs_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(500):
        words = repeating_words(rng)
        numbers = np.array([hash(w) % (1 << 20) for w in words], np.int64)
        assert periodic.find_runs(numbers) == plain_runs(words)


def test_runs_of_whole_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "a " * 5, "a " * 6, "a b " * 6, "x y z " * 4000]
    texts += [rng.choice([" ", "\n", " \t"]).join(repeating_words(rng)) for _ in range(40)] * 2
    got = {r["doc_id"]: r for r in periodic.periodic_runs(texts_frame(spark, texts)).collect()}
    digests = {r["doc_id"]: r for r in periodic.run_digests(periodic.periodic_runs(texts_frame(spark, texts))).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        assert (digests[i]["n_runs"], *(digests[i][c] for c in ("start", "length", "period"))) == (len(runs), *longest)
    assert periodic.periodic_runs(texts_frame(spark, [])).count() == 0


# Made-up words from the letters of each invented language.
ALPHABETS = {"aa": "abcdefg", "bb": "hijklmn", "cc": "éopqrst", "dd": "жзиклмн"}


def written(rng, lang, n=40):
    return " ".join("".join(rng.choice(ALPHABETS[lang]) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    langs = [rng.choice("aaabcd") * 2 for _ in range(200)]
    texts = [written(rng, lang) for lang in langs]
    known = texts_frame(spark, [*texts, None, "no language"], [*langs, "aa", None])
    model = language.fit_languages(known)
    assert set(model.languages) == set(ALPHABETS)
    unseen = [written(rng, lang, 8) for lang in ALPHABETS] + [None, "", "12 + 3 = 15!", "WXYZ " * 9]
    rows = {r["doc_id"]: r for r in language.identify_languages(texts_frame(spark, unseen), model, reject=False).collect()}
    assert [rows[i]["lang_pred"] for i in range(7)] == [*ALPHABETS, "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    # Letters that no language has: some language, or none if outliers are rejected.
    assert rows[7]["lang_pred"] in ALPHABETS and rows[7]["outlier"]
    assert language.identify_languages(texts_frame(spark, unseen), model).filter("doc_id = 7").first()["lang_pred"] == "und"
    assert language.identify_languages(texts_frame(spark, []), model).count() == 0


def test_no_labelled_text_gives_no_language(spark):
    model = language.fit_languages(texts_frame(spark, ["some text"]))
    row = language.identify_languages(texts_frame(spark, ["some text"]), model, reject=False).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)


VECTORS = "vec_id long, vector array<double>, whitened string, index string"


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1000
    good[50:150] = good[50]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")]]
    rows = [(i, v, "x", "x") for i, v in enumerate([*good.tolist(), *odd])] + [(None, good[0].tolist(), "x", "x")]
    found = whitening.whiten(whitening.with_numbers(spark.createDataFrame(rows, VECTORS), "vector"), 4).collect()
    assert len(found) == 301 and max(r["identity_error"] for r in found) < 1e-9
    every = np.vstack([good, good[:1]])
    centred = every - every.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(every))
    plain = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    got = np.array([r["whitened"] for r in sorted(found, key=lambda r: 300 if r["vec_id"] is None else r["vec_id"])])
    assert np.allclose(np.abs(got), np.abs(plain), atol=1e-7)
    assert found[0]["explained"] == pytest.approx((variances[::-1] / variances.sum())[:4].tolist())


@pytest.mark.parametrize("vectors,components", [([], 0), ([[1.0, 2.0]], 0), ([[3.0, 3.0]] * 4, 0), ([[1.0, 1.0], [2.0, 2.0], [4.0, 4.0]], 1)])
def test_vectors_that_vary_in_few_directions(spark, vectors, components):
    rows = spark.createDataFrame([(i, v, "x", "x") for i, v in enumerate(vectors)], VECTORS)
    found = whitening.whiten(whitening.with_numbers(rows, "vector")).collect()
    assert len(found) == len(vectors) and all(len(r["whitened"]) == components for r in found)


def test_deviation_is_exact(spark):
    rows = spark.createDataFrame([([1_000_000, 7],), ([1_000_010, 1 << 40],)], "v array<bigint>")
    n, sums = 1000, [1_000_005_000, 7_000]
    got = [r[0] for r in rows.select(whitening.exact_deviation(F.col("v"), n, sums)).collect()]
    assert got == [5000**2, None]
