"""Rows without ids, clashing column names and other odd input for the corpus operators; all texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockbook.llm import chat, fingerprints, repeats, tokenfiles, topk
from stockbook.sources.tables import new_output_dir

from .test_corpus import by_id, words

PASSAGE = words(random.Random(9), 60)
ROWS = "doc_id long, text string, source string, n_chars long, score string, _given int, _row int, _last int, _mark int, _copy int, _id int, _spans int"


def odd_documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", 1, "own", *range(7)) for i, t in texts], ROWS)


def test_rows_without_ids_keep_their_passages(spark):
    docs = odd_documents(spark, [(None, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, PASSAGE), (3, None)])
    left = sorted((r["doc_id"] or 0, len(r["kept"])) for r in repeats.remove_repeats(docs).collect())
    size = len(PASSAGE.encode())
    assert left == [(0, size), (0, size), (1, size), (2, 0), (3, 0)]
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"], r["_id"], r["_spans"]) for r in kept.collect()} == {(None, PASSAGE, 5, 6), (1, PASSAGE, 5, 6), (2, "", 5, 6), (3, None, 5, 6)}


def test_token_files_hold_rows_without_ids(spark):
    docs = odd_documents(spark, [(4, "four"), (None, "none"), (4, "again")])
    path = new_output_dir(spark, "test_tokens")
    tokenfiles.write_token_files(docs, path)
    got = tokenfiles.read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 4, 4] and got[0]["start"] == 0


def test_a_section_with_more_ids_than_sixteen_bits():
    ids = np.random.default_rng(3).permutation(np.repeat(np.arange(200_000, dtype=np.int32), 2))
    shares, blocks = tokenfiles.encode_section(ids)
    assert (tokenfiles.decode_section(shares, blocks) == ids).all()


def test_vectors_without_ids_and_of_other_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0]), (3, [1.0, 5.0, 9.0]), (None, [9.0, 9.0])]
    whole = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1)
    got = topk.top_k(whole, whole.filter("vec_id = 1"), 5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 2), (3, 1)]


def test_a_role_may_hold_the_signs_around_it():
    template = chat.Template(opening="[{role}] ", closing="\n")
    turn = "".join(text for text, _ in template.segments("a] b [", "c] d [\\\n"))
    assert list(template.parse(turn * 2)) == [("a] b [", "c] d [\\\n")] * 2
    for opening in ("{role}: ", "### {role}", "###"):
        with pytest.raises(ValueError, match="before and after"):
            chat.Template(opening=opening)


def test_the_lexicon_holds_the_band_and_no_rare_word(spark):
    """More different words than any fixed table has places, each in one document, and a few in some of them."""
    texts = [" ".join([f"rare{i}x{j}" for j in range(500)] + ["every"] + [f"some{k}" for k in range(40) if i % 20 == k % 20]) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = {int(x) for x in fingerprints.fit_lexicon(docs).split(",")} - {0}
    some = spark.createDataFrame([(f"some{k}",) for k in range(40)], "w string").select(F.xxhash64("w"))
    assert held == {r[0] for r in some.collect()}


@pytest.mark.parametrize("n", [1, 2, 30])
def test_edited_copies_and_neighbours(spark, monkeypatch, n):
    monkeypatch.setattr(fingerprints, "RANGE", 4)
    rng = random.Random(n)
    ids = sorted(rng.sample(range(-(10**12), 10**12), n), reverse=True)
    texts = {i: rng.choice([None, "", "é", words(rng, 30), PASSAGE]) for i in ids}
    docs = odd_documents(spark, rng.sample(list(texts.items()), n))
    got = by_id(fingerprints.compare_edited(docs))
    for at, i in enumerate(ids):
        own, after = texts[i] or "", texts[ids[(at + 1) % n]] or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + after[:third]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i]["near_edited"] <= 1 and (own != after or got[i]["near_next"] == 1)


def test_pipeline_stages_leave_other_columns_alone(spark):
    import os

    import corpus_pipeline

    rng = random.Random(3)
    texts = [(i if i % 4 else None, words(rng, 50)) for i in range(40)]
    docs = odd_documents(spark, texts + texts[:4])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
        assert kept.columns == docs.columns, name
        assert {(r["score"], *r[5:]) for r in kept.collect()} == {("own", *range(7))}, name
