"""Words that simple hashes take for equal, and shingle lists at the edges of batches."""

import numpy as np
import pyarrow as pa
import pytest

from stockbook.llm import neardup, shingles

from .test_corpus import by_id


def doubled(n):
    """Two different words of 2**n letters whose letters, weighted by powers of any odd number, add up alike."""
    word = "a"
    for _ in range(n):
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_patterned_words_stay_apart():
    first, second = shingles.shingle_sets(pa.array(list(doubled(11))))
    assert first[0] != second[0]


def test_patterned_words_get_their_own_tokens():
    from stockbook.llm import tokenfiles
    from tokenizers import Tokenizer

    texts = [f"so {w} on" for w in doubled(11)]
    tokenizer = Tokenizer.from_file(tokenfiles.default_tokenizer())
    got = np.concatenate([ids for _, ids, _ in tokenfiles._table(tokenfiles.default_tokenizer()).encode(pa.array(texts))])
    assert got.tolist() == [i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids]


@pytest.mark.parametrize("texts", [["one"], ["one two three"] * 3, [None], ["a b c d e f", "a b c d e g"]])
def test_near_duplicates_of_few_documents(spark, texts):
    got = by_id(neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    same = len(set(texts)) == 1 and texts[0]
    assert [got[i]["component_id"] for i in range(len(texts))] == [0 if same else i for i in range(len(texts))]


@pytest.mark.parametrize("size", [10_000, 10_064])
def test_a_shingle_list_that_fills_or_crosses_a_batch(spark, size):
    """One list of groups whose rows end with a batch of 10,000, or reach into the next one."""
    rows = [(g, [7]) for g in range(size)] + [(g, [9]) for g in (1, 2)]
    lists = neardup.shared_lists(spark.createDataFrame(rows, "content long, prefix array<long>").coalesce(1))
    got = {(r["shingle"], r["a"], r["b"]) for r in lists.collect()}
    assert got == {(7, 0, g) for g in range(1, size)} | {(None, 1, 2)}
