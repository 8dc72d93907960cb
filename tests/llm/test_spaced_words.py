"""Texts encoded word by word against the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockbook.llm import tokenfiles
from stockbook.llm.spacedwords import WordTable

#: Made-up pieces that meet at every kind of boundary, white space beyond ASCII included.
PIECES = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "Wort", "é", "×", "÷", "'s", "'", "’", "1", "22", ",", "...", " ", "　", " ", "\u0085", "«", "語", "\U0001f600", "\0", "́", "|", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenfiles.default_tokenizer())


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=12))
def test_ids_equal_the_library(tokenizer, texts):
    table = WordTable(tokenizer, max_words=5)
    for column in (pa.array(texts, pa.string()), pa.array([None, *texts], pa.string())[1:]):
        _, found, counts = zip(*table.encode(column), strict=True) if len(column) else ((), (), ())
        ids, lengths, start = np.concatenate([*found, np.empty(0, int)]), np.concatenate([*counts, np.empty(0, int)]).astype(int), 0
        for text, n in zip(texts, lengths.tolist(), strict=True):
            assert ids[start : start + n].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            start += n
        assert start == len(ids)
