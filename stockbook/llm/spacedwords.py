"""Byte-level BPE of whole texts through a table of their distinct words.

Pre-tokenisation always cuts before a space that a visible character follows, after
a word's last letter, and after a single line break, so texts fall into words that
can be encoded alone. Words are told apart by 64-bit hashes, taken over all bytes
of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .shingles import mix, run_hashes, text_slices

#: Distinct words a table holds before it starts afresh; bounds a worker's memory to about 100 MB.
MAX_WORDS = 1 << 20
#: Bytes of text encoded together; a longer text is encoded alone.
SLICE_BYTES = 1 << 20
SPACE, LINE = 32, 10
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: First bytes of characters that are never white space. Others (C2, E1 to E3) lead both kinds, so no cut is made there.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = VISIBLE[0xC3:0xE1] = VISIBLE[0xE4:0xF5] = True
PRINTED = np.zeros(256, bool)
PRINTED[0x21:0x7F] = True
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Second bytes after C3 that do not end a letter: the signs for times and divided.
LATIN, SIGNS = 0xC3, (0x97, 0xB7)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` given by their starts and lengths, joined."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def word_starts(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where words begin in the texts' bytes; each text begins a word, and a space at its end does not.

    ``marks`` tells by byte what is cut off after a letter.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[:-2] = (data[:-1] == SPACE) & VISIBLE[data[1:]]
    cut[offsets[1:] - 1] = False
    letter = LETTER[data]
    ends = letter.copy()
    ends[1:] |= (data[:-1] == LATIN) & (data[1:] != SIGNS[0]) & (data[1:] != SIGNS[1])
    cut[1:-1] |= ends[:-1] & marks[data[1:]]
    cut[2:-1] |= PRINTED[data[:-2]] & (data[1:-1] == LINE) & letter[2:]
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut[:-1])


class WordTable:
    """Token ids by word for one tokenizer."""

    def __init__(self, tokenizer: Tokenizer, max_words: int = MAX_WORDS):
        self.tokenizer, self.max_words = tokenizer, max_words
        self.spaced = np.zeros(tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        # Added tokens are found anywhere in a text, so none of their signs may end a word.
        self.marks = PRINTED & ~LETTER
        self.marks[list("".join(t.content for t in tokenizer.get_added_tokens_decoder().values()).encode())] = False
        self.clear()

    def clear(self) -> None:
        self.hashes, self.entries = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

    def _add(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Encode new words, given by ascending hashes."""
        joined = gather(data, starts, lengths)
        begins = np.cumsum(lengths) - lengths
        plain = (joined[begins] == SPACE) & (np.add.reduceat(joined == SPACE, begins, dtype=np.int64) == 1)
        # Words whose only space comes first are encoded as one text: each begins at a token with a space.
        ids, _ = self._encode([gather(data, starts[plain], lengths[plain]).tobytes().decode()])
        firsts = np.flatnonzero(self.spaced[ids])
        if len(firsts) == plain.sum():
            sizes = np.diff(np.append(firsts, len(ids)))
        else:
            plain, ids, sizes = np.zeros(len(plain), bool), ids[:0], firsts[:0]
        rest = [data[a : a + n].tobytes().decode() for a, n in zip(starts[~plain].tolist(), lengths[~plain].tolist())]
        more, more_sizes = self._encode(rest)
        entries = np.empty(len(hashes), np.int64)
        entries[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(hashes)) + len(self.hashes)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.entries = np.insert(self.hashes, at, hashes), np.insert(self.entries, at, entries)
        self.ids = np.concatenate([self.ids, ids, more])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([sizes, more_sizes]))])

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of ascending hashes in the table, and any position for those that it lacks."""
        return np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of texts as first row, all token ids in order and each text's number of ids; null texts are empty."""
        for row, data, offsets in text_slices(column, SLICE_BYTES):
            if not len(data):
                yield row, np.empty(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
                continue
            starts = word_starts(data, offsets, self.marks)
            ends = np.append(starts[1:], len(data))
            words = run_hashes(data, starts, ends, BYTE_VALUES)
            if len(self.hashes) > self.max_words:
                self.clear()
            words, first, which = np.unique(words, return_index=True, return_inverse=True)
            new = self.hashes[self._find(words)] != words if len(self.hashes) else np.ones(len(words), bool)
            if new.any():
                self._add(words[new], data, starts[first[new]], (ends - starts)[first[new]])
            entries = self.entries[self._find(words)][which]
            begins = self.starts[entries]
            lengths = self.starts[entries + 1] - begins
            until = np.concatenate([[0], np.cumsum(lengths)])
            yield row, gather(self.ids, begins, lengths), np.diff(until[np.searchsorted(starts, offsets)])
