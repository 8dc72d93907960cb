"""A table of distinct text chunks, each tokenised once per task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct chunks a table holds before it starts afresh; bounds its memory to about 40 MB.
MAX_CHUNKS = 1 << 17
#: Bytes of text tokenised together.
SLICE_BYTES = 1 << 19


class ChunkTable:
    """Maps chunks to their token ids; ``encode`` tokenises a list of chunks."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_chunks: int = MAX_CHUNKS):
        self.encode, self.max_chunks = encode, max_chunks
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _add(self, new: list[str]) -> None:
        ids = self.encode(new)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        fresh = np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum()))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.flat = np.concatenate([self.flat, fresh])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def join(self, documents: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents in order, and each document's number of ids."""
        chunks = [c for d in documents for c in d]
        if len(self.index) > self.max_chunks:
            self.clear()
        if new := list(set(chunks).difference(self.index)):
            self._add(new)
        at = np.fromiter(map(self.index.__getitem__, chunks), np.int64, len(chunks))
        starts, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
        bounds = np.cumsum([0, *map(len, documents)])
        return ids, np.diff(np.concatenate([[0], ends])[bounds])


def row_slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``SLICE_BYTES`` of text, so that few texts are Python objects at a time."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = min(len(batch), int(np.searchsorted(ends, before + SLICE_BYTES)) + 1)
            yield batch.slice(start, end - start)
            start = end


def slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The runs of rows of ``row_slices`` with their texts; null texts become empty."""
    for rows in row_slices(batches, text):
        yield rows, [t or "" for t in rows.column(text).to_pylist()]


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
