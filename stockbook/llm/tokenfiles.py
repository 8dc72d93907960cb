"""Write token ids as compressed binary files and read them back.

Documents lie in ascending order in sections of whole documents. A section's ids
are cut into blocks that are coded independently and carry a checksum each. Two
adaptive models guess the next id from the one or two before it. How often guesses
held at their two confidences, and the section's id frequencies, give each id its
interval in a range coder. All blocks of a section advance together, one id at a time.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import new_output_dir
from .spacedwords import WordTable
from .tables import read_corpus_table

TOKENIZER = "byte_bpe_50k.json"
END = 2
#: Ids in a block; ids after which a section ends with its document.
BLOCK, SECTION = 1024, 3 << 20
#: Intervals: 12 bits for "as guessed or not", and for an id by frequency 16 bits, or up to 18 in a section with more different ids.
CHANCE_BITS, ID_BITS, MOST_ID_BITS = 12, 16, 18
LOWEST = np.uint64(1 << 31)
#: Guesses that a block remembers by the last id and by the last two.
SLOTS = (1 << 9, 1 << 10)
#: Confidence after a guess held, by the one before; ends that a chance moves to after a miss and a hit.
SURER = np.array([1, 2, 3, 3], np.int32)
RATE_ENDS = np.array([16, (1 << CHANCE_BITS) - 16], np.int32)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@functools.cache
def _table(tokenizer_file: str) -> WordTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTable(Tokenizer.from_file(tokenizer_file))


class Guesses:
    """For each block in step: what followed the last one and the last two ids before, and how well that held.

    The first row of each array is about the last id, the second about the last two.
    """

    def __init__(self, blocks: int):
        # Each entry is id * 4 + confidence; -4 is empty.
        self.table = np.full(blocks * sum(SLOTS), -4, np.int32)
        self.rows = np.stack([np.arange(blocks) * SLOTS[0], blocks * SLOTS[0] + np.arange(blocks) * SLOTS[1]])
        # A chance for each pair of confidences.
        self.rates = np.full(16 * blocks, 400, np.int32)
        self.rate_rows = np.arange(blocks) * 16
        self.last = np.zeros((2, blocks), np.int64)

    def next(self) -> tuple[np.ndarray, np.ndarray]:
        """The guessed id of each block, negative for none, and its chance out of 2**CHANCE_BITS."""
        one, two = self.last
        self.at = self.rows.copy()
        self.at[0] += one & (SLOTS[0] - 1)
        self.at[1] += (one * 0x2F1 + two) & (SLOTS[1] - 1)
        self.found = self.table.take(self.at)
        self.sure = self.found & 3
        self.rated = self.rate_rows + (self.sure[0] * 4 + self.sure[1])
        self.rate = self.rates.take(self.rated)
        return np.where(self.found[1] >= 0, self.found[1], self.found[0]) >> 2, self.rate

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Take in the ids that came and whether they were as guessed."""
        self.table[self.at] = ids * 4 + SURER.take(self.sure) * (self.found >> 2 == ids)
        self.rates[self.rated] = self.rate + ((RATE_ENDS.take(hit) - self.rate) >> 4)
        self.last[1] = self.last[0]
        self.last[0] = ids


def id_shares(ids: np.ndarray) -> np.ndarray:
    """Shares by id that add up to a power of two, at least one for each id that occurs."""
    counts = np.bincount(ids)
    present = counts > 0
    distinct = int(present.sum())
    whole = 1 << max(ID_BITS, (distinct - 1).bit_length())
    shares = present + counts * (whole - distinct) // max(len(ids), 1)
    shares[np.argmax(shares)] += whole - shares.sum()
    return shares.astype(np.int32)


def _in_step(n: int) -> np.ndarray:
    """Lengths of the blocks that hold ``n`` ids; only the last may be shorter."""
    return np.minimum(BLOCK, n - np.arange(0, n, BLOCK))


def encode_section(ids: np.ndarray) -> tuple[bytes, list[dict]]:
    """The section's id shares, and each block as ``n, crc32, coded``."""
    lengths, shares = _in_step(len(ids)), id_shares(ids)
    id_bits = int(shares.sum()).bit_length() - 1
    total_bits = CHANCE_BITS + id_bits
    below = np.concatenate([[0], np.cumsum(shares)]).astype(np.int32)
    # One column per block; the last is filled up with its last id.
    grid = np.pad(ids.astype(np.int32), (0, len(lengths) * BLOCK - len(ids)), constant_values=int(ids[-1])).reshape(-1, BLOCK).T.copy()
    hits, chances = np.empty(grid.shape, bool), np.empty(grid.shape, np.int32)
    guesses = Guesses(len(lengths))
    for t, now in enumerate(grid):
        guess, chances[t] = guesses.next()
        hits[t] = guess == now
        guesses.learn(now, hits[t])
    # The coder runs backwards so that reading runs forwards.
    state = np.full(len(lengths), LOWEST)
    words, written = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
    for t in range(BLOCK - 1, -1, -1):
        now, hit, split, rest = grid[t], hits[t], chances[t] << id_bits, (1 << CHANCE_BITS) - chances[t]
        low = np.where(hit, 0, split + rest * below.take(now)).astype(np.uint64)
        size = np.where(hit, split, rest * shares.take(now)).astype(np.uint64)
        full = state >= size << np.uint64(63 - total_bits)
        words[t], written[t] = state & np.uint64(0xFFFFFFFF), full
        state >>= full.astype(np.uint64) << np.uint64(5)
        state += state // size * (np.uint64(1 << total_bits) - size) + low
    flat, ends = words.T[written.T].astype("<u4"), np.concatenate([[0], np.cumsum(written.sum(0))])
    raw = ids.astype("<u4")
    blocks = [
        {"n": int(n), "crc32": zlib.crc32(raw[i * BLOCK : i * BLOCK + n]), "coded": int(state[i]).to_bytes(8, "little") + flat[ends[i] : ends[i + 1]].tobytes()}
        for i, n in enumerate(lengths)
    ]
    return zlib.compress(shares.astype("<u4").tobytes(), 1), blocks


def decode_section(shares: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of a section; raises ``ValueError`` where a block does not match its checksum."""
    shares = np.frombuffer(zlib.decompress(shares), "<u4").astype(np.int32)
    below = np.concatenate([[0], np.cumsum(shares)]).astype(np.int32)
    id_bits = int(shares.sum()).bit_length() - 1
    total_bits = CHANCE_BITS + id_bits
    by_share = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    coded = [b["coded"] for b in blocks]
    state = np.array([int.from_bytes(c[:8], "little") for c in coded], np.uint64)
    words = np.frombuffer(b"".join(c[8:] for c in coded) + b"\0" * 4, "<u4").astype(np.uint64)
    at = np.cumsum([0, *(len(c) // 4 - 2 for c in coded[:-1])])
    grid, guesses = np.empty((BLOCK, len(blocks)), np.int32), Guesses(len(blocks))
    for t in range(BLOCK):
        guess, chance = guesses.next()
        value = (state & np.uint64((1 << total_bits) - 1)).astype(np.int32)
        split, rest = chance << id_bits, (1 << CHANCE_BITS) - chance
        hit, beyond = value < split, np.maximum(value - split, 0)
        # Unsigned division is the faster one.
        now = np.where(hit, guess, by_share.take(beyond.view(np.uint32) // rest.view(np.uint32)))
        into = np.where(hit, value, beyond - rest * below.take(now))
        size = np.where(hit, split, rest * shares.take(now))
        state = size.astype(np.uint64) * (state >> np.uint64(total_bits)) + into.astype(np.uint64)
        short = state < LOWEST
        state = np.where(short, (state << np.uint64(32)) | words[np.minimum(at, len(words) - 1)], state)
        at = at + short
        grid[t] = now
        guesses.learn(now, hit)
    lengths = [b["n"] for b in blocks]
    ids = grid.T.ravel()[: BLOCK * (len(blocks) - 1) + lengths[-1]].astype("<u4")
    for i, b in enumerate(blocks):
        if zlib.crc32(ids[i * BLOCK : i * BLOCK + b["n"]]) != b["crc32"]:
            raise ValueError(f"block {i} of a section is damaged")
    return ids


SECTIONS = "part int, before long, n_ids long, documents array<struct<doc_id:long,n:long>>, shares binary, blocks array<struct<n:int,crc32:long,coded:binary>>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end: int = END) -> None:
    """Tokenise whole texts, append ``end`` to each and write the ids under ``path`` in ascending order of ``doc_id``.

    The files are Parquet tables with a row per section, which tells its part of
    the order and the number of ids before it in that part. Null texts are empty, so
    only their end id is written. Rows that repeat a ``doc_id`` are written each, those without
    one first. The tokenizer may have up to 2**MOST_ID_BITS ids.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()
    if Tokenizer.from_file(tokenizer_file).get_vocab_size() > 1 << MOST_ID_BITS:
        raise ValueError(f"{tokenizer_file} has more than {1 << MOST_ID_BITS} ids")

    def section(part: int, before: int, held: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
        ids, lengths = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        shares, blocks = encode_section(ids)
        names = pa.chunked_array([h[2] for h in held]).to_pylist()
        documents = [{"doc_id": d, "n": n} for d, n in zip(names, lengths.tolist())]
        row = {"part": part, "before": before, "n_ids": len(ids), "documents": documents, "shares": shares, "blocks": blocks}
        kinds = pa.schema(
            [("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("n", pa.int64())]))), ("shares", pa.binary())]
            + [("blocks", pa.list_(pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("coded", pa.binary())])))]
        )
        return pa.RecordBatch.from_pylist([row], schema=kinds)

    def run(batches):
        table, held, part, before = _table(tokenizer_file), [], 0, 0
        for rows in batches:
            if not len(rows):
                continue
            part = rows.column("part")[0].as_py()
            for row, ids, lengths in table.encode(rows.column("text")):
                held.append((np.insert(ids, np.cumsum(lengths), end), lengths + 1, rows.column("doc_id").slice(row, len(lengths))))
                if (size := sum(len(h[0]) for h in held)) >= SECTION:
                    yield section(part, before, held)
                    held, before = [], before + size
        if held:
            yield section(part, before, held)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, SECTIONS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document: its ids with the end id, and the number of ids before them in all files."""
    sections = spark.read.schema(SECTIONS).parquet(path)
    # One row for each partition that was written.
    parts = sections.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(c)[row].as_py() for c in ("documents", "shares", "blocks")}
                ids = decode_section(one["shares"], one["blocks"])
                ends = np.concatenate([[0], np.cumsum([d["n"] for d in one["documents"]])])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                names = pa.array([d["doc_id"] for d in one["documents"]], pa.int64())
                part = np.full(len(names), batch.column("part")[row].as_py(), np.int32)
                start = ends[:-1].astype(np.int64) + batch.column("before")[row].as_py()
                yield pa.RecordBatch.from_arrays([pa.array(part), names, pa.array(start), lists], ["part", "doc_id", "start", "ids"])

    ids = sections.mapInArrow(run, "part int, doc_id long, start long, ids array<int>")
    return ids.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Number of ids per document, and the checksum of its ids as little-endian unsigned 32-bit integers."""

    def run(batches):
        for batch in batches:
            lists = batch.column("ids")
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_output_dir(spark, "token_files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path)
    return token_digests(read_token_files(spark, path))
