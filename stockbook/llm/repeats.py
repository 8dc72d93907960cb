"""Remove passages that repeat an earlier one, byte by byte and across all documents.

Every string of ``LENGTH`` bytes has an anchor: its short substring with the
least hash, the first if several have it. Equal strings have equal anchors at
equal places, so texts are cut into segments of strings with a common anchor, and
only segments with equal anchors can share a string. Copies of a whole segment
are settled by its hash. The others are put in suffix order column by column:
each round inserts one symbol of every segment before its suffix and updates the
order and the common prefixes of neighbours, reading both front to back. An
anchor with too many segments for one task has its strings settled by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import row_slices
from .shingles import BASE, BASE_INVERSE, mix, powers, text_slices
from .tables import read_corpus_table, spare, stored

#: Bytes of a repeated string and of an anchor; anchors that one string can choose from.
LENGTH, ANCHOR = 100, 24
CHOICES = LENGTH - ANCHOR + 1
VALUES = mix(np.arange(1001, 1257, dtype=np.uint64))
#: Segments put in order together; those of an anchor with more are settled by hashes of their strings.
TOGETHER = 1 << 15


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` over every run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = pick(x[: len(x) - step], x[step:]), done + step
    return x


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into segments: first and last string start, anchor position, hashes of anchor and segment."""
    none = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    if len(data) < LENGTH:
        return none
    total = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[data] * powers(BASE, len(data))[: len(data)], dtype=np.uint64)])
    inverse = powers(BASE_INVERSE, len(data))
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    least = _sliding(hashes, CHOICES, np.minimum)
    # Strings must not run over the end of their text.
    inside = np.ones(len(least) + 1, bool)
    inside[-1] = False
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    edge = np.concatenate([[True], least[1:] != least[:-1]]) | np.concatenate([[True], ~inside[:-2]])
    first = np.flatnonzero(edge & inside[:-1])
    if not len(first):
        return none
    stop = np.flatnonzero(np.concatenate([edge, [True]]) | ~inside)
    last = stop[np.searchsorted(stop, first, "right")] - 1
    # A position is an anchor if it is the least of some string, so equal to the greatest of the least values around it.
    padded = np.concatenate([np.zeros(CHOICES - 1, np.uint64), least, np.zeros(CHOICES - 1, np.uint64)])
    anchors = np.flatnonzero(_sliding(padded, CHOICES, np.maximum) == hashes)
    low, high = np.searchsorted(anchors, first), np.searchsorted(anchors, last + CHOICES - 1, "right")
    count = high - low
    run = np.repeat(np.arange(len(first)), count)
    at = anchors[np.arange(len(run)) - np.repeat(np.cumsum(count) - count - low, count)]
    same = hashes[at] == least[first[run]]
    run, at = run[same], at[same]
    # In text with a short period the anchor recurs; each one serves the strings that start after the one before.
    before = np.where(np.concatenate([[False], run[1:] == run[:-1]]), np.concatenate([[0], at[:-1] + 1]), 0)
    first, last = np.maximum(first[run], before), np.minimum(last[run], at)
    kept = first <= last
    first, last, at = first[kept], last[kept], at[kept]
    content = mix((total[last + LENGTH] - total[first]) * inverse[first] + (last - first).astype(np.uint64))
    return first, last, at, hashes[at], content


SEGMENT = "anchor long, content long, doc_id long, start int, strings int, lead int"


def text_segments(docs: DataFrame) -> DataFrame:
    """The segments of each text, one row for each distinct one in it.

    ``start`` is the place of its first string, ``strings`` their number and
    ``lead`` the anchor's distance from ``start``. Later copies within the text
    come without ``anchor``, as they are settled.
    """

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                first, last, at, anchor, content = segments(data, offsets)
                text = np.searchsorted(offsets, first, "right") - 1
                order = np.lexsort((first, content, text))
                again = np.zeros(len(first), bool)
                again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
                start, count = first - offsets[text], last - first + 1
                if again.any():
                    # Copies in a row, as in text with a short period, become one row.
                    copies = np.flatnonzero(again)
                    joins = (np.diff(copies) == 1) & (text[copies[1:]] == text[copies[:-1]]) & (first[copies[1:]] == last[copies[:-1]] + 1)
                    heads = np.concatenate([[True], ~joins])
                    ends = np.append(np.flatnonzero(heads)[1:], len(copies)) - 1
                    count[copies[heads]] = last[copies[ends]] - first[copies[heads]] + 1
                    drop = np.zeros(len(first), bool)
                    drop[copies[~heads]] = True
                else:
                    drop = again
                k = ~drop
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": pa.array(anchor[k].view(np.int64), mask=again[k]),
                        "content": pa.array(content[k].view(np.int64), mask=again[k]),
                        "doc_id": pa.array(ids[row + text[k]]),
                        "start": pa.array(start[k].astype(np.int32)),
                        "strings": pa.array(count[k].astype(np.int32)),
                        "lead": pa.array((at - first)[k].astype(np.int32)),
                    }
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SEGMENT)


def settle_copies(found: DataFrame) -> DataFrame:
    """Of the sorted segments, those that copy an earlier one, without ``anchor``, and first copies whose anchor others share."""

    def plain(batch: pa.RecordBatch) -> pa.RecordBatch:
        """All batches need one schema, whatever the fields of Spark's own say about nulls."""
        return pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)

    def run(batches):
        key = None  # the last row's anchor, content, document and start
        wait = None  # the latest first copy, and whether its anchor has had others
        for batch in batches:
            anchor, content, doc, start = (batch.column(c).to_numpy() for c in ("anchor", "content", "doc_id", "start"))
            if not len(anchor):
                continue
            new = np.concatenate([[key is None or (anchor[0], content[0]) != key[:2]], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])
            # A row that repeats the very place of the first copy is that copy.
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first_doc, first_start = np.where(at >= 0, doc[at], key[2] if key else 0), np.where(at >= 0, start[at], key[3] if key else 0)
            copies = ~new & ((doc != first_doc) | (start != first_start))
            key = (anchor[-1], content[-1], first_doc[-1], first_start[-1])
            gone = batch.filter(pa.array(copies)).drop_columns(["anchor", "content"])
            n = len(gone)
            yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), *gone.columns], batch.schema.names)
            firsts = pa.Table.from_batches([*([wait[0]] if wait else []), batch.filter(pa.array(new))]).combine_chunks()
            if not len(firsts):
                continue
            keys = firsts.column("anchor").to_numpy()
            same = keys[1:] == keys[:-1]
            shared = np.concatenate([[bool(wait and wait[1])], same]) | np.concatenate([same, [False]])
            tail = firsts.slice(len(firsts) - 1).to_batches()[0]
            yield from map(plain, firsts.slice(0, len(firsts) - 1).filter(pa.array(shared[:-1])).to_batches())
            wait = (tail, bool(shared[-1]))
        if wait and wait[1]:
            yield plain(wait[0])

    rows = found.filter("anchor IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
    return rows.mapInArrow(run, SEGMENT).unionByName(found.filter("anchor IS NULL"))


def later_strings(symbols: np.ndarray, group: np.ndarray, owned: np.ndarray, age: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings also occur in an older segment of the same group, by column-wise suffix ordering.

    ``symbols`` has a row per segment, aligned at the anchors, with 256 outside
    it; ``owned`` marks the columns where one of its strings starts; lower
    ``age`` is older.
    """
    n, width = symbols.shape
    order = np.argsort(group, kind="stable")
    common = np.where(np.concatenate([[False], group[order][1:] == group[order][:-1]]), 0, -1)
    later = np.zeros(owned.shape, bool)
    for column in range(width - 1, -1, -1):
        # Insert this column's symbols: suffixes stay in order among those with equal first symbols.
        keys = group[order] * 257 + symbols[order, column]
        moved = np.argsort(keys, kind="stable")
        joined = keys[moved[1:]] == keys[moved[:-1]]
        now = np.where(np.concatenate([[False], group[order][moved][1:] == group[order][moved][:-1]]), 0, -1)
        a, b = moved[:-1][joined] + 1, moved[1:][joined] + 1
        if len(a):
            # Neighbours share one symbol more than the least prefix common to all that stood between them.
            ranges = np.stack([a, b], 1).ravel()
            now[1:][joined] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
        order, common = order[moved], now
        if column < owned.shape[1] and owned[:, column].any():
            heads = np.flatnonzero(common < length)
            ages = np.where(owned[order, column], age[order], np.iinfo(np.int64).max)
            oldest = np.repeat(np.minimum.reduceat(ages, heads), np.diff(np.append(heads, n)))
            later[order, column] = owned[order, column] & (ages > oldest)
    return later


def segment_bytes(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The segments ``shared`` with their ``bytes``."""

    def run(batches):
        for batch in row_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            rows = [[(s["anchor"], s["start"], s["strings"], s["lead"], t[s["start"] : s["start"] + s["strings"] + LENGTH - 1]) for s in found] for t, found in zip(texts, batch.column("found").to_pylist())]
            flat = list(zip(*(x for r in rows for x in r))) or [()] * 5
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(r) for r in rows])
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, flat, kinds)], ["doc_id", "anchor", "start", "strings", "lead", "bytes"])

    places = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings", "lead")).alias("found"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.join(places, "doc_id").mapInArrow(run, "doc_id long, anchor long, start int, strings int, lead int, bytes binary")


def settle_crowded(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """What ``settle_parts`` gives, by a hash of each string, so that no task needs all segments of an anchor."""

    def run(batches):
        for batch in batches:
            doc, start, strings = (batch.column(c).to_numpy() for c in ("doc_id", "start", "strings"))
            for row, data, offsets in text_slices(batch.column("bytes")):
                rows = slice(row, row + len(offsets) - 1)
                count = strings[rows].astype(np.int64)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(offsets[:-1], count) + within
                total = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[data] * powers(BASE, len(data))[: len(data)], dtype=np.uint64)])
                hashes = mix((total[at + LENGTH] - total[at]) * powers(BASE_INVERSE, len(data))[at])
                begin = np.repeat(start[rows], count)
                yield pa.RecordBatch.from_pydict({"string": hashes.view(np.int64), "doc_id": np.repeat(doc[rows], count), "at": (begin + within).astype(np.int32), "start": begin})

    strings = segment_bytes(docs, shared).mapInArrow(run, "string long, doc_id long, at int, start int")
    firsts = strings.groupBy("string").agg(F.min(F.struct("doc_id", "at", "start")).alias("first")).select("first.*")
    # Keyed by segment, not by string: a string in many documents would meet in one task.
    firsts = firsts.groupBy("doc_id", "start").agg(F.array_sort(F.collect_list("at")).alias("firsts"))
    edges = F.concat(F.array(F.col("start") - 1), F.coalesce("firsts", F.array().cast("array<int>")), F.array(F.col("start") + F.col("strings")))
    gaps = F.transform("edges", lambda a, i: F.struct((a + 1).alias("start"), (F.get("edges", i + 1) - a - 1).alias("strings")))
    runs = shared.select("doc_id", "start", "strings").join(firsts, ["doc_id", "start"], "left").select("doc_id", edges.alias("edges"))
    return runs.select("doc_id", F.explode(F.filter(gaps, lambda g: g["strings"] > 0)).alias("run")).select("doc_id", "run.*")


def settle_parts(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Runs of strings, as ``doc_id, start, strings``, that first copies of segments share with older ones."""

    def compare(table: pa.Table):
        anchor, doc, start, strings, lead = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "start", "strings", "lead"))
        symbols = np.full((len(anchor), CHOICES - 1 + LENGTH), 256, np.int16)
        owned = np.zeros((len(anchor), CHOICES), bool)
        for i, (text, n, shift) in enumerate(zip(table.column("bytes").to_pylist(), strings, CHOICES - 1 - lead)):
            symbols[i, shift : shift + len(text)] = np.frombuffer(text, np.uint8)
            owned[i, shift : shift + n] = True
        age = np.empty(len(anchor), np.int64)
        age[np.lexsort((start + lead, doc))] = np.arange(len(anchor))
        later = later_strings(symbols, np.unique(anchor, return_inverse=True)[1], owned, age)
        edges = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1]
        begin = start[row] + low - (CHOICES - 1 - lead[row])
        return pa.RecordBatch.from_pydict({"doc_id": pa.array(doc[row]), "start": pa.array(begin.astype(np.int32)), "strings": pa.array((high - low).astype(np.int32))})

    def run(batches):
        wait: list[pa.RecordBatch] = []
        for batch in batches:
            wait.append(batch)
            if sum(map(len, wait)) >= TOGETHER:
                table = pa.Table.from_batches(wait)
                keys = table.column("anchor").to_numpy()
                if full := int(np.searchsorted(keys, keys[-1])):
                    yield compare(table.slice(0, full))
                    wait = table.slice(full).to_batches()
        if sum(map(len, wait)):
            yield compare(pa.Table.from_batches(wait))

    return segment_bytes(docs, shared).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, start int, strings int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: unmerged ``start, end`` byte ranges that repeat earlier text, for documents that have any.

    Rows without a ``doc_id`` have no place in the order: nothing in them counts as repeated or as said before.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    settled = stored(settle_copies(text_segments(docs)), "segments")
    shared = settled.filter("anchor IS NOT NULL")
    crowded = stored(shared.groupBy("anchor").count().filter(F.col("count") > TOGETHER).select("anchor"), "crowded_anchors")
    if crowded.isEmpty():
        parts = settle_parts(docs, shared)
    else:
        # At most one anchor for every TOGETHER segments, so few enough to broadcast.
        few, many = (shared.join(F.broadcast(crowded), "anchor", how) for how in ("left_anti", "left_semi"))
        parts = settle_parts(docs, few).unionByName(settle_crowded(docs, many))
    spans = settled.filter("anchor IS NULL").select("doc_id", "start", "strings").unionByName(parts)
    end = (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end")
    return stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", end)).alias("spans")), "repeated_spans")


def merge(spans: np.ndarray) -> np.ndarray:
    """Join ranges that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    heads = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[heads, 0], reach[np.append(heads[1:], len(spans)) - 1]], 1)


def cut(data: bytes, found: pa.StructScalar) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside the ranges found, and those ranges merged."""
    if not found.is_valid:
        return data, []
    ranges = merge(np.stack([x.to_numpy() for x in found.values.flatten()], 1).astype(np.int64)).tolist()
    edges = [0, *(x for r in ranges for x in r), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), ranges


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of any ``LENGTH``-byte string that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same one and a smaller start.
    Returns ``doc_id, n_bytes, kept, spans`` with the UTF-8 bytes left, which may
    end within a character, and the removed ranges, merged. Null texts are empty.
    Rows that repeat a ``doc_id`` count as one document and lose the same ranges;
    rows without one are kept whole.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in row_slices(batches, "text"):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            kept, spans = zip(*map(cut, texts, batch.column("spans")))
            spans = [[{"start": a, "end": b} for a, b in s] for s in spans]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(map(len, texts), pa.int64()), "kept": pa.array(kept, pa.binary()), "spans": pa.array(spans, ranges)})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(repeated_spans(docs), "doc_id", "left").mapInArrow(run, f"doc_id {kind}, n_bytes long, kept binary, spans array<struct<start:int,end:int>>")


def without_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from ``text``; characters cut in half go too.

    Rows without a ``doc_id`` are kept whole.
    """
    own, found = spare(docs, "_id"), spare(docs, "_spans")

    def run(batches):
        for batch in row_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            kept = [None if t is None else cut(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(texts, batch.column(found))]
            rows = batch.drop_columns([found])
            yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(kept, pa.string()))

    spans = repeated_spans(docs).select(F.col("doc_id").alias(own), F.col("spans").alias(found))
    return docs.join(spans, docs["doc_id"] == spans[own], "left").drop(own).mapInArrow(run, docs.schema)


def strip_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
