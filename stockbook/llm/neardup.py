"""Near-duplicate documents by an exact join on the Jaccard similarity of word shingles.

Two sets that are similar enough share an element among the first few of each,
in any order common to all sets. Frequent shingles come last in that order, so
lists of documents by shingle stay short. Documents with the same set join as one
group; pairs of groups that share too few first elements are dropped, and the
texts of the others are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import components
from .shingles import mix, shingle_sets
from .tables import read_corpus_table, stored

#: Similarity from which documents link, in hundredths.
SIMILAR = 75
#: Shingles in more documents than this come last, most frequent at the very end.
FREQUENT = 8
#: At most this many shingles are told apart by their frequency; the limit above rises if more exceed it.
MOST_FREQUENT = 1 << 21
#: Lists up to this length give all their pairs at once.
SHORT = 64
#: Members of a long list in one block; a task compares two blocks, each of at most three times as many.
BLOCK = 512


def prefix_length(n):
    """How many first elements of a set suffice to meet every similar set."""
    return n - (SIMILAR * n + 99) // 100 + 1


def frequent_shingles(docs: DataFrame, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, and counts of the shingles in more than ``FREQUENT`` documents.

    Counted are those that can get into a prefix: the least hashes of each
    document, and what repeats so often within a batch that it may displace them.
    """

    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            first = [s[: prefix_length(len(s)) * 5 // 4 + 1] for s in sets]
            found, counts = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
            kept = counts > 2
            kept[np.searchsorted(found, np.concatenate([*first, np.empty(0, np.uint64)]))] = True
            yield pa.RecordBatch.from_pydict({"shingle": found[kept].view(np.int64), "n": counts[kept]})

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = stored(counts.filter(F.col("n") > FREQUENT), "frequent_shingles")
    # Steps of a quarter power of two: few enough to choose the limit here.
    steps = often.groupBy(F.floor(4 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    total = np.cumsum([row["count"] for row in steps])
    fit = [row["step"] for row, n in zip(steps, total) if n <= most]
    rows = often.filter(F.floor(4 * F.log2("n")) >= min(fit, default=1 << 10)).toArrow()
    hashes, numbers = rows.column("shingle").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(hashes)
    return hashes[order], numbers[order]


def with_prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, n_shingles, content, prefix``: set size, a hash of the whole set and its first elements.

    The prefix is given once per set and task, and is null in further copies.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        hashes, counts = frequent
        given: set[int] = set()
        for batch in batches:
            sizes, contents, prefixes = [], [], []
            for s in shingle_sets(batch.column("text")):
                content = int(mix(s + np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0
                sizes.append(len(s))
                contents.append(content)
                if not len(s) or content in given:
                    prefixes.append(None)
                    continue
                if len(given) < 1_000_000:
                    given.add(content)
                first = prefix_length(len(s))
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, s), len(hashes) - 1)
                    rank = np.where(hashes[at] == s, counts[at], 0)
                    if rank.any():
                        s = s[np.argsort(rank, kind="stable")]
                prefixes.append(s[:first].view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "content": pa.array(contents, pa.int64()),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, content long, prefix array<long>")


def _pairs(starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """All pairs of groups within each of the lists, as rows of two."""
    found = [np.empty((0, 2), np.int64)]
    for n in np.unique(lengths):
        rows = groups[starts[lengths == n][:, None] + np.arange(n)]
        a, b = np.triu_indices(n, 1)
        found.append(np.stack([rows[:, a].ravel(), rows[:, b].ravel()], 1))
    return np.concatenate(found)


def shared_lists(prefixes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of groups that share first elements.

    Short lists give each of their pairs with ``n``, the number of elements it
    shares there, and no ``shingle``. A long list gives its least group with each
    other one, under its ``shingle``.
    """
    names = ("shingle", "a", "b", "n")

    def emit(shingles: np.ndarray, groups: np.ndarray):
        if not len(shingles):
            return
        keep = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (groups[1:] != groups[:-1])])
        shingles, groups = shingles[keep], groups[keep]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        lengths = np.diff(np.append(starts, len(shingles)))
        short = (lengths > 1) & (lengths <= SHORT)
        pairs = _pairs(starts[short], lengths[short], groups)
        if len(pairs):
            pairs = pairs[np.lexsort(pairs.T)]
            first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(1)]))
            counts = np.diff(np.append(first, len(pairs)))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(first), pa.int64()), pa.array(pairs[first, 0]), pa.array(pairs[first, 1]), pa.array(counts)], names)

    def run(batches):
        # Rows come sorted; the last list of a batch waits for the next batch.
        wait: list[np.ndarray] = []
        leader = None  # (shingle, group) of a long list under way
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("shingle", "group")])
            if leader and len(rows[0]):
                end = int(np.searchsorted(rows[0], leader[0], "right"))
                more = np.unique(rows[1, :end])
                more = more[more != leader[1]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(more), leader[0])), pa.array(np.full(len(more), leader[1])), pa.array(more), pa.array(np.ones(len(more), np.int64))], names)
                rows, leader = rows[:, end:], leader if end == len(rows[0]) else None
            rows = np.concatenate([*wait, rows], 1)
            wait = []
            if not len(rows[0]):
                continue
            starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
            for start, end in zip(starts, np.append(starts[1:], len(rows[0]))):
                if end - start > SHORT and len(members := np.unique(rows[1, start:end])) > SHORT:
                    n = len(members) - 1
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, rows[0, start])), pa.array(np.full(n, members[0])), pa.array(members[1:]), pa.array(np.ones(n, np.int64))], names)
                    leader = (rows[0, start], members[0]) if end == len(rows[0]) else None
                    rows[1, start:end] = members[0]
            cut = starts[-1]
            wait = [] if leader else [rows[:, cut:]]
            yield from emit(*rows[:, :cut])
        for rows in wait:
            yield from emit(*rows)

    rows = prefixes.select(F.explode("prefix").alias("shingle"), F.col("content").alias("group"))
    return rows.repartition("shingle").sortWithinPartitions("shingle", "group").mapInArrow(run, "shingle long, a long, b long, n long")


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the document pairs ``a, b`` whose whole texts are similar."""

    def run(batches):
        for batch in batches:
            a, b = (shingle_sets(batch.column(c)) for c in ("text_a", "text_b"))
            both = [len(np.intersect1d(x, y, assume_unique=True)) * 100 >= SIMILAR * len(np.union1d(x, y)) for x, y in zip(a, b)]
            yield batch.select(["a", "b"]).filter(pa.array(both, pa.bool_()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = {c: docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"}
    return pairs.select("a", "b").join(texts["a"], "a").join(texts["b"], "b").select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row: documents tied by links share the least id among them.

    Documents link when their sets of ``WIDTH``-word shingles have a Jaccard
    similarity of ``SIMILAR`` hundredths or more. Null texts and texts without
    words have no shingles and no links.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(with_prefixes(docs, frequent_shingles(docs)), "shingle_prefixes")
    groups = stored(rows.filter("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("size")), "shingle_groups")
    lists = stored(shared_lists(rows.filter("prefix IS NOT NULL")), "shingle_lists")

    def by_document(pairs: DataFrame) -> DataFrame:
        """Replace groups by their first documents, least first, and drop pairs whose sizes or shared elements rule a link out."""
        a, b = (groups.select(F.col("content").alias(x), F.col("doc").alias(f"doc_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
        small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
        # What a similar pair shares beyond the prefix of one set lies in that set's other elements.
        beyond = F.greatest(*(F.col(f"size_{x}") - prefix_length_column(F.col(f"size_{x}")) for x in "ab"))
        needed = F.ceil(SIMILAR * (small + large) / (100 + SIMILAR)) - beyond
        return pairs.join(a, "a").join(b, "b").filter((100 * small >= SIMILAR * large) & (F.col("n") >= needed)).select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))

    every = F.lit(1 << 40)
    counted = lists.filter("shingle IS NULL").groupBy("a", "b").agg(F.sum("n").alias("n"))
    led = lists.filter("shingle IS NOT NULL").select("a", "b").distinct().withColumn("n", every)
    pairs = stored(by_document(counted.unionByName(led)).distinct(), "shingle_pairs")
    # Only these documents are compared from here on, so all texts move once.
    long = lists.filter("shingle IS NOT NULL").select(F.explode(F.array("a", "b")).alias("content")).distinct()
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(groups.join(long, "content").select(F.col("doc").alias("doc_id")))
    docs = stored(docs.join(stored(compared.distinct(), "shingle_compared"), "doc_id", "left_semi"), "shingle_texts")
    links = stored(similar_pairs(docs, pairs), "similar_pairs")
    found = components(links)
    # Long lists gave pairs with one member only: try some others, then all that are still apart.
    members = stored(_untied(lists, groups, found), "shingle_members")
    if not members.isEmpty():
        pairs = by_document(_some_apart(members).distinct().withColumn("n", every))
        links = links.unionByName(stored(similar_pairs(docs, stored(pairs, "shingle_pairs")), "similar_pairs"))
        members = stored(_untied(lists, groups, components(links)), "shingle_members")
        own = stored(members.groupBy("group").agg(*(F.first(c).alias(c) for c in ("doc", "label", "size")), F.collect_set("shingle").alias("lists")), "shingle_members")
        links = links.unionByName(stored(similar_pairs(docs, stored(_short_and_long(counted, own), "shingle_pairs")), "similar_pairs"))
        links = links.unionByName(stored(_all_apart(docs, own), "similar_pairs"))
        found = components(links)
    tied = groups.join(found, groups["doc"] == found["node"], "left").select("content", F.coalesce("component", "doc").alias("component_id"))
    return rows.join(tied, "content", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def prefix_length_column(n):
    return n - F.floor((SIMILAR * n + 99) / 100) + 1


def _untied(lists: DataFrame, groups: DataFrame, found: DataFrame) -> DataFrame:
    """``shingle, group, label, size, doc`` for the members of long lists that hold several components."""
    labels = groups.join(found, groups["doc"] == found["node"], "left").select(F.col("content").alias("group"), F.coalesce("component", "doc").alias("label"), "size", "doc")
    members = lists.filter("shingle IS NOT NULL").select("shingle", F.explode(F.array("a", "b")).alias("group")).distinct().join(labels, "group")
    mixed = members.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("shingle")
    return members.join(mixed, "shingle")


def _some_apart(members: DataFrame, tries: int = 4) -> DataFrame:
    """Pairs of each member with the next few of its list in random order that belong to other components."""
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("group", "shingle"), "group")
    following = F.array(*(F.lead(F.struct("group", "label"), k).over(order) for k in range(1, tries + 1)))
    others = members.withColumn("_next", following).select("group", F.explode(F.filter("_next", lambda m: m["label"] != F.col("label"))).alias("_other"))
    return others.select(F.least("group", "_other.group").alias("a"), F.greatest("group", "_other.group").alias("b"))


def _short_and_long(counted: DataFrame, own: DataFrame) -> DataFrame:
    """Document pairs from different components that share elements in short lists and, with those in long ones, enough to be similar."""
    a, b = (own.select(F.col("group").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("doc", "label", "size", "lists"))) for x in "ab")
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    needed = F.ceil(SIMILAR * (small + large) / (100 + SIMILAR)) - (large - prefix_length_column(large))
    shared = F.col("n") + F.size(F.array_intersect("lists_a", "lists_b"))
    # Pairs with enough in short lists alone have been compared.
    open_ = (F.col("label_a") != F.col("label_b")) & (100 * small >= SIMILAR * large) & (F.col("n") < needed) & (shared >= needed)
    return counted.join(a, "a").join(b, "b").filter(open_).select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))


def _blocks(members: DataFrame) -> DataFrame:
    """Each member of a long list once for every pair of blocks to compare it in, with its own ``block`` and the pair, ``low, high``.

    Members have ``long``, how many such lists they are in. Pairs that share
    nothing else must share enough of those. Members are counted by size and
    ``long``, in steps; steps without partners are left out, the others dealt to blocks.
    """
    most = BLOCK

    def plan(table: pa.Table) -> pa.Table:
        low, high, long, count = (table.column(c).to_numpy() for c in ("least", "greatest", "long", "count"))
        beyond = high - prefix_length(high)

        def partners(i: int) -> np.ndarray:
            needed = -(-SIMILAR * (low[i] + low) // (100 + SIMILAR)) - np.maximum(beyond[i], beyond)
            return (100 * high >= SIMILAR * low[i]) & (100 * high[i] >= SIMILAR * low) & (np.minimum(long[i], long) >= needed)

        kept = np.array([partners(i).any() for i in range(len(low))])
        # Neighbours in size share blocks; a step with more members than a block has several.
        before = np.cumsum(np.where(kept, count, 0)) - np.where(kept, count, 0)
        first, parts = before // most, -(-count // most)
        with_ = []
        for i in np.flatnonzero(kept):
            found = np.flatnonzero(partners(i) & kept)
            with_.append(np.unique(np.concatenate([np.arange(first[j], first[j] + parts[j]) for j in found])))
        chosen = table.select(["shingle", "size_step", "long_step"]).filter(pa.array(kept))
        return chosen.append_column("first", pa.array(first[kept])).append_column("parts", pa.array(parts[kept])).append_column("partners", pa.array(with_, pa.list_(pa.int64())))

    # Steps are single sizes for small sets and about 2% wide for large ones.
    steps = (F.floor(64 * F.log2("size")).alias("size_step"), F.floor(4 * F.log2("long")).alias("long_step"))
    columns, members = members.columns, members.select("*", *steps)
    kinds = members.groupBy("shingle", "size_step", "long_step").agg(F.min("size").alias("least"), F.max("size").alias("greatest"), F.max("long").alias("long"), F.count("*").alias("count"))
    kinds = kinds.groupBy("shingle").applyInArrow(lambda t: plan(t.sort_by([("size_step", "ascending"), ("long_step", "ascending")])), "shingle long, size_step long, long_step long, first long, parts long, partners array<long>")
    placed = members.join(stored(kinds, "shingle_blocks"), ["shingle", "size_step", "long_step"])
    placed = placed.select(*columns, (F.col("first") + F.pmod(F.xxhash64("group"), "parts")).alias("block"), F.explode("partners").alias("_other"))
    return placed.select(*columns, "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))


def _all_apart(docs: DataFrame, own: DataFrame) -> DataFrame:
    """All similar pairs from different components that share first elements in long lists only, each found under its first common one.

    Pairs that share too few of these lists to be similar are not compared.
    """
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def shared(lists: np.ndarray, rows: np.ndarray, n: int, low: int, high: int) -> np.ndarray:
        """How many of the lists from ``low`` to ``high`` each two of ``n`` members share."""
        both = np.zeros((n, n), np.float32)
        for start in range(low, high, 4096):
            inside = (lists >= start) & (lists < min(high, start + 4096))
            held = np.zeros((n, min(high, start + 4096) - start), np.float32)
            held[rows[inside], lists[inside] - start] = 1
            both += held @ held.T
        return both

    def run(table: pa.Table) -> pa.Table:
        now, low, high = (table.column(c)[0].as_py() for c in ("shingle", "low", "high"))
        doc, label, size, block = (table.column(c).to_numpy() for c in ("doc", "label", "size", "block"))
        lists = table.column("lists").combine_chunks()
        names, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        rows, here = np.repeat(np.arange(len(doc)), np.diff(lists.offsets.to_numpy())), int(np.searchsorted(names, now))
        earlier, beyond = shared(at, rows, len(doc), 0, here), size - prefix_length(size)
        needed = -(-SIMILAR * (size[:, None] + size) // (100 + SIMILAR)) - np.maximum(beyond[:, None], beyond)
        alike = 100 * np.minimum(size[:, None], size) >= SIMILAR * np.maximum(size[:, None], size)
        open_ = (label[:, None] < label) & alike & (earlier == 0) & (shared(at, rows, len(doc), here, len(names)) >= needed)
        if low != high:
            open_ &= block[:, None] != block
        found = []
        if open_.any():
            sets = list(shingle_sets(table.column("text").combine_chunks()))
            for a in np.flatnonzero(open_.any(1)):
                others = np.flatnonzero(open_[a])
                one, rest = sets[a], np.concatenate([sets[b] for b in others])
                hits = one[np.minimum(np.searchsorted(one, rest), len(one) - 1)] == rest
                both = np.add.reduceat(hits, np.cumsum([0, *size[others][:-1]]), dtype=np.int64)
                same = others[both * 100 >= SIMILAR * (len(one) + size[others] - both)]
                found += [(doc[a], doc[b]) for b in same]
        return pa.table({"a": pa.array([min(x) for x in found], pa.int64()), "b": pa.array([max(x) for x in found], pa.int64())})

    members = own.select("*", F.explode("lists").alias("shingle"), F.size("lists").alias("long"))
    rows = _blocks(members).join(texts, "doc")
    return rows.groupBy("shingle", "low", "high").applyInArrow(run, "a long, b long").select(F.col("a").cast(kind), F.col("b").cast(kind))


def link_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))
