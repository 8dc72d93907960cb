"""Corpus operators against brute force on small made-up tables with nulls, empty texts, ties and repeated rows."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockbook.llm import chat, chunks, fingerprints, mixing, neardup, pieces, quality, repeats, tokenfiles, topk, toxicity
from stockbook.llm.components import components
from stockbook.llm.shingles import shingle_sets
from stockbook.sources.tables import new_output_dir

ROWS = "doc_id long, text string, source string, n_tokens int, score string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))


def sample_texts():
    rng = random.Random(5)
    base = words(rng, 120)
    edited = base.split(" ")
    edited[40] = "other"
    return [base, base, " ".join(edited), base[:300] + words(rng, 60), None, "", " ", "one", "One\n", "a  b   c \n \n d ", "▁x ▁▁y", "x" * 700, "ab" * 300, "<|endoftext|> #", words(rng, 3000), "\U0001f600 né  x", words(rng, 30) + base[50:400]]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns beyond the first two clash with names that operators give their results.
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], 7, "x") for i, t in enumerate(sample_texts())], ROWS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ROWS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_equal_the_library(docs, empty):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = by_id(pieces.encode_documents(docs, decode=True))
    for i, text in enumerate(sample_texts()):
        ids = model.encode(text or "")
        assert (got[i]["ids"], got[i]["decoded"]) == (ids, model.decode(ids) if ids else "")
    assert pieces.piece_digests(empty).count() == 0


def test_slices_hold_little_text_and_every_row(monkeypatch):
    monkeypatch.setattr(chunks, "SLICE_BYTES", 10)
    texts = ["", None, "x" * 25, "ab", "cd", None, "é" * 5, "", "y"]
    batches = [pa.record_batch({"text": pa.array(t, pa.string())}) for t in (texts, [], [None, None], texts[3:])]
    found = [rows.column("text").to_pylist() for rows in chunks.row_slices(batches, "text")]
    assert [t for rows in found for t in rows] == [*texts, None, None, *texts[3:]]
    assert all(sum(len((t or "").encode()) for t in rows[:-1]) < 10 for rows in found)


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenfiles.default_tokenizer())
    path = new_output_dir(spark, "test_tokens")
    tokenfiles.write_token_files(docs, path)
    got, start = by_id(tokenfiles.read_token_files(spark, path)), 0
    for i, text in enumerate(sample_texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [tokenfiles.END]
        assert (got[i]["start"], got[i]["ids"]) == (start, ids)
        start += len(ids)
    tokenfiles.write_token_files(empty, path + "-empty")
    assert tokenfiles.read_token_files(spark, path + "-empty").count() == 0


def test_a_damaged_block_is_noticed():
    ids = np.arange(5000, dtype=np.int32) % 300
    shares, blocks = tokenfiles.encode_section(ids)
    assert (tokenfiles.decode_section(shares, blocks) == ids).all()
    blocks[1]["crc32"] ^= 1
    with pytest.raises(ValueError, match="block 1"):
        tokenfiles.decode_section(shares, blocks)


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cap, share the excess among the rest, until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    return target


def test_mix_meets_its_targets(spark, empty):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "a", "a", "b", "ä", "", None]), 1, "") for i in range(3000)] + [(9000, None, "only null", 1, "")]
    got = mixing.mix_sources(spark.createDataFrame(rows, ROWS)).collect()
    sizes = {}
    for r in got:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    targets = plain_targets(sizes)
    for source, size in sizes.items():
        mine = [r for r in got if r["source"] == source]
        assert all(r["taken"] <= 2 * r["size"] and r["source_size"] == size for r in mine)
        assert mine[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(r["taken"] for r in mine) - targets[source]) <= 10
    assert mixing.mix_sources(empty).count() == 0


def test_repeated_bytes_are_removed(docs, empty):
    seen, got = set(), by_id(repeats.remove_repeats(docs))
    for i, text in enumerate(sample_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        assert got[i]["kept"] == bytes(np.frombuffer(data, np.uint8)[~gone]), i
        assert sum(s["end"] - s["start"] for s in got[i]["spans"]) == gone.sum()
    assert repeats.remove_repeats(empty).count() == 0
    assert repeats.without_repeats(docs).columns == docs.columns


def test_a_passage_in_many_documents_is_not_one_tasks_work(spark, monkeypatch):
    rng = random.Random(8)
    passage = words(rng, 60)
    texts = [words(rng, 30) + passage + words(rng, 10) * (i % 2) for i in range(60)] + [passage[:150] * 2, None]
    given, settle = [], repeats.settle_parts
    monkeypatch.setattr(repeats, "TOGETHER", 20)
    monkeypatch.setattr(repeats, "settle_parts", lambda docs, shared: given.append(shared) or settle(docs, shared))
    got = by_id(repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [r for r in given[0].groupBy("anchor").count().collect() if r["count"] > 20] == []
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        assert got[i]["kept"] == bytes(np.frombuffer(data, np.uint8)[~gone]), i


@pytest.mark.parametrize("short", [2, 64])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, short, empty):
    monkeypatch.setattr(neardup, "SHORT", short)
    rng = random.Random(short)
    texts = sample_texts()
    for _ in range(60):  # copies near the limit of similarity
        copy = texts[0].split(" ")
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    sets, part = [], list(range(len(texts)))
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    got = by_id(neardup.near_duplicates(spark.createDataFrame([(i, t, "", 1, "") for i, t in enumerate(texts)], ROWS)))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [(len(s), p) for s, p in zip(sets, part)]
    assert neardup.near_duplicates(empty).count() == 0


def test_empty_texts_add_no_words_to_the_next():
    texts = ["a b c", None, "one two three", "", "", "one two three", "one two three four five"]
    sets = [s.tolist() for s in shingle_sets(pa.array(texts))]
    assert [len(s) for s in sets] == [1, 0, 1, 0, 0, 1, 1]
    assert sets[2] == sets[5]


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 8)
    row = "shingle long, group long, size long, long long"
    # 121 shingles each, of which similar pairs share 14 first ones: 6 are too few.
    assert neardup._blocks(spark.createDataFrame([(1, i, 121, 6) for i in range(300)], row)).count() == 0
    placed = neardup._blocks(spark.createDataFrame([(1, i, 121 + i % 3, 20) for i in range(300)], row)).collect()
    tasks = {}
    for r in placed:
        tasks.setdefault((r["low"], r["high"]), {})[r["group"]] = r["block"]
    assert max(map(len, tasks.values())) < 100
    met = {(a, b) for (low, high), t in tasks.items() for a in t for b in t if a < b and (low == high or t[a] != t[b])}
    assert len(met) == 300 * 299 // 2


def test_near_copies_among_pages_with_a_common_part(spark, monkeypatch):
    monkeypatch.setattr(neardup, "SHORT", 4)
    monkeypatch.setattr(neardup, "BLOCK", 8)
    common = " ".join(f"c{i}" for i in range(100))
    pages = [common + "".join(f" p{i}x{j}" for j in range(25)) for i in range(80)]
    # The last ten repeat all but the last few words of earlier pages.
    pages += [p.rsplit(" ", 6)[0] + f" q{i} r{i}" for i, p in enumerate(pages[:10])]
    got = by_id(neardup.near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")))
    assert [got[i]["component_id"] for i in range(90)] == [*range(80), *range(10)]


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {60: 50}


def test_top_k_equals_a_full_scan(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(700)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] + [0.0] * 5)]
    whole = topk.whole_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    got = topk.top_k(whole, whole.filter("vec_id % 20 = 0"), 5).collect()
    values = np.floor(np.array([v for _, v in vectors]) * 64).astype(int)
    for q in range(0, 700, 20):
        best = sorted((-int(s), i) for i, s in enumerate(values @ values[q]) if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == best
    none = whole.limit(0)
    assert topk.top_k(none, none).count() == 0


def test_a_search_task_holds_few_vectors_at_a_time(spark, monkeypatch):
    values = np.random.default_rng(2).integers(-20, 20, (10_000, 64)).astype(float)
    whole = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id long, values array<double>")
    unpack = topk._unpack

    def watched(*rows):
        # Whatever came with these rows counts too; all vectors together take 5 MB.
        assert sum(x.get_total_buffer_size() for x in rows) < 1_000_000
        return unpack(*rows)

    monkeypatch.setattr(topk, "_unpack", watched)
    monkeypatch.setattr(topk, "VECTORS", 256)
    monkeypatch.setattr(topk, "QUERIES", 64)
    got = topk.top_k(whole, whole.filter("vec_id % 20 = 0"), 3).groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id"))).alias("best")).collect()
    assert len(got) == 500
    for r in got:
        scores = values @ values[r["query_id"]]
        scores[r["query_id"]] = -np.inf
        assert [b["vec_id"] for b in r["best"]] == np.lexsort((np.arange(len(values)), -scores))[:3].tolist()


def test_chat_reads_back(spark):
    # Made-up turns that hold the template's own control strings.
    nasty = "\\### Assistant: </turn> ok\n: # <\\"
    rows = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (2, 5, "assistant", "b"), (2, None, None, None), (3, 1, "a: b", ""), (3, 1, "a: b", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    want = {1: [("user", nasty), ("assistant", nasty)], 2: [("", ""), ("assistant", "b")], 3: [("a: b", "")] * 2}
    for conv, texts in want.items():
        learned = "".join(t for r, t in texts if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        row = got[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(texts), digest("".join(f"{r}\n{t}\n" for r, t in texts)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), digest(learned))
    assert [got[i]["in_order"] for i in (1, 2, 3)] == [True, False, False]
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_fingerprints_follow_the_text(spark, docs, empty):
    rng = random.Random(4)
    others = spark.createDataFrame([(words(rng, 100),) for _ in range(100)], "text string")
    lexicon = fingerprints.fit_lexicon(docs.select("text").union(others))
    prints = fingerprints.with_fingerprint(docs.select("doc_id", "text"), "text", "p", lexicon)
    first = prints.filter("doc_id = 0").select(F.col("p").alias("q"))
    like = {r["doc_id"]: r["l"] for r in prints.join(first).select("doc_id", fingerprints.likeness(F.col("p"), F.col("q")).alias("l")).collect()}
    assert like[0] == like[1] == 1 and like[2] > 0.4 and like[14] < 0.2 and all(0 <= x <= 1 for x in like.values())
    assert fingerprints.with_fingerprint(empty, "text", "p", fingerprints.fit_lexicon(empty)).count() == 0


def labelled(spark, make):
    rng = random.Random(2)
    rows = [(i, make(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    return spark.createDataFrame([(i, t, "", 1, "") for i, t, _ in rows], ROWS), {i: y for i, _, y in rows}


def test_toxicity_on_held_out_documents(spark, empty):
    # Made-up words stand for insults.
    docs, truth = labelled(spark, lambda rng, bad: words(rng, 40) + (f" {rng.choice(['zorgle', 'blarfing', 'blarfed'])} " * bad) + words(rng, 20))
    seen = spark.createDataFrame([(i, y) for i, y in truth.items() if i % 3], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.model_from_labels(docs, seen))
    right = [(r["score"] >= 0.7) == truth[r["doc_id"]] for r in scored.collect() if r["doc_id"] % 3 == 0]
    assert np.mean(right) > 0.95
    assert toxicity.score_toxicity(empty, toxicity.model_from_labels(empty, seen.limit(0))).count() == 0


def test_quality_on_held_out_documents(spark, docs):
    made, truth = labelled(spark, lambda rng, bad: "BUY NOW!! " * rng.randint(5, 60) if bad else words(rng, 80))
    rows = quality.with_statistics(made)
    seen = spark.createDataFrame([(i, 1 - y) for i, y in truth.items() if i % 3], "doc_id long, label int")
    model = quality.fit_discriminant(rows.join(seen, "doc_id"))
    right = [(r["score"] >= 0.5) != truth[r["doc_id"]] for r in quality.score_statistics(rows, model).collect() if r["doc_id"] % 3 == 0]
    assert np.mean(right) > 0.95
    odd = quality.score_statistics(quality.with_statistics(docs), model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert {r["score"] for r in quality.score_statistics(rows, quality.fit_discriminant(rows.withColumn("label", F.lit(1)).limit(0))).collect()} == {0.5}


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_pipeline_with_repeated_and_missing_ids(spark):
    import corpus_pipeline

    rng = random.Random(6)
    texts = [words(rng, 40) for _ in range(60)]
    rows = [(None if i % 5 == 0 else i, t, "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    # Two texts share an id; other rows are there four times, one of them without text.
    rows += [(1, words(rng, 40), "a", 9), *rows[1:9] * 3, *[(99, None, "a", 0)] * 4]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.distinct().collect()))
    cut = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert len(cut) == len(rows) and sum(r["text"] in texts for r in cut) == 60
    for given in (docs, kept):
        size = {s: 40 * given.filter(F.col("source") == s).filter("text IS NOT NULL").count() for s in "ab"}
        mixed = corpus_pipeline.mix(spark, given, "").collect()
        for source, target in plain_targets(size).items():
            assert abs(40 * sum(r["source"] == source and r["text"] is not None for r in mixed) - target) <= 40
        assert any(r["doc_id"] is None for r in mixed)


def test_frequent_shingles_keep_to_their_bound(spark):
    texts = ["one two three four five"] * 40 + ["six seven eight nine ten"] * 12 + ["eleven twelve thirteen fourteen fifteen"] * 3
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(neardup.frequent_shingles(docs)[1].tolist()) == [12, 40]
    assert neardup.frequent_shingles(docs, most=1)[1].tolist() == [40]
    assert neardup.frequent_shingles(docs, most=0)[1].tolist() == []
