"""SentencePiece encoding and decoding with a table of distinct words.

SentencePiece turns spaces into the marker ``▁``. When no piece of a model holds
a marker after another character, merges never cross from one marked word into
the next, so each distinct marked word is segmented once and its ids are joined
back by position. The result equals that of encoding the whole text.
"""

from __future__ import annotations

import functools
import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chunks import ChunkTable, id_lists, slices
from .tables import read_corpus_table

MARK = "▁"
MODEL = "piece_bpe_32k.model"


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def crosses_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether some piece holds a marker after another character."""
    return any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size()))


def marked_words(text: str) -> list[str]:
    """Cut a text into words with the spaces before them; the added first space is the model's own."""
    if not text:
        return []
    text = " " + text.replace(MARK, " ")
    if "  " in text or text[-1] == " ":
        return re.findall(" +[^ ]*", text)
    return [" " + w for w in text[1:].split(" ")]


@functools.cache
def _loaded(model_file: str) -> sentencepiece.SentencePieceProcessor:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if crosses_words(model) or model.encode("a") == model.encode(" a"):
        raise ValueError(f"{model_file}: pieces cross words or spaces are dropped, so words cannot be encoded alone")
    return model


def chunk_table(model: sentencepiece.SentencePieceProcessor) -> ChunkTable:
    # The model adds the first space itself, but not to an empty text.
    alone = [model.piece_to_id(MARK)]

    def encode(words: list[str]) -> list[list[int]]:
        return [ids or alone for ids in model.encode([w[1:] for w in words], num_threads=1)]

    return ChunkTable(encode)


def encode_documents(docs: DataFrame, model_file: str | None = None, decode: bool = False) -> DataFrame:
    """Token ids of each document's whole text, without begin and end ids.

    Returns ``doc_id, ids`` and, with ``decode``, the text that the model decodes
    from those ids as ``decoded``. Null and empty texts give no ids and an empty
    text; every row gives one row, repeated ones too; other columns are ignored.
    """
    model_file = model_file or default_model()

    def run(batches):
        # Workers outlive their tasks; the table must not, or later jobs would run short of memory.
        model = _loaded(model_file)
        table = chunk_table(model)
        for rows, texts in slices(batches, "text"):
            ids, lengths = table.join([w if t else [] for t in texts for w in [marked_words(t)]])
            columns = {"doc_id": rows.column("doc_id"), "ids": id_lists(ids, lengths)}
            if decode:
                columns["decoded"] = pa.array([model.decode(x.tolist()) if len(x) else "" for x in _cut(ids, lengths)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _cut(ids, lengths):
    start = 0
    for n in lengths.tolist():
        yield ids[start : start + n]
        start += n


def piece_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded text."""
    return encode_documents(docs, model_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return piece_digests(read_corpus_table(spark, data_dir, "documents"))
