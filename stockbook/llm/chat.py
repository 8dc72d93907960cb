"""Format conversations from a declarative template, with a loss flag per text segment.

A state machine over roles follows the turns of each conversation in order and
emits every turn as segments: its opening mark, its text and its closing mark.
Only segments under a loss flag are to be learned. Control characters inside
texts are escaped, so the formatted text can be parsed back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus_table

START = "start"


@dataclass(frozen=True)
class Template:
    """How turns are written and which role may follow which.

    The opening mark needs signs on both sides of the role, by which it is found again.
    """

    opening: str = "### {role}: "
    closing: str = "</turn>\n"
    escape: str = "\\"
    #: Roles whose texts are learned.
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            START: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", "tool"}),
            "tool": frozenset({"assistant"}),
        }
    )

    def __post_init__(self):
        if not all(self.opening.partition("{role}")):
            raise ValueError(f"the opening mark {self.opening!r} needs signs before and after the role")

    def quote(self, text: str) -> str:
        """Escape the escape sign and the first sign of each mark and of what follows a role."""
        after = self.opening.partition("{role}")[2]
        return re.sub(f"([{re.escape(self.escape + self.opening[0] + self.closing[0] + after[0])}])", lambda m: self.escape + m[1], text)

    def unquote(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.S)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        return [(self.opening.format(role=self.quote(role)), False), (self.quote(text), role in self.learned), (self.closing, False)]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of a formatted text."""
        before, after = map(re.escape, self.opening.split("{role}"))
        quoted = f"((?:{re.escape(self.escape)}.|[^{re.escape(self.escape + self.closing[0] + self.opening[0])}])*?)"
        turn, at = re.compile(before + quoted + after + quoted.replace("*?", "*") + re.escape(self.closing), re.S), 0
        while at < len(formatted):
            if not (found := turn.match(formatted, at)):
                raise ValueError(f"no turn at character {at}")
            yield self.unquote(found[1]), self.unquote(found[2])
            at = found.end()


FORMATTED = "turn long, segments array<struct<text:string,loss:boolean>>, in_order boolean"


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Each turn as segments of text with loss flags, in the order of its conversation.

    Returns ``conv_id, turn, segments, in_order`` with one row per turn;
    ``in_order`` is false where the role may not follow the one before. Rows
    stay sorted by conversation and turn within their partition. Null roles and
    texts count as empty, a null turn comes first, and equal turn numbers go by
    role and text. Turns stream through, so a conversation of any length needs
    no more memory than one batch.
    """
    template = template or Template()
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches):
        conversation, role = object(), START
        for batch in batches:
            segments, in_order = [], []
            for conv, now, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != conversation:
                    conversation, role = conv, START
                in_order.append(now in template.follows.get(role, ()))
                role = now
                segments.append([{"text": t, "loss": x} for t, x in template.segments(now, text)])
            kinds = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_pydict(
                {"conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "segments": pa.array(segments, kinds), "in_order": pa.array(in_order, pa.bool_())}
            )

    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, f"conv_id {kind}, {FORMATTED}")


def conversation_digests(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Read formatted conversations back and digest them: their turns, and what the loss flags cover.

    Takes the rows of ``format_conversations`` as it leaves them, sorted within
    partitions with each conversation in one of them.
    """
    template = template or Template()
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order")

    def run(batches):
        conversation, state = None, None
        done: list[tuple] = []

        def close():
            if state:
                done.append((conversation, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]))

        def flush():
            kinds = pa.schema([("conv_id", pa_kind), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])
            return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))), schema=kinds)

        for batch in batches:
            pa_kind = batch.schema.field("conv_id").type
            for conv, segments, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order"))):
                if state is None or conv != conversation:
                    close()
                    conversation, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                for role, text in template.parse(whole):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = template.unquote("".join(s["text"] for s in segments if s["loss"]))
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(whole)
                state[5] &= in_order
            if done:
                yield flush()
                done.clear()
        close()
        if done:
            yield flush()

    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return formatted.mapInArrow(run, schema)


def format_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_digests(format_conversations(read_corpus_table(spark, data_dir, "conversations")))
