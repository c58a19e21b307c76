"""Format conversations for training so that turns which they share are written once.

Conversations with the same first turns form a prefix tree. Its turns are written depth-first into one
sequence: each shared turn once, then every continuation. A turn may attend only to itself and its
ancestors, which the listed intervals say, and its position counts from the start of
its own conversation, not of the sequence. A model then sees every conversation as if it stood alone.
Positions, intervals and loss spans count characters; a tokenizer's offsets turn them into tokens.

Sorting conversations by the hashes of their turns puts those that share a beginning side by side, so a
task builds its trees from a stream of rows. A sequence is closed once it is long
enough; the next one repeats the ancestors that it needs. No tree is ever held whole, whatever
the number of conversations that begin alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLE_MARK, TEXT_MARK, END_MARK = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts are learnt.
LEARNT_ROLE = "assistant"
#: A sequence is closed from this many characters or conversations on.
SEQUENCE_CHARS, SEQUENCE_CONVERSATIONS = 1_000_000, 10_000
#: A longer conversation goes on in further sequences, where its positions start again.
PART_CHARS = 4_000_000

# Control strings of this and other common templates. In texts they get a backslash after their first character,
# or one more if they have some.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_TURN = re.compile(re.escape(ROLE_MARK) + "(.*?)" + re.escape(TEXT_MARK) + "(.*?)" + re.escape(END_MARK), re.DOTALL)

_SPAN = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
_SEQUENCE = pa.schema([
    ("text", pa.string()),
    ("turns", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("position", pa.int32()),
                                  ("learnt", _SPAN), ("attends", pa.list_(_SPAN))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("part", pa.int32()), ("parts", pa.int32()),
                                          ("last_turn", pa.int32())])))])
_SEQUENCE_SQL = ("text string, turns array<struct<begin:int,end:int,position:int,learnt:struct<begin:int,end:int>,"
                 "attends:array<struct<begin:int,end:int>>>>, "
                 "conversations array<struct<conv_id:bigint,part:int,parts:int,last_turn:int>>")


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` restores it."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class _Sequence:
    """A growing sequence; ``branch`` has the (role, text, turn number) of the conversation written last."""

    def __init__(self):
        self.pieces, self.size, self.turns, self.conversations, self.branch = [], 0, [], [], []

    def add(self, conv_id: int | None, part: int, parts: int, turns: list[dict]) -> None:
        shared = 0
        if parts == 1:  # the parts of a long conversation stand alone
            for old, new in zip(self.branch, turns):
                if old[:2] != (new["role"], new["text"]):
                    break
                shared += 1
        del self.branch[shared:]
        for turn in turns[shared:]:
            self.branch.append((turn["role"], turn["text"], self.write(turn["role"], turn["text"])))
        self.conversations.append({"conv_id": conv_id, "part": part, "parts": parts, "last_turn": self.branch[-1][2]})
        if parts > 1:
            self.branch = []

    def write(self, role: str, text: str) -> int:
        head, body = f"{ROLE_MARK}{escape(role)}{TEXT_MARK}", escape(text)
        begin, start = self.size, self.size + len(head)
        end = start + len(body) + len(END_MARK)
        attends, position = [], 0
        if self.branch:
            parent = self.turns[self.branch[-1][2]]
            attends = [dict(span) for span in parent["attends"]]
            if attends and attends[-1]["end"] == parent["begin"]:
                attends[-1]["end"] = parent["end"]
            else:
                attends.append({"begin": parent["begin"], "end": parent["end"]})
            position = parent["position"] + parent["end"] - parent["begin"]
        learnt = {"begin": start, "end": start + len(body) if role == LEARNT_ROLE else start}
        self.pieces += [head, body, END_MARK]
        self.turns.append({"begin": begin, "end": end, "position": position, "learnt": learnt, "attends": attends})
        self.size = end
        return len(self.turns) - 1

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"text": "".join(self.pieces), "turns": self.turns, "conversations": self.conversations}], _SEQUENCE)


def _write(batches: Iterator[pa.RecordBatch], sequence_chars: int) -> Iterator[pa.RecordBatch]:
    open_sequence = _Sequence()
    for batch in batches:
        for i in range(batch.num_rows):
            open_sequence.add(*(column[i].as_py() for column in batch.columns))
            if open_sequence.size >= sequence_chars or len(open_sequence.conversations) >= SEQUENCE_CONVERSATIONS:
                yield open_sequence.row()
                open_sequence = _Sequence()
    if open_sequence.conversations:
        yield open_sequence.row()


def format_conversations(turns: DataFrame, sequence_chars: int = SEQUENCE_CHARS,
                         part_chars: int = PART_CHARS) -> DataFrame:
    """Training sequences that hold every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``text`` is the sequence; ``turns`` has for each written turn where it begins and ends, the position of its first
    character in its conversation, the span that is learnt (empty unless an assistant speaks), and the spans before
    it that it attends to. ``conversations`` names each conversation's last turn, which together with what that
    attends to is the whole conversation.

    Turns are taken by number, those without one first, ties by role and text; repeated rows are repeated turns.
    A null role or text is empty, rows without ``conv_id`` are one conversation. Other columns are not read.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    size = F.length("text") + 64
    placed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", "role", "text", F.row_number().over(by_turn).alias("row"),
        F.floor((F.sum(size).over(by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size) / part_chars)
        .cast("int").alias("part"))
    parts = placed.groupBy("conv_id", "part").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("row", "role", "text"))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    parts = parts.withColumn("parts", (F.max("part").over(Window.partitionBy("conv_id")) + 1).cast("int"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    in_order = parts.withColumn("path", path).repartitionByRange("path", "conv_id", "part").sortWithinPartitions(
        "path", "conv_id", "part")
    return in_order.select("conv_id", "part", "parts", "turns").mapInArrow(
        partial(_write, sequence_chars=sequence_chars), _SEQUENCE_SQL)


_READ = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("parts", pa.int32()), ("formatted_chars", pa.int64()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learnt", pa.string())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            text, turns, conversations = (column[i].as_py() for column in batch.columns)
            spans = {(t["begin"], t["end"]): t["learnt"] for t in turns}
            rows = []
            for c in conversations:
                last = turns[c["last_turn"]]
                seen = [*last["attends"], {"begin": last["begin"], "end": last["end"]}]
                whole = "".join(text[s["begin"]: s["end"]] for s in seen)
                said, learnt, at, inside = [], [], 0, iter(seen)
                span = next(inside)
                at = span["begin"]
                for m in _TURN.finditer(whole):
                    said.append({"role": unescape(m[1]), "text": unescape(m[2])})
                    if at >= span["end"]:
                        span = next(inside)
                        at = span["begin"]
                    mask = spans[at, at + len(m[0])]
                    learnt.append(unescape(text[mask["begin"]: mask["end"]]))
                    at += len(m[0])
                rows.append({"conv_id": c["conv_id"], "part": c["part"], "parts": c["parts"], "formatted_chars": len(whole),
                             "turns": said, "learnt": "".join(learnt)})
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, _READ)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _READ)


def read_conversations(sequences: DataFrame) -> DataFrame:
    """The conversations in the sequences of ``format_conversations``, each from its own turn and what that attends to.

    One row per conversation and part: its ``turns``, the text under its loss mask (``learnt``) and ``formatted_chars``.
    """
    return sequences.select("text", "turns", "conversations").mapInArrow(
        _read, "conv_id long, part int, parts int, formatted_chars long, turns array<struct<role:string,text:string>>, learnt string")
