"""Mend conversations so that their turns alternate: an optional system turn, then user and assistant in pairs.

Every conversation gets the cheapest edits that do this, found by depth-first branch and bound. The
search keeps an explicit stack of open prefixes. A table of lower bounds says what the rest of
a conversation costs at least, from each row and each role that may come next; the best
complete repair so far (the incumbent) cuts off all prefixes that cannot beat it; and a
table per row and expected role drops a prefix when a better one has been there. The search
ends when no open prefix is left, which proves the incumbent best.

Only two characters a turn enter the search. The texts stay in the shuffled table and are joined to the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipmlens.session import work_dir

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Cost of a truncated turn that stays.
TRUNCATED_COST = 5
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# What the repaired turns so far allow next. A conversation may end at START or after an assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NEXT = {START: {"s": AFTER_SYSTEM, "u": AFTER_USER}, AFTER_SYSTEM: {"u": AFTER_USER},
         AFTER_USER: {"a": AFTER_ASSISTANT}, AFTER_ASSISTANT: {"u": AFTER_USER}}
_EXPECTED = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
_NAMES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 60


def _moves(turn: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn, given as role initial and fault."""
    initial, fault = turn
    moves = [(DELETE, COSTS[DELETE], state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial in _NEXT[state]:
            moves.append((KEEP, extra, _NEXT[state][initial]))
        moves.append((REROLE, COSTS[REROLE] + extra, _NEXT[state][_EXPECTED[state]]))
    return moves


def _insertion(state: int) -> tuple[str, int, int]:
    return INSERT, COSTS[INSERT], _NEXT[state][_EXPECTED[state]]


def _lower_bounds(turns: list[str]) -> list[list[int]]:
    """Per row and state, what repairing the rest costs at least."""
    ahead = [0, _NEVER, _NEVER, 0]
    bounds = []
    for turn in [None, *reversed(turns)]:
        now = ahead if turn is None else [min(cost + ahead[to] for _, cost, to in _moves(turn, q)) for q in range(4)]
        for _ in range(2):  # an insertion can call for one more
            now = [min(now[q], COSTS[INSERT] + now[_insertion(q)[2]]) for q in range(4)]
        bounds.append(now)
        ahead = now
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, audit) of the best repair; ``codes`` has role initial and fault of every turn.

    The audit is the edits' initials in order, the first in ASCII order among equally cheap ones.
    """
    turns = [codes[i: i + 2] for i in range(0, len(codes), 2)]
    bounds = _lower_bounds(turns)
    best_cost, best_path = _NEVER, []
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, 0, START, 0, "")]  # edits before this one, row, state, cost, edit
    while stack:
        depth, row, state, cost, edit = stack.pop()
        # Prefixes leave the stack by bound, then in ASCII order: an equal one that comes later is worse.
        if cost + bounds[row][state] >= best_cost or cost >= reached.get((row, state), _NEVER):
            continue
        reached[row, state] = cost
        del path[max(depth - 1, 0):]
        if edit:
            path.append(edit)
        if row == len(turns) and state in (START, AFTER_ASSISTANT):
            best_cost, best_path = cost, list(path)
            continue
        moves = [(e, c, to, row + 1) for e, c, to in (_moves(turns[row], state) if row < len(turns) else [])]
        moves.append((*_insertion(state), row))
        moves.sort(key=lambda m: (m[1] + bounds[m[3]][m[2]], m[0]), reverse=True)
        stack += [(depth + 1, to_row, to, cost + c, e) for e, c, to, to_row in moves]
    return best_cost, "".join(best_path)


def repaired_turns(codes: str, audit: str) -> list[tuple[int | None, str | None]]:
    """(row from 1, new role) of every turn after the edits; no row for an inserted turn, no role for a kept one."""
    row, state, out = 0, START, []
    for edit in audit:
        if edit != INSERT:
            row += 1
        if edit == DELETE:
            continue
        initial = codes[2 * row - 2] if edit == KEEP else _EXPECTED[state]
        out.append((None if edit == INSERT else row, None if edit == KEEP else _NAMES[initial]))
        state = _NEXT[state][initial]
    return out


_EDITS = "conv_id long, cost long, audit string, edits array<struct<row:int,role:string>>"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        codes = batch.column(1).to_pylist()
        found = [cheapest_edits(c) for c in codes]
        edits = [[{"row": r, "role": role} for r, role in repaired_turns(c, audit)] for c, (_, audit) in zip(codes, found)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string()),
             pa.array(edits, kind)], names=["conv_id", "cost", "audit", "edits"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation and what mends it, and the mended turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns are taken by
    number, those without one first, ties by role and text. A null role or text is empty, rows without
    ``conv_id`` are left out, no rows give no rows.

    The first table has one row per conversation: missing turn numbers (``gaps``), turns that are ``blank``, a
    ``duplicate`` of an earlier one or ``truncated`` (no closing punctuation; the first fault counts), ``illegal``
    neighbours, and ``cost`` and ``audit`` of the repair. The second has ``conv_id``, ``place``, ``role`` and ``text``.
    """
    spark = turns.sparkSession
    root = work_dir(spark, "conversation-repair")
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row", F.row_number().over(by_turn)).write.parquet(f"{root}/turns")
    rows = spark.read.parquet(f"{root}/turns")

    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    facts = rows.select("conv_id", "turn", "row", F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                        F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("content"))
    again = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("row")) > 1
    fault = F.when(F.col("last") == "", BLANK).when(again, DUPLICATE).when(
        ~F.col("last").isin(*".!?"), TRUNCATED).otherwise(NO_FAULT)
    before = F.lag("initial").over(Window.partitionBy("conv_id").orderBy("row"))
    judged = facts.withColumn("fault", fault).withColumn(
        "illegal", ~F.concat(before, F.col("initial")).isin("su", "ua", "au"))
    code = F.concat(F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("-"), "fault")
    reports = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(name) for name, f in (
            ("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row", code.alias("code")))), lambda c: c["code"]), "")
        .alias("codes"))
    reports.write.parquet(f"{root}/reports")
    reports = spark.read.parquet(f"{root}/reports")
    reports.select("conv_id", "codes").mapInArrow(_search, _EDITS).write.parquet(f"{root}/edits")
    edits = spark.read.parquet(f"{root}/edits")

    placed = edits.select("conv_id", F.posexplode("edits").alias("place", "edit")).select(
        "conv_id", "place", F.col("edit.row").alias("row"), F.col("edit.role").alias("new_role"))
    mended = placed.join(rows.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return reports.drop("codes").join(edits.select("conv_id", "cost", "audit"), "conv_id"), mended
