"""Cheapest repair of damaged conversations, so that user and assistant take turns.

A repaired conversation has at most one system turn, at its start, and then pairs of user and
assistant. Where a reader stands in this pattern is one of four states, so the cost of repairing a
stretch is a vector of four numbers. Following Hirschberg, costs from the front and from the back
meet in the middle of a stretch, the best crossing is chosen, and both halves are solved the same
way, in memory that doesn't grow with the edits tried.

Conversations of any length are dealt with in blocks of turns. Only one letter a turn and four
numbers a block pass through the task that follows a conversation from block to block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared import SPACES
from basketlens.operators.sequence import scan_within_groups
from basketlens.session import stored

BLOCK = 1000
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; a truncated turn that stays adds CUT_OFF
#: States: nothing yet, after the system turn, after a user, after an assistant; and who may speak next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
LETTER = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
NEVER = 1 << 60
Costs = tuple[int, int, int, int]
#: What is still to be inserted at the end of a conversation, by state.
CLOSING = ("", "II", "I", "")
CLOSED: Costs = tuple(INSERT * len(edits) for edits in CLOSING)


def _row_edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that a turn allows in a state, with their cost and the state they lead to.

    A turn is coded by the letter of its role, "-" for other roles, in capitals ("_") if it is
    truncated; "x" must be deleted.
    """
    out = [("D", DELETE, state)]
    if code != "x":
        more = CUT_OFF if code.isupper() or code == "_" else 0
        role, due = code.lower(), NEXT[state]
        if role == LETTER[due]:
            out.append(("K", more, due))
        elif role == "s" and state == START:
            out.append(("K", more, SYSTEM))
        out.append(("R", RENAME + more, due))
    return out


@lru_cache(None)
def _moves(code: str) -> list[list[tuple[str, int, int]]]:
    """For each state, all ways to get past a turn: up to two insertions, then an edit of the turn."""
    out = []
    for state in range(4):
        ways, at = [], state
        for inserted in range(3):
            ways += [("I" * inserted + e, INSERT * inserted + cost, to) for e, cost, to in _row_edits(code, at)]
            at = NEXT[at]
        out.append(ways)
    return out


def costs_before(codes: str, after: Costs) -> Costs:
    """The least cost from before some turns to the end, by state, given that from after them."""
    for code in reversed(codes):
        after = tuple(min(min(cost + after[to] for _, cost, to in ways), NEVER) for ways in _moves(code))
    return after


def costs_after(codes: str, before: Costs) -> Costs:
    """The least cost of reaching each state after some turns, given that before them."""
    for code in codes:
        reached = [NEVER] * 4
        for start, ways in zip(before, _moves(code), strict=True):
            for _, cost, to in ways:
                reached[to] = min(reached[to], start + cost)
        before = tuple(reached)
    return before


@lru_cache(100_000)
def cheapest_edits(codes: str, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of some turns from a state on, and the state they lead to.

    ``after`` has the cost of what follows, by state. Among equally cheap edits, those first in
    order of their letters are chosen: D(elete), I(nsert), K(eep), R(ename).
    """
    if not codes:
        return "", state
    if len(codes) == 1:
        _, edits, to = min((cost + after[to], edits, to) for edits, cost, to in _moves(codes)[state])
        return edits, to
    middle = len(codes) // 2
    front = costs_after(codes[:middle], tuple(0 if s == state else NEVER for s in range(4)))
    back = costs_before(codes[middle:], after)
    best = min(map(sum, zip(front, back, strict=True)))
    # Where several crossings are equally cheap, the first half chooses by its letters.
    crossings = tuple(b if f + b == best else NEVER for f, b in zip(front, back, strict=True))
    first, crossed = cheapest_edits(codes[:middle], state, crossings)
    second, last = cheapest_edits(codes[middle:], crossed, after)
    return first + second, last


def spoken(edits: str, state: int, codes: str) -> tuple[str, int]:
    """The letter of the role that each edit leaves ("-" for a deleted turn), and the last state."""
    out, codes = [], iter(codes)
    for edit in edits:
        code = next(codes) if edit != "I" else ""
        if edit == "D":
            out.append("-")
            continue
        state = SYSTEM if edit == "K" and code.lower() == "s" else NEXT[state]
        out.append(LETTER[state])
    return "".join(out), state


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """The turns in order, with their first fault: blank, duplicate, truncated or null.

    Adds ``place`` (from 1), ``gap`` (turn numbers missing before it) and ``illegal`` (its role
    can't follow the role before). Turns without a number come first; equal numbers are ordered by
    role and text. A null role or text counts as one space, and turns without an id form one
    conversation. Other columns are dropped.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text"))
    rows = scan_within_groups(rows, ["conv_id"], [F.asc_nulls_first("turn"), "role", "text"], ["place"],
                              previous={"_turn": "turn", "_role": "role"})
    same = F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("?")), F.length("role"), "role", "text"))
    rows = stored(rows.withColumn("_same", same), "turns")
    repeated = stored(rows.groupBy("_same").agg(F.min("place").alias("_first"), F.count("*").alias("_times"))
                      .filter("_times > 1").drop("_times"), "repeated-turns")
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (F.when(end == "", "blank").when(F.col("place") > F.col("_first"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    pair = F.concat(F.substring("_role", 1, 1), F.substring("role", 1, 1))
    return rows.join(repeated, "_same", "left").select(
        "conv_id", "turn", "role", "text", "place", fault.alias("fault"),
        F.coalesce(F.greatest(F.col("turn") - F.col("_turn") - 1, F.lit(0)), F.lit(0)).alias("gap"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def _code() -> Column:
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("-")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.translate(role, "sua-", "SUA_")).otherwise(role))


def _each(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a function from rows to rows to each partition, a batch at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        rows = []
        for row in found:
            rows.append(row)
            if len(rows) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    like = rows.sparkSession.createDataFrame([], schema)
    names = like.columns
    known = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<bigint>": pa.list_(pa.int64())}
    kinds = [known[kind] for _, kind in like.dtypes]
    return rows.mapInArrow(run, like.schema)


def _by_conversation(blocks: DataFrame, *order: str | Column) -> DataFrame:
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def choose_edits(turns: DataFrame) -> DataFrame:
    """The edits of each turn of number_turns(), as (conv_id, place, edits, roles).

    ``edits`` has the letters of cheapest_edits(): insertions before the turn, its own edit, and for
    the last turn insertions behind it. ``roles`` has a letter for what each leaves.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    block = F.floor((F.col("place") - 1) / BLOCK).cast("bigint")
    coded = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "")
    blocks = stored(turns.select("conv_id", "place", block.alias("block"), _code().alias("code"))
                    .groupBy("conv_id", "block").agg(coded.alias("codes")), "turn-blocks")

    def crossing_costs(rows):
        """What it costs to get from each state before a block to each state behind it."""
        for conv, number, codes in rows:
            ends = [costs_before(codes, tuple(0 if s == end else NEVER for s in range(4))) for end in range(4)]
            yield conv, number, [ends[end][start] for start in range(4) for end in range(4)]

    def following_costs(rows):
        """From the last block to the first: what follows each block costs, by state."""
        last, after = None, CLOSED
        for conv, number, costs in rows:
            if last is None or conv != last[0]:
                last, after = (conv,), CLOSED
            after = tuple(min(NEVER, *(costs[4 * s + e] + after[e] for e in range(4))) for s in range(4))
            yield conv, number - 1, list(after)

    def all_edits(rows):
        """The edits of each block for each state that a reader may come in, and the state left."""
        for conv, number, codes, after in rows:
            after = CLOSED if after is None else tuple(after)
            found = [cheapest_edits(codes, s, after) for s in (range(4) if number else [START])]
            yield conv, number, codes, ",".join(edits for edits, _ in found), [s for _, s in found]

    def edits_by_turn(rows):
        """Follow each conversation through its blocks, and deal the edits out to the turns."""
        for conv, number, codes, edits, ends, last in rows:
            state = START if number == 0 else state  # a conversation's blocks follow each other
            edits, end = edits.split(",")[state], ends[state]
            roles, state = spoken(edits, state, codes)
            place, start = number * BLOCK, 0
            ends_at = [i + 1 for i, e in enumerate(edits) if e != "I"]
            if last:
                more, _ = spoken(CLOSING[end], end, "")
                edits, roles, ends_at[-1] = edits + CLOSING[end], roles + more, len(edits) + len(more)
            for stop in ends_at:
                place += 1
                yield conv, place, edits[start:stop], roles[start:stop]
                start = stop

    ahead = _each(blocks.filter("block > 0"), crossing_costs, f"conv_id {key}, block bigint, costs array<bigint>")
    after = _each(_by_conversation(ahead, F.desc("block")), following_costs,
                  f"conv_id {key}, block bigint, after array<bigint>")
    after = after.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), "after")
    known = blocks.join(after, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")), "left")
    edited = _each(known.select("conv_id", "block", "codes", "after"), all_edits,
                   f"conv_id {key}, block bigint, codes string, edits string, ends array<bigint>")
    edited = edited.join(after.select("_conv", "_block"), F.col("conv_id").eqNullSafe(F.col("_conv"))
                         & (F.col("block") == F.col("_block")), "left")
    edited = edited.select("conv_id", "block", "codes", "edits", "ends", F.col("_block").isNull().cast("int").alias("last"))
    return _each(_by_conversation(edited, "block"), edits_by_turn, f"conv_id {key}, place bigint, edits string, roles string")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of number_turns() after their repair, deleted ones included.

    Adds to the columns ``part`` (a turn and what is inserted beside it share their place), ``edit``
    (D, I, K or R) and ``cost``. Inserted turns have an empty text and no number.
    """
    edits = choose_edits(turns).select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "edits", "roles")
    parts = turns.join(edits, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")))
    parts = parts.select("*", F.posexplode(F.split("edits", "")).alias("part", "edit"))
    new = F.when(F.substring("roles", F.col("part") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    inserted, stays = F.col("edit") == "I", F.col("edit").isin("K", "R")
    cost = (F.when(inserted, INSERT).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", RENAME).otherwise(0)
            + F.when(stays & (F.col("fault") == "truncated"), CUT_OFF).otherwise(0))
    return parts.select(
        "conv_id", "place", "part", F.when(~inserted, F.col("turn")).alias("turn"), "edit",
        F.when(F.col("edit").isin("I", "R"), new).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), cost.cast("bigint").alias("cost"))


def summarise(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per conversation: faults before the repair, its cost and edits, and a digest of the outcome.

    The digest is the SHA-256 of ``role:text`` of all turns left, joined by line feeds. It has to see
    the turns in order, so they stream through one task for each conversation.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    count = lambda what: F.sum(what.cast("bigint"))
    faults = turns.groupBy("conv_id").agg(
        F.sum("gap").alias("gaps"), *(F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"))

    def digests(rows):
        conv, digest = None, None
        for at, edit, cost, role, text in rows:
            if digest is None or at != conv:
                if digest:
                    yield conv, total, "".join(audit), digest.hexdigest()
                conv, digest, audit, total, first = at, hashlib.sha256(), [], 0, True
            audit.append(edit)
            total += cost
            if edit != "D":
                digest.update(f"{'' if first else '\n'}{role}:{text}".encode())
                first = False
        if digest:
            yield conv, total, "".join(audit), digest.hexdigest()

    ordered = _by_conversation(repaired, "place", "part").select("conv_id", "edit", "cost", "role", "text")
    made = _each(ordered, digests, f"_conv {key}, cost bigint, audit string, repaired_sha256 string")
    return faults.join(made, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
