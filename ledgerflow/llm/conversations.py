"""Repair of conversations whose turns are damaged or out of order.

A conversation should be ``(s?(ua)+)?`` in the initials of its roles: an optional system turn, then
user and assistant in turns. Each turn is kept, deleted or given another role, and empty turns may be
inserted, at a price. All ways to read the turns are followed at once, as in generalised LR parsing:
ways that end in the same top of the stack are merged into the cheapest one.

Conversations are cut into parts, and a part is read from every top that it may begin with, so
a very long conversation is spread over tasks. What is chosen for the parts is joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import written

SPACE = " \t\n\x0b\f\r"
#: What may follow each top of the stack; the empty one stands before the first turn.
FOLLOWERS = {"^": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("^", "a")
ROLES = {"u": "user", "a": "assistant"}
IN_ORDER = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns of a part, and characters that a task holds before it passes parts on.
TURNS, CHARS = 1000, 1 << 23

Ways = dict[str, tuple[int, str]]


def offer(ways: dict[str, tuple], top: str, way: tuple) -> None:
    """Keep the cheaper way to this top; of equally cheap ones that with the lower letters."""
    if top not in ways or way[:2] < ways[top][:2]:
        ways[top] = way


def with_inserts(ways: Ways) -> Ways:
    """The ways that go on with up to two inserted turns; a third one would lead back to the first's top."""
    for _ in range(2):
        for top, (cost, audit) in list(ways.items()):
            offer(ways, "a" if top == "u" else "u", (cost + INSERT, audit + "I"))
    return ways


@lru_cache(maxsize=50_000)
def read_turns(turns: str, top: str) -> Ways:
    """The cheapest edits from ``top`` over all turns to each top, as cost and initials of the edits.

    ``turns`` has two letters a turn: the initial of its role, and ``b``, ``d``, ``t`` or ``.`` for
    a blank, duplicate, truncated or sound one.
    """
    ways = with_inserts({top: (0, "")})
    for initial, fault in zip(turns[::2], turns[1::2], strict=True):
        found: Ways = {}
        more = TRUNCATED if fault == "t" else 0
        for at, (cost, audit) in ways.items():
            offer(found, at, (cost + DELETE, audit + "D"))
            if fault in ".t":
                for role in FOLLOWERS[at]:
                    if role == initial:
                        offer(found, role, (cost + more, audit + "K"))
                    if role in ROLES:
                        offer(found, role, (cost + more + REROLE, audit + "R"))
        ways = with_inserts(found)
    return ways


def edited(top: str, audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """The turns after the edits."""
    turns, left = [], iter(zip(roles, texts, strict=True))
    for edit in audit:
        role, text = (ROLES["a" if top == "u" else "u"], "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "R":
            role = ROLES["a" if top == "u" else "u"]
        top = role[0]
        turns.append({"role": role, "text": text})
    return turns


PART = (
    "part long, roles array<string>, texts array<string>, blank long, duplicate long, truncated long, illegal long, low long, high long, n_turns long, "
    "begins struct<turn:long,initial:string>, ends struct<turn:long,initial:string>, ways array<struct<entry:string,top:string,cost:long,audit:string>>, whole boolean"
)
TURN = pa.struct([("turn", pa.int64()), ("initial", pa.string())])
WAY = pa.struct([("entry", pa.string()), ("top", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
PART_FIELDS = [
    ("part", pa.int64()), *((name, pa.list_(pa.string())) for name in ("roles", "texts")),
    *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "low", "high", "n_turns")),
    ("begins", TURN), ("ends", TURN), ("ways", pa.list_(WAY)), ("whole", pa.bool_()),
]


def _part(turns: list[tuple], number: int, first: bool, last: bool) -> dict[str, Any]:
    """A part of a conversation; ``first`` and ``last`` tell whether the conversation is known to begin and to end there."""
    at, roles, texts, initials, faults = zip(*turns, strict=True)
    code = "".join(x for turn in zip(initials, faults, strict=True) for x in turn)
    ways = [(entry, top, *way) for entry in (FOLLOWERS if not first else "^") for top, way in read_turns(code, entry).items()]
    if first and last:
        ways = [min((way for way in ways if way[1] in ENDS), key=lambda way: way[2:])]
    known = {turn for turn in at if turn is not None}
    return {
        "part": number, "roles": roles, "texts": texts,
        **{name: faults.count(name[0]) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in IN_ORDER for a, b in zip(initials, initials[1:], strict=False)),
        "low": min(known, default=None), "high": max(known, default=None), "n_turns": len(known),
        "begins": {"turn": at[0], "initial": initials[0]}, "ends": {"turn": at[-1], "initial": initials[-1]},
        "whole": first and last, "ways": [dict(zip(("entry", "top", "cost", "audit"), way, strict=True)) for way in ways],
    }


def conversation_parts(turns: DataFrame) -> DataFrame:
    """Conversations in order, cut into parts, with the cheapest edits of each part from each possible top."""
    trimmed = F.btrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    alike = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(trimmed == "", "b").when(earlier, "d").when(F.substring(trimmed, -1, 1).isin(*".!?"), ".").otherwise("t")
    marked = alike.select("conv_id", "turn", "role", "text", "n", F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"), fault.alias("fault"))
    order = ["conv_id", "turn", "role"]
    ordered = marked.repartitionByRange(*order, F.substring("text", 1, 20)).sortWithinPartitions(*order, "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 33, 0
        done: list[dict[str, Any]] = []
        turns: list[tuple] = []
        conversation, first, kind = None, False, None
        for batch in batches:
            kind = pa.schema([batch.schema.field("conv_id"), *PART_FIELDS])
            for conv_id, turn, role, text, n, letter, found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for k in range(n):
                    new = conv_id != conversation
                    if turns and (new or len(turns) >= TURNS or held > CHARS):
                        done.append({"conv_id": conversation, **_part(turns, number, first, new)})
                        turns, number, first = [], number + 1, new
                    if held > CHARS:
                        yield pa.RecordBatch.from_pylist(done, kind)
                        done, held = [], 0
                    conversation = conv_id
                    turns.append((turn, role, text, letter, "d" if k and found != "b" else found))
                    held += len(text) + 50
        if turns:
            done.append({"conv_id": conversation, **_part(turns, number, first, False)})
            yield pa.RecordBatch.from_pylist(done, kind)

    return ordered.mapInArrow(cut, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {PART}")


def joined_parts(parts: list[dict[str, Any]]) -> list[dict[str, Any]]:
    """The way through each part of one conversation that makes all of it cheapest.

    ``over`` counts turns that the part shares with the one before it, and ``more`` is 1 if the roles
    at their border are out of order.
    """
    ways: dict[str, tuple] = {"^": (0, "", None)}
    for part in parts:
        found: dict[str, tuple] = {}
        for way in part["ways"]:
            if way["entry"] in ways:
                cost, audit, before = ways[way["entry"]]
                offer(found, way["top"], (cost + way["cost"], audit + way["audit"], (way, before)))
        ways = found
    step, chosen = min((ways[top] for top in ENDS if top in ways), key=lambda way: way[:2])[2], []
    while step:
        chosen.append(step[0])
        step = step[1]
    found = []
    for before, part, way in zip([None, *parts], parts, reversed(chosen), strict=False):
        left, right = before["ends"] if before else {"turn": None}, part["begins"]
        found.append({
            "part": part["part"], "way": way, "over": int(right["turn"] is not None and left["turn"] == right["turn"]),
            "more": int(before is not None and left["initial"] + right["initial"] not in IN_ORDER),
        })
    return found


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation (``conv_id``), with its turns in the order of ``turn``, nulls first.

    Turns with an equal ``turn`` stand in the order of role and text. A turn without text but white
    space is blank; one whose role and text stand earlier is a duplicate; one whose last character isn't
    one of ``.!?`` is truncated. The first fault that fits counts. Keeping a turn is free, another role
    costs 1, deleting a turn 2, which blank and duplicate ones need, inserting an empty one 5, and
    leaving a truncated turn in 5 more.

    Returns one row for each part of a conversation, which are numbered by ``part`` in order; all but very
    long ones have one part. ``repaired`` holds the turns after the edits, ``audit`` the edits (``K``, ``R``,
    ``D``, ``I``; of equally cheap ones those with the lower letters), ``cost`` their price; ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (roles that may not follow the one before) count faults; ``low``, ``high`` and
    ``n_turns`` are the least, the greatest and the number of turns that no earlier part has. Null roles and
    texts count as empty.
    """
    parts = written(conversation_parts(turns), "parts")

    def join(rows: pa.Table) -> pa.Table:
        found = joined_parts(sorted(rows.to_pylist(), key=lambda row: row["part"]))
        return pa.Table.from_pylist(found, pa.schema([("part", pa.int64()), ("way", WAY), ("over", pa.int64()), ("more", pa.int64())]))

    several = parts.where("NOT whole").select("conv_id", "part", "begins", "ends", "ways").groupBy("conv_id")
    chosen = several.applyInArrow(join, "part long, way struct<entry:string,top:string,cost:long,audit:string>, over long, more long")
    counted = parts.join(chosen, "part", "left").select(
        "conv_id", "part", "roles", "texts", "blank", "duplicate", "truncated", (F.col("illegal") + F.coalesce("more", F.lit(0))).alias("illegal"),
        "low", "high", (F.col("n_turns") - F.coalesce("over", F.lit(0))).alias("n_turns"), F.coalesce("way", F.get("ways", F.lit(0))).alias("way"),
    ).select("*", "way.cost", "way.audit")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("way", "roles", "texts")), strict=True)
            turns = pa.array([edited(way["entry"], way["audit"], roles, texts) for way, roles, texts in rows], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            rest = [name for name in batch.schema.names if name not in ("way", "roles", "texts")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), turns], [*rest, "repaired"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in counted.drop("way", "roles", "texts").schema)
    return counted.mapInArrow(edit, f"{fields}, repaired array<struct<role:string,text:string>>")


def conversation_reports(repairs: DataFrame) -> DataFrame:
    """One row per conversation: missing turns (``gaps``), counts of faults, cost and edits of the repair, and
    the SHA-256 of the repaired turns as lines of ``role:text``."""
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    parts = F.sort_array(F.collect_list(F.struct("part", "audit", F.when(F.size("repaired") > 0, lines).alias("lines"))))
    sums = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n_turns"), F.lit(0))
    return repairs.groupBy("conv_id").agg(gaps.alias("gaps"), *sums, parts.alias("parts")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("parts.audit", "").alias("audit"),
        F.sha2(F.array_join("parts.lines", "\n"), 256).alias("repaired_sha256"),
    )
