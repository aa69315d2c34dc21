"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from ledgerflow.llm import conversations
from ledgerflow.llm.conversations import ENDS, conversation_reports, joined_parts, read_turns, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        last = text.strip(" \t\n\x0b\f\r")[-1:]
        found.append("b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t")
        seen.add((role, text))
    return found


def search(turns, inserts=2):
    """Cost, audit and turns of the best of all edits with up to so many inserted turns at each place."""
    found, best = faults(turns), None
    kinds = ["D" if fault in "bd" else "DKua" for fault in found]
    places = [p for k in range(inserts + 1) for p in product("ua", repeat=k)]
    for edits in product(*kinds):
        for more in product(places, repeat=len(turns) + 1):
            out, audit, cost = [(role, "") for role in more[0]], "I" * len(more[0]), 5 * len(more[0])
            for (role, text), edit, fault, new in zip(turns, edits, found, more[1:], strict=True):
                if edit != "D":
                    out.append((role if edit == "K" else edit, text))
                    cost += (edit != "K") + 5 * (fault == "t")
                cost += 2 * (edit == "D") + 5 * len(new)
                audit += ("R" if edit in "ua" else edit) + "I" * len(new)
                out += [(role, "") for role in new]
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out)):
                best = cost, audit, [({"u": "user", "a": "assistant"}.get(role, role), text) for role, text in out]
    return best


def digest(turns):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()


def made_up(conversations, longest, seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "é."] + [f"Line {i}." for i in range(9)]
    return {i: sorted((t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts)) for t in rng.choices(range(9), k=rng.randint(1, longest))) for i in range(conversations)}


@pytest.mark.parametrize("most", [1000, 2])
def test_equals_a_search_through_all_edits(spark, monkeypatch, most):
    monkeypatch.setattr(conversations, "TURNS", most)
    talks = made_up(60, 3, 1)
    rows = [(i, *turn) for i, turns in talks.items() for turn in turns]
    random.Random(2).shuffle(rows)
    got = {r.conv_id: r for r in conversation_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(got) == 60
    for i, turns in talks.items():
        said = [turn[1:] for turn in turns]
        cost, audit, out = search(said)
        at, found, initials = [turn[0] for turn in turns], faults(said), [role[0] for role, _ in said]
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, audit, digest(out))
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(map(found.count, "bdt"))
        assert got[i].gaps == max(at) - min(at) + 1 - len({*at})
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


def test_parts_join_to_the_same_edits_as_the_whole():
    rng = random.Random(3)
    for _ in range(400):
        turns = ["".join((rng.choice("uuaas?"), rng.choice("...tbd"))) for _ in range(rng.randint(1, 14))]
        best = min(way for top, way in read_turns("".join(turns), "^").items() if top in ENDS)
        size, parts = rng.randint(1, 4), []
        for i in range(0, len(turns), size):
            ways = [{"entry": e, "top": t, "cost": c, "audit": a} for e in "^sua" for t, (c, a) in read_turns("".join(turns[i : i + size]), e).items()]
            parts.append({"part": i, "ways": ways, "begins": {"turn": i, "initial": "u"}, "ends": {"turn": i, "initial": "a"}})
        chosen = [row["way"] for row in joined_parts(parts)]
        assert (sum(way["cost"] for way in chosen), "".join(way["audit"] for way in chosen)) == best


def test_odd_tables(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, None, "Hello."), (1, None, "user", None), (1, 2, "assistant", "Hi."), (2, None, "user", "x" * 200_000 + ".")] + [(3, 1, "user", "Again.")] * 2500
    got = {r.conv_id: r for r in conversation_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part", "2 AS audit"))).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].blank) == ("RDK", 3, 0, 1)
    assert (got[2].audit, got[2].gaps, got[2].repaired_sha256) == ("D", 0, digest([]))
    assert (got[3].audit, got[3].duplicate, got[3].illegal) == ("D" * 2500, 2499, 2499)
