"""Quality rules against counts in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ledgerflow.llm.quality_rules import RULES, apply_rules, ordered_rules, toxic_rule, toxic_words

SPACE = " \t\n\x0b\f\r"


def plain_counts(text):
    """Counts of one text, straight from their definition."""
    text = text or ""
    words = re.findall(rf"[^{SPACE}]+", text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        repeated += bool(line.strip(SPACE)) and line in seen
        seen.add(line)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def sentence(rng, n, letters="abcdeéßü"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    parts = ["a", "b", "a b c", "é# ü", "\n", "\n\n", " \t", "a b c\n", "…", "\x0b", " ", "|<>"]
    texts = [None, "", " ", "\n", "one", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[2:7] for r in apply_rules(documents, RULES).collect()}
    assert got == {i: plain_counts(text) for i, text in enumerate(texts)}


def test_each_rule_rejects_what_it_names_and_the_order_changes_nothing(spark):
    rng = random.Random(2)
    words = sentence(rng, 120).split()
    texts = {
        "clean": " ".join(words), "clean, with few repeats": " ".join(words) + "\n" + " ".join(words[:9]) + "\n" + " ".join(words[:9]),
        "toxic": " ".join([*words, "you", "GRUMBLER"]), "cut_lines": "...\n".join(" ".join(words[i : i + 9]) for i in range(0, 120, 9)),
        "stutter": " ".join(w for i, w in enumerate(words) for _ in range(1 + (i % 3 == 0))), "capitals": sentence(rng, 90, "ABCDE"),
        "few_letters": sentence(rng, 90, "12345"), "symbols": " | ".join(words), "word_length": " ".join("".join(rng.choices("abcdef", k=14)) for _ in range(80)),
        "repeated_lines": "\n".join(f"{word}\nfirst\nthen" for word in words), "short": "too short",
    }
    documents = spark.createDataFrame(list(texts.items()), "name string, text string")
    want = {"clean", "clean, with few repeats"}
    assert {r.name for r in apply_rules(documents).where("kept").collect()} == want | {"toxic"}
    rules = [*RULES, toxic_rule(["grumbler"])]
    for order in list(permutations(rules))[::8000]:
        assert {r.name for r in apply_rules(documents, order).where("kept").collect()} == want
    for rule in rules:
        broken = {r.name for r in apply_rules(documents, [rule]).where("NOT kept AND NOT base_failed").collect()}
        assert rule.name in broken and not broken & want


def test_rules_that_reject_nothing_come_last(spark):
    rng = random.Random(3)
    documents = spark.createDataFrame([(sentence(rng, 80, "ABC"),) for _ in range(20)], "text string")
    assert ordered_rules(documents)[0].name == "capitals"


def test_toxic_words_are_learned_from_labels(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = sentence(rng, 80).split()
        if toxic := i % 8 == 0:
            words[rng.randrange(80)] = rng.choice(["Grumbler", "blötkopf"])
        rows.append((i, " ".join([*words, "common"]), int(toxic)))
    copy = sentence(rng, 60) + " copied"
    rows += [(1000 + i, f"{copy} {i}", 1) for i in range(30)]  # copies of one text say nothing about its words
    rows += [(2000, None, 1), (2001, "", 1), (2002, "grumbler", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.word: (r.toxic, r.others) for r in toxic_words(table.drop("toxic"), table.drop("text")).collect()}
    want = {word: sum(word in (text or "").lower().split() for _, text, toxic in rows if toxic) for word in ("grumbler", "blötkopf")}
    assert found == {word: (n, 0) for word, n in want.items()}
    assert toxic_words(table.drop("toxic"), table.drop("text").where("toxic = 0")).count() == 0
    assert toxic_words(table.drop("toxic").limit(0), table.drop("text").limit(0)).count() == 0


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert apply_rules(empty).count() == 0
    clashing = spark.createDataFrame([("x", 1, "word " * 3), ("x", 1, "word " * 3)], "kept string, n_words int, text string")
    assert [(r.kept, r.n_words) for r in apply_rules(clashing).collect()] == [(False, 3)] * 2
    long = spark.createDataFrame([(sentence(random.Random(4), 300_000),)], "text string")
    assert apply_rules(long).first().n_words == 300_000
