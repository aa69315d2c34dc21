"""Class model: exact baseline, true probabilities, and better scores than the baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm.class_model import exchange_classes, score_texts, train_classes


def test_words_used_alike_share_a_class():
    rng = np.random.default_rng(1)
    follows = {0: 1, 1: 2, 2: 0}
    pairs = np.zeros((30, 30))
    for a in range(30):
        for b in range(30):
            pairs[a, b] = rng.poisson(40 if follows[a % 3] == b % 3 else 1)
    classes = exchange_classes(pairs, 3)
    assert {tuple(sorted(set(classes[i::3]))) for i in range(3)} == {(0,), (1,), (2,)}


@pytest.mark.parametrize(("frequent", "share"), [(40, 1.0), (1_000_000, 0.8)])
def test_scores(spark, frequent, share):
    rng = random.Random(2)
    groups = [[f"{c}{i}" for i in range(25)] for c in "abc"]

    def text():  # words alternate between groups, so that the order matters
        start = rng.randrange(3)
        return " ".join(rng.choice(groups[(start + i) % 3]).upper() if i % 9 == 0 else rng.choice(groups[(start + i) % 3]) for i in range(rng.randint(5, 60)))

    texts = [text() for _ in range(300)]
    training = spark.createDataFrame([(t,) for t in [*texts[:200], None, ""]], "text string")
    model, counts = train_classes(training, classes=6, clustered=100, classed=100, frequent=frequent)
    rows = [*enumerate([*texts[200:], None, "", "never seen words", "a1 " * 30_000])]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' score"), model, counts).collect()}

    n = Counter(w for t in [*texts[:200], "", ""] for w in [*t.lower().split(), None])
    total = sum(n.values())
    assert model.total == total and len(got) == len(rows)
    for doc_id, t in rows:
        own = [*(t or "").lower().split(), None]
        base = sum(math.log10((n[w] + 1) / (total + len(n) + 1)) for w in own)
        assert (got[doc_id].n_tokens, got[doc_id].n_known) == (len(own), sum(w in n for w in own))
        assert math.isclose(got[doc_id].base_score, base, rel_tol=1e-9)
    assert sum(got[i].score for i in range(100)) > share * sum(got[i].base_score for i in range(100))

    words = 10 ** (model.transition[:, model.own] + model.emission)[:, :-1]
    assert (words.sum(axis=1) + 10 ** model.transition[:, -1] <= 1 + 1e-9).all()


def test_without_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model, counts = train_classes(empty)
    assert score_texts(empty, model, counts).count() == 0
    assert math.isfinite(score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model, counts).first().score)


@pytest.mark.parametrize("frequent", [40, 1_000_000])
def test_every_word_has_a_class_and_is_a_context(spark, frequent):
    rng = random.Random(3)
    common, rare = ([[f"{c}{kind}{i}" for i in range(n)] for c in "abc"] for kind, n in (("", 5), ("rare", 200)))

    def text(start, words):  # words of the three groups take turns; every second turn is a rare word
        return " ".join(rng.choice((words if i % 2 else common)[(start + i) % 3]) for i in range(40))

    texts = [(text(i % 3, rare),) for i in range(300)]
    model, counts = train_classes(spark.createDataFrame(texts, "text string"), classes=4, clustered=16, classed=20, frequent=frequent)
    found = {r.word: (r.n, r["class"]) for r in counts.collect()}
    n = Counter(w for (t,) in texts for w in [*t.split(), None])
    assert len(found) == len(n) and sum(x for x, _ in found.values()) == sum(n.values())
    assert {x for _, x in found.values()} <= set(range(4))

    between = [w for w in rare[1] if n[w]][:100]
    rows = [(i, f"{common[0][0]} {word} {common[after][0]}") for i, word in enumerate(between) for after in (2, 0)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text LIKE '% c%' usual"), model, counts)
    usual, odd = (sum(r.score for r in scored.collect() if r.usual == kind) for kind in (True, False))
    assert usual > odd + 0.5 * len(between)
