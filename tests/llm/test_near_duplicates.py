"""Near-duplicate documents against a comparison of all pairs."""

import random

from ledgerflow.llm import near_duplicates as module
from ledgerflow.llm.near_duplicates import least_matches, near_duplicates


def shingles(text, size):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def expected(documents, size, percent):
    sets = {i: shingles(text, size) for i, text in documents}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 20)  # so that groups fill several blocks
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]

    def edited(text, n):
        words = text.split()
        for _ in range(n):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    bases = [" ".join(rng.choices(vocabulary, k=k)) for k in (150, 150, 60, 400)]
    texts = [edited(bases[0], rng.choice([0, 1, 2, 3, 6])) for _ in range(120)]  # many at the limit, linked over others
    texts += [edited(rng.choice(bases), rng.randint(0, 5)) for _ in range(60)] + [" ".join(rng.choices(vocabulary, k=30)) for _ in range(40)]
    texts += [None, "", " \n", "two words", "Two\twords ", "one", bases[1].upper(), "long text " * 20_000]
    rng.shuffle(texts)
    documents = [(i * 3 + 5, text) for i, text in enumerate(texts)]
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(rows, 3, 85).collect()}
    assert got == expected(documents, 3, 85)


def test_repeated_rows_and_missing_ids(spark):
    text = "a text that several rows hold"
    rows = spark.createDataFrame([(4, text, 1), (4, text, 2), (None, text, 3), (9, text, 4)], "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(rows).collect())
    assert got == [(0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_fewest_matches_follow_the_posterior():
    assert least_matches(125, 0.85, 1e-6) < least_matches(125, 0.85, 1e-2) < 0.85 * 125
    assert least_matches(25, 0.85, 1e-6) <= 12


def test_no_table_of_documents_passes_through_the_driver(spark):
    rows = spark.createDataFrame([(i, f"one text for two rows {i // 2}") for i in range(40)], "doc_id long, text string")
    plan = near_duplicates(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
