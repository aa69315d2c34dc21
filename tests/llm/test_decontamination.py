"""Benchmark passages against a plain search through every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import mark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def expected(documents, benchmark, size):
    out = {}
    for doc_id, text in documents:
        own, hit, items = words(text), set(), set()
        for item_id, passage in benchmark:
            sought = words(passage)
            length = min(size, len(sought))
            windows = {tuple(sought[i : i + length]) for i in range(len(sought) - length + 1)} if sought else set()
            for i in range(len(own) - length + 1):
                if tuple(own[i : i + length]) in windows:
                    hit |= {*range(i, i + length)}
                    items |= {item_id}
        out[doc_id] = (len(own), len(hit), sorted(items - {None}))
    return out


@pytest.mark.parametrize("table_rows", [1000, 12])
def test_occurrences_equal_a_plain_search(spark, table_rows):
    rng = random.Random(7)
    make = lambda n: " ".join(rng.choices(["a", "b", "Ć", "7"], k=n))
    benchmark = [(i, make(n)) for i, n in enumerate([3, 4, 5, 6, 9, 1, 2])] + [(20, None), (21, "- !"), (2, "b b 7 b"), (None, "a a a a a")]
    benchmark[5] = (5, "rare")
    documents = [(i, make(n)) for i, n in enumerate([0, 1, 3, 4, 30, 200, 900])]
    documents += [(50, None), (51, "x Rare, y"), (52, benchmark[4][1].replace(" ", "--\n")), (53, f"{benchmark[4][1][:-1]}"), (54, "zz " * 5000)]
    found = mark_passages(
        spark.createDataFrame(documents, "doc_id long, text string").withColumn("hits", F.lit("x")),
        spark.createDataFrame(benchmark, "item_id long, text string"), 4, table_rows,
    )
    got = {r.doc_id: (r.n_words, sum(s.after - s.first for s in r.hits), r.item_ids) for r in found.collect()}
    assert got == expected(documents, benchmark, 4)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.hits, r.item_ids) for r in mark_passages(documents, benchmark).collect()] == [(2, [], [])]
    assert mark_passages(documents.limit(0), benchmark).count() == 0
