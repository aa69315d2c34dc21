"""Importance resampling: what it draws, how many, and its odd cases."""

import random

from ledgerflow.llm import quality
from ledgerflow.llm.quality import kth_largest, resample


def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(1)
    good, junk = [f"g{i}" for i in range(50)], [f"j{i}" for i in range(50)]
    texts = [" ".join(rng.choices(good + (junk if i % 2 else []), k=60)) for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in [*range(0, 200, 2), 0, None, 9999]], "doc_id long")
    rows = resample(documents, target, 0.5).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) == 400 and len(kept) == 200 and sum(i % 2 == 0 for i in kept) >= 195
    assert kept == {r.doc_id for r in resample(documents.repartition(3), target, 0.5).collect() if r.kept}


def test_odd_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "a b", 0), (3, "word " * 50_000, 0), (3, "word " * 50_000, 0)], "doc_id long, text string, kept int")
    none = rows.limit(0)
    assert {(r.doc_id, r.log_ratio, r.kept) for r in resample(rows, none, 1.0).collect()} == {(i, 0.0, True) for i in (1, 2, 3, None)}
    assert not any(r.kept for r in resample(rows, rows, 0.0).collect())
    assert resample(none, rows, 0.5).count() == 0


def test_kth_largest(spark, monkeypatch):
    monkeypatch.setattr(quality, "FEW", 5)
    values = [random.Random(3).gauss(0, 1) ** 5 for _ in range(3000)] + [0.25] * 900
    rows = spark.createDataFrame([(x,) for x in values], "x double")
    for k in (1, 7, 1500, 2000, 3900):
        assert kth_largest(rows, "x", k) == sorted(values, reverse=True)[k - 1]
