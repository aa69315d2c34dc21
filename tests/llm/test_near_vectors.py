"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

from ledgerflow.llm import near_vectors as module
from ledgerflow.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, cosine):
    """Number of links and smallest reachable id, for rows with unique ids and usable vectors."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= cosine) & (labels[:, None] == labels)
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    return {int(i): (int(a.sum()) - 1, int(ids[r].min())) for i, a, r in zip(ids, linked, reach, strict=True)}


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 40)  # so that the largest group fills several blocks
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    rows = []
    for i in range(600):
        centre = centres[0 if i % 3 == 0 else rng.integers(30)]
        scale = rng.choice([0.0, 0.02, 0.1])
        rows.append((1000 - i, ((centre + scale * rng.normal(size=16)) * rng.uniform(0.1, 9)).tolist(), int(i % 2)))
    rows += [(2000 + i, rows[0][1], rows[0][2]) for i in range(30)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    wanted = expected(rows, 0.98)
    right = sum((got[i].n_links, got[i].component_id) == x for i, x in wanted.items())
    assert right >= 0.99 * len(rows) and all(got[i].n_links <= n for i, (n, _) in wanted.items())
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_unusable_and_repeated_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, nan], 1),
        (7, [1.0, inf], 1), (8, [1.0, None], 1), (9, [], 1), (10, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (11, [1.0, -0.0], 1), (12, [1.0, 0.0], 2),
    ]
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    alone = [(i, 0, i, True) for i in (0, 3, 4, 5, 6, 7, 8, 9, 10, 12)]
    assert got == sorted([*alone, (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (11, 2, 1, False)])
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
