"""Connected components against a plain search."""

import random

import pytest

from ledgerflow.llm import components
from ledgerflow.llm.components import connected_components


def expected(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        left = [] if start in found else [start]
        while left:
            if (node := left.pop()) not in found:
                found[node] = start
                left += near[node]
    return {node: least for node, least in found.items() if node != least}


@pytest.mark.parametrize("chunk", [1_000_000, 60])
def test_components_equal_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(components, "CHUNK", chunk)  # the small one makes several chunks
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(900, 100 - i) for i in range(40)]  # a chain and a star
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(80)] + [(5000, 5000), (7, 3), (7, 3)]
    rng.shuffle(links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == expected(links) and len(rows) == len(expected(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
