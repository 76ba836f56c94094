"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from custodia.llm import components as module


@pytest.mark.parametrize("splits", [1, 64])
def test_components_of_stars_chains_and_random_links(spark, monkeypatch, splits):
    monkeypatch.setattr(module, "SPLITS", splits)
    rng = random.Random(8)
    links = [(500, i) for i in range(1000, 3000)] + [(i, 4) for i in range(3000, 4000)] + [(4, 3999), (3999, 4), (7, 7)]
    links += [(i, i + 1) for i in range(5000, 5060)] + [(rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(220)]
    beside = {}
    for a, b in links:
        if a != b:
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(beside):
        reached = [] if start in expected else [start]
        while reached:
            node = reached.pop()
            if node not in expected:
                expected[node] = start
                reached += beside[node]
    found = module.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_no_links(spark):
    assert module.components(spark.createDataFrame([], "a long, b long")).count() == 0
