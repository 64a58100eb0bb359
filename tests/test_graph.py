"""Connected components against a plain union-find over graphs of different shapes."""

from __future__ import annotations

import random

import pytest

from tracklens.operators.graph import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


CHAIN = [(i, i + 1) for i in range(300)]
STAR = [(0, i) for i in range(1, 200)] + [(500, 501), (501, 502)]
RANDOM = [(random.Random(i).randrange(400), random.Random(-i).randrange(400)) for i in range(250)]
ODD = [(1, 1), (None, 2), (3, None), (4, 5), (4, 5), (5, 4)]


@pytest.mark.parametrize("edges", [CHAIN, STAR, RANDOM, ODD, []], ids=["chain", "star", "random", "odd", "empty"])
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == _expected(edges)
