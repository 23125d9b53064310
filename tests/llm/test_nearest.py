"""Exact search against all products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from deskpulse.llm import nearest

SCHEMA = "vec_id bigint, embedding array<double>, number int, label string"


def plain(rows, every, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in whole:
        if i % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i and len(v) == len(w))[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored, 1)]
    return sorted(out)


def search(spark, rows, every, k, **options):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in nearest.largest_products(table, table.filter(f"vec_id % {every} = 0"), k, **options).collect())


def test_equals_all_products(spark, monkeypatch):
    """Made-up vectors: dense groups, copies, ties, several lengths and scales, and unusable ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] * 0.3 + rng.normal(size=16) * [0.01, 0.2][i % 2]).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[3][1]) for i in range(120)] + [(2000 + i, [float(i % 3), 1.0]) for i in range(40)]
    rows += [(3000 + i, (rng.normal(size=16) * 10.0 ** (i % 4 - 1)).tolist()) for i in range(60)]
    rows += [(4000, None), (4010, [1.0, None]), (4020, [math.nan] * 16), (4030, [math.inf] * 16), (None, [1.0] * 16), (4040, []), (4050, []),
             (4060, [0.0] * 16), (4070, [9.0] * 5)]
    want = plain(rows, 10, 5)
    assert search(spark, rows, 10, 5) == want
    monkeypatch.setattr(nearest, "QUERY_GROUP", 40)
    monkeypatch.setattr(nearest, "VECTOR_GROUP", 300)
    assert search(spark, rows, 10, 5, bits=3) == want
    assert search(spark, rows, 10, 1) == plain(rows, 10, 1)


@pytest.mark.parametrize("rows", [[], [(50, [1.0])], [(50, None), (1, [1.0])]])
def test_nothing_to_find(spark, rows):
    assert search(spark, rows, 50, 5) == []


def test_repeated_ids_are_queries_of_their_own(spark):
    rows = [(50, [1.0, 0.0]), (50, [0.0, 1.0]), (7, [0.5, 0.25])]
    assert search(spark, rows, 50, 5) == [(50, 1, 7, 256 * 64), (50, 1, 7, 256 * 128)]


def test_too_large_for_exact_products(spark):
    with pytest.raises(Exception, match="too large for exact products"):
        search(spark, [(50, [1e9]), (1, [1.0])], 50, 5)
