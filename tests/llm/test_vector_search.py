"""Searches over embeddings against all products, on small invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import vector_search
from contrail.llm.hard_negatives import field_bits, hard_negatives, packed_products
from contrail.llm.inner_products import highest_products

COLUMNS = "vec_id long, embedding array<float>, label int, id string, numbers string, slot int"
ODD = [
    (900, None, 1), (901, [None, 1.0], 1), (902, [math.nan, 0.0], 2), (903, [math.inf, 0.0], 2),
    (None, [0.5, 0.5], 1), (904, [], 1), (905, [0.9], 2), (906, [1e30, 0.0], 1), (907, [0.25] * 8, None),
]


def invented(seed: int, n: int, width: int = 8, copies: int = 0):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.normal(size=width) * rng.choice([0.2, 1, 3])], int(rng.integers(3))) for i in range(n)]
    return rows + [(n + i, rows[3][1], i % 3) for i in range(copies)]


def usable(rows, scale, width=8):
    kept = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and abs(x) < 1e9 for x in r[1])]
    return {r[0]: np.array([math.floor(scale * np.float32(x)) for x in r[1]] + [0] * (width - len(r[1]))) for r in kept}


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 0) for r in rows], COLUMNS).repartition(3)


@pytest.mark.parametrize("at_once", [1 << 15, 7])
def test_highest_products_equal_those_of_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", at_once)
    rows = invented(1, 300, copies=60) + ODD
    whole = usable(rows, 64)
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:6]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = highest_products(frame(spark, rows), F.col("id") % 20 == 0, 6)
    assert found.columns == ["query_id", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_query_is_not_among_its_own_results_where_ids_repeat(spark):
    rows = [(0, [1.0, 0.0], 0)] * 3 + [(1, [0.5, 0.5], 0)] * 2 + [(2, [0.1, 0.1], 0)]
    found = highest_products(frame(spark, rows), F.col("id") == 0, 20)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2048), (0, 2, 1, 2048), (0, 3, 2, 384)]


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [1.0], 1)]])
def test_tables_without_pairs_give_no_rows(spark, rows):
    assert highest_products(frame(spark, rows), F.col("id") == 0).collect() == []
    assert hard_negatives(frame(spark, rows), F.col("id") == 0).collect() == []


@pytest.mark.parametrize("largest", [0, 1, 256, 100_000, 1 << 22])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(2)
    one, two = (rng.integers(-largest, largest + 1, (n, 16)).astype(float) for n in (5, 7))
    one[0], two[0], two[1] = largest, largest, -largest
    assert (packed_products(one, two, largest) == (one.astype(int) @ two.astype(int).T)).all()
    assert field_bits(64, 256) * 2 <= 53


def test_hard_negatives_equal_those_of_all_pairs(spark):
    rows = invented(3, 400, copies=80) + ODD
    whole, labels = usable([r for r in rows if r[2] is not None], 256), {r[0]: r[2] for r in rows}
    expected = []
    for a in (i for i in whole if i % 25 == 0):
        scores = sorted((-int(v @ whole[a]), i) for i, v in whole.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if labels[i] == labels[a]][:5]:
            negatives = [(-s, i) for s, i in scores if labels[i] != labels[a] and 30 * p <= -100 * s <= 90 * p][:10]
            expected += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(negatives, 1)]
    found = hard_negatives(frame(spark, rows), F.col("id") % 25 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
