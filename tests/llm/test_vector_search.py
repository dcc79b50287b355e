"""Top-k search against scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tableprofile.llm.vector_search import is_finite, search, top_k


def brute_force(rows, queries, k):
    out = []
    for q, x in queries:
        scored = sorted((-sum(a * b for a, b in zip(x, v)), i) for i, v in rows if i != q and len(v) == len(x))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def made_up_vectors():
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (12, 8))
    rows = [(i, (centres[i % 12] + rng.integers(-9, 9, 8)).tolist()) for i in range(900)]
    rows += [(i, rows[5][1]) for i in range(900, 1300)]                     # many equal vectors: ties
    return rows + [(1300, [1, 2]), (1400, [3, -4]), (1500, [2 ** 30, 0, 0, 1, 0, 0, 0, -2 ** 30])]


def test_matches_all_pairs(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_k(df, df.where("id % 100 = 0"), 10, shard_rows=300, query_rows=7).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, [r for r in rows if r[0] % 100 == 0], 10)


def test_floor_keeps_ties():
    points = np.array([[1], [2], [2], [3]])
    found = search(points, np.arange(4), np.array([[1]]), np.array([9]), np.array([2]), 2)
    assert [x.tolist() for x in found] == [[9, 9], [3, 1], [3, 2]]


def test_no_rows(spark):
    df = spark.createDataFrame([], "id long, vector array<long>")
    assert top_k(df, df).collect() == []


def test_odd_vectors_are_not_finite(spark):
    rows = [(None,), ([],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([0.5],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(is_finite(F.col("v"))).collect()] == [False] * 5 + [True]
