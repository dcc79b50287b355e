"""Links between vectors against the cosines of all pairs."""

import numpy as np
import pytest

from tableprofile.llm.vector_links import decode_filters, vector_links


def brute_force(rows, least):
    good = [(i, np.array(v, float), x) for i, v, x in rows if v is not None and x is not None and len(v)
            and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    links, home = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def root(i):
        return i if home[i] == i else root(home[i])

    for n, (i, v, x) in enumerate(good):
        for j, w, y in good[n + 1:]:
            if x == y and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)))
                home[b] = a
    return {i: (links[i], root(i)) for i in links}


def made_up_vectors(size):
    rng = np.random.default_rng(size)
    rows = []
    for family in range(25):
        centre = rng.normal(size=size)
        for _ in range(int(rng.integers(1, 12)) if family else 150):
            rows.append((centre + rng.normal(size=size) * 0.1).astype(np.float32).tolist())
    rows += [rows[3]] * 20 + [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1)]
    return [(n * 2, v, None if n % 50 == 49 else n % 2) for n, v in enumerate(rows)]


@pytest.mark.parametrize("size", [64, 5])
def test_matches_all_pairs(spark, size):
    rows = made_up_vectors(size)
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, n_links string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(df, block_rows=40).collect()}
    assert got == brute_force(rows, 0.98)


@pytest.mark.parametrize("size", [24, 64, 384])
@pytest.mark.parametrize("shape", ["even", "half small", "half zero", "one in eight"])
def test_close_pairs_share_a_filter(size, shape):
    rng = np.random.default_rng(1)
    scale = {"even": np.ones(size), "half small": np.where(np.arange(size) * 2 < size, 1, 0.1),
             "half zero": np.arange(size) * 2 < size, "one in eight": np.arange(size) * 8 < size}[shape]
    a, b = rng.normal(size=(2, 1500, size)) * scale
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    near = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    shared = [len(np.intersect1d(x, y)) for x, y in zip(decode_filters(a), decode_filters(near))]
    assert min(shared) > 0


def test_vectors_with_one_half_zero(spark):
    rng, rows = np.random.default_rng(4), []
    for family in range(60):
        centre = np.concatenate([rng.normal(size=16), np.zeros(48)])
        for _ in range(4):
            rows.append((centre + np.where(centre != 0, rng.normal(size=64) * 0.13, 0)).tolist())
    rows = [(n, v, 1) for n, v in enumerate(rows)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(df).collect()}
    assert got == brute_force(rows, 0.98)


def test_no_rows(spark):
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
