"""Exact top-k search by inner product with a KD-tree in every shard.

Vectors are dealt over shards. A shard's tree splits at medians and keeps a
tight bounding box for each node; the largest inner product a query can have
inside the box decides which node is opened next, and the search ends when no
box can beat the k-th score found. Each query first searches its own shard; the
k-th score from there is carried to all the others, where it rules out boxes
from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.llm.storage import saved

LEAF_ROWS = 128
FLOOR = -(1 << 63)


def is_finite(vector: Column) -> Column:
    """Whether a vector exists and holds neither nulls nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]], np.ndarray, np.ndarray]:
    """Row order, nodes (first row, end, left child, right child) and the boxes' lowest and highest corners."""
    order, nodes, low, high = np.arange(len(points)), [], [], []

    def grow(a: int, b: int) -> int:
        rows = points[order[a:b]]
        me = len(nodes)
        nodes.append((a, b, -1, -1))
        low.append(rows.min(0))
        high.append(rows.max(0))
        if b - a > LEAF_ROWS and (low[me] < high[me]).any():
            widest = int(np.argmax(high[me].astype(float) - low[me]))
            half = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(rows[:, widest], half)]
            nodes[me] = (a, b, grow(a, a + half), grow(a + half, b))
        return me

    grow(0, len(points))
    return order, nodes, np.array(low), np.array(high)


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, id and score of each query's best points with at least its floor score, itself left out."""
    order, nodes, low, high = build_tree(points)
    points, ids = points[order], ids[order]
    found: tuple[list, list, list] = ([], [], [])
    for block in range(0, len(queries), 1024):
        some = queries[block:block + 1024].astype(float)
        # The best corner has the high side where the query is positive and the low side where it is negative.
        bounds = np.maximum(some, 0) @ high.T.astype(float) + np.minimum(some, 0) @ low.T.astype(float)
        bounds += np.abs(bounds) * 1e-9 + 1           # never below the exact value
        for q, bound in enumerate(bounds, block):
            query, floor = queries[q], int(floors[q])
            best, best_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= floor:
                a, b, left, right = nodes[heapq.heappop(heap)[1]]
                if left >= 0:
                    heapq.heappush(heap, (-bound[left], left))
                    heapq.heappush(heap, (-bound[right], right))
                    continue
                scores = points[a:b] @ query
                good = (scores >= floor) & (ids[a:b] != query_ids[q])
                if good.any():
                    best, best_ids = np.append(best, scores[good]), np.append(best_ids, ids[a:b][good])
                    top = np.lexsort((best_ids, -best))[:k]
                    best, best_ids = best[top], best_ids[top]
                    if len(best) == k:
                        floor = max(floor, int(best[-1]))
            found[0].append(np.full(len(best), query_ids[q]))
            found[1].append(best_ids)
            found[2].append(best)
    return tuple(np.concatenate([*x, np.zeros(0, np.int64)]) for x in found)


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def matrix(table: pa.Table) -> np.ndarray:
        column = table["vector"].combine_chunks()
        return column.flatten().to_numpy().reshape(len(column), -1)

    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if len(queries) and len(shard):
            out = search(matrix(shard), shard["id"].to_numpy(), matrix(queries), queries["id"].to_numpy(),
                         queries["floor"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, out))))

    return run


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 1 << 13,
          query_rows: int = 1 << 16) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``id`` (long, distinct) and ``vector`` (array of long, no nulls). Only
    vectors of equal length are compared, and a query never finds its own id.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties to the smaller id;
    fewer than ``k`` rows if there are no more. At most ``shard_rows`` vectors and
    ``query_rows`` queries, on average, meet in one task.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    parts = max(1, -(-queries.count() // query_rows))
    size = F.size("vector").alias("size")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).alias("part")
    home = F.pmod(F.xxhash64("id"), F.lit(shards))
    rows = saved(vectors.select("id", "vector", size, home.alias("shard")), "shards")
    asked = queries.select("id", "vector", size, part, home.alias("home"))
    schema, keys = "query_id long, id long, score long", ["size", "shard", "part"]
    spread = rows.withColumn("part", F.explode(_numbers(parts)))

    def searched(some: DataFrame) -> DataFrame:
        return some.groupBy(keys).cogroup(spread.groupBy(keys)).applyInArrow(_searcher(k), schema)

    first = searched(asked.select("id", "vector", "size", "part", F.col("home").alias("shard"), F.lit(FLOOR).alias("floor")))
    floors = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    floor = F.when(F.col("n") == k, F.col("least")).otherwise(F.lit(FLOOR)).alias("floor")
    floored = saved(asked.join(floors, asked["id"] == floors["query_id"], "left")
                    .select("id", "vector", "size", "part", floor), "floors")
    everywhere = floored.withColumn("shard", F.explode(_numbers(shards)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (searched(everywhere).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
