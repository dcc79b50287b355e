"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes the few it is most aligned with. The
directions form a product code: the space is cut into blocks with a small random
codebook each, and every combination of codewords is a direction, so a vector's
best ones among tens of thousands are decoded from a few hundred products. All vectors
are turned by one random rotation first, so that none has its length in one block only.
Vectors that pass a common filter are compared exactly.

Equal vectors are one row with a weight. The members of a filter are compared in
blocks of bounded size, and only counts and spanning links leave a task, never
all pairs. A pair counts in the first filter it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.components import connected_components
from tableprofile.llm.storage import saved
from tableprofile.llm.vector_search import is_finite

BLOCKS, WORDS = 2, 256
PASSED = 20              # filters per vector; pairs of cosine 0.98 in 64 dimensions share 13 on average
LEAST_SIZE = 64
SEED = 7


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` components."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


@cache
def codebook(size: int) -> np.ndarray:
    """Unit codewords for each block of a vector with ``size`` components, which is padded to full blocks.

    Short vectors are padded further: among few components directions lie so close
    together that near vectors would each have best ones of their own.
    """
    words = np.random.default_rng(SEED).normal(size=(BLOCKS, WORDS, -(-max(size, LEAST_SIZE) // BLOCKS)))
    return words / np.linalg.norm(words, axis=2, keepdims=True)


def decode_filters(vectors: np.ndarray) -> np.ndarray:
    """The ``PASSED`` best aligned directions of each vector, in ascending order of their number."""
    words = codebook(vectors.shape[1])
    width = words.shape[2]
    padded = np.pad(vectors, ((0, 0), (0, BLOCKS * width - vectors.shape[1]))) @ rotation(BLOCKS * width)
    score, code = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
    for block in range(BLOCKS):
        # A direction among the best ones has a codeword among the best ones in every block.
        part = padded[:, block * width:(block + 1) * width] @ words[block].T
        top = np.argsort(-part, axis=1, kind="stable")[:, :PASSED]
        score = (score[:, :, None] + np.take_along_axis(part, top, 1)[:, None]).reshape(len(vectors), -1)
        code = (code[:, :, None] * WORDS + top[:, None]).reshape(len(vectors), -1)
        top = np.argsort(-score, axis=1, kind="stable")[:, :PASSED]
        score, code = np.take_along_axis(score, top, 1), np.take_along_axis(code, top, 1)
    return np.sort(code, axis=1).astype(np.int32)


def _matrix(lists: pa.Array, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1)


def filters(vector: str) -> Column:
    """:func:`decode_filters` of a vector column, for vectors of any length."""

    @F.arrow_udf("array<int>")
    def passed_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            out = np.zeros((len(lists), PASSED), np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                out[rows] = decode_filters(_matrix(lists.take(pa.array(rows)), float))
            yield pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * PASSED, pa.array(out.ravel()))

    return passed_filters(F.col(vector))


def compare(group: pa.Table, least: float) -> dict[str, np.ndarray]:
    """Links inside one filter, or between two blocks of it: weighted count and smallest linked id per row."""
    ids, weight, code = (group[c].to_numpy() for c in ("id", "weight", "code"))
    block, cell = group["block"].to_numpy(), int(group["other"][0].as_py())
    x = _matrix(group["vector"].combine_chunks(), float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    if cell >= 0:                                    # two blocks meet: only pairs across
        linked &= block[:, None] != block
    rows = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(rows, rows)]
    ids, weight = ids[rows], weight[rows]
    root = ids.copy()
    while len(rows):
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            break
        root = lower
    codes = _matrix(group["codes"].combine_chunks().take(pa.array(rows)), np.int64) if len(rows) else np.zeros((0, 1))
    earlier = codes < code[0]
    if earlier.any():                                # pairs that already met in an earlier filter do not count again
        values, place = np.unique(codes[earlier], return_inverse=True)
        has = np.zeros((len(rows), len(values)), np.float32)
        has[np.nonzero(earlier)[0], place] = 1
        linked &= has @ has.T == 0
    return {"id": ids, "n": linked @ weight, "root": root}


def vector_links(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", cosine: float = 0.98, block_rows: int = 512) -> DataFrame:
    """Link vectors with the same label and a cosine of at least ``cosine``.

    Returns one row per vector: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and ``kept``
    (whether that is the vector itself). Rows with a null label, and vectors that
    are null, empty, zero or hold null or non-finite components, link with
    nothing. Ids must be distinct integers; other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec"), F.col(vector_column).alias("vector"),
                          F.col(label_column).alias("label"))
    able = F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda v: v != 0)
    key = ["label", "vector"]
    classes = (rows.where(able).groupBy(key).agg(F.min("vec").alias("id"), F.count("*").alias("weight")))
    classes = saved(classes.withColumn("codes", filters("vector")), "vectors")
    spread = classes.withColumn("code", F.explode("codes"))
    keys = ["label", F.size("vector").alias("size"), "code"]
    sizes = spread.groupBy(keys).agg(F.count("*").alias("n")).where("n > 1")
    sizes = saved(sizes, "filters")
    # A filter with more than block_rows vectors is cut into blocks, and each pair of blocks is one group.
    cuts = F.ceil(F.col("n") / block_rows)
    members = (spread.withColumn("size", F.size("vector")).join(sizes, ["label", "size", "code"])
               .withColumn("block", F.pmod(F.xxhash64("id"), cuts))
               .withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), cuts - 1)))
               .withColumn("low", F.least("block", "mate")).withColumn("other", F.greatest("block", "mate"))
               .withColumn("other", F.when(F.col("low") == F.col("other"), -1 - F.col("other")).otherwise(F.col("other"))))
    group = F.xxhash64("label", "size", "code", "low", "other").alias("group")
    members = members.select(group, "id", "weight", "vector", "codes", "code", "block", "other")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups arrive in order; the last one of a batch may go on in the next."""
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = pa.concat_tables([rest, table]) if rest is not None else table
            if rest is None or not len(rest):
                continue
            name = rest["group"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
            ends = np.append(starts[1:], len(name))
            whole = len(starts) if batch is None else len(starts) - 1
            found = [compare(rest.slice(a, b - a), cosine) for a, b in zip(starts[:whole], ends[:whole]) if b - a > 1]
            found = [f for f in found if len(f["id"])]
            rest = rest.slice(starts[-1]) if batch is not None else None
            if found:
                yield pa.RecordBatch.from_pydict({c: pa.array(np.concatenate([f[c] for f in found]).astype(np.int64))
                                                  for c in ("id", "n", "root")})

    met = (members.repartition("group").sortWithinPartitions("group")
           .mapInArrow(compared, "id long, n long, root long"))
    met = saved(met, "links")
    counts = met.groupBy("id").agg(F.sum("n").alias("n"))
    parts = connected_components(met.where("id <> root").select("id", "root"))
    classes = (classes.join(counts, "id", "left").join(parts, classes["id"] == parts["node"], "left")
               .select(*key, (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.join(saved(classes, "classes"), key, "left")
            .select(F.col("vec").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
