"""Near-duplicate documents by HyperMinHash sketches.

Each document's set of word shingles is summarised in 64 two-byte registers: the
shingle hashes fall into buckets, and a bucket keeps the leading-zero count and
ten further bits of its smallest hash. Documents that agree in a whole band of
registers are compared, first by the Jaccard similarity that the sketches
suggest, corrected for chance agreement, then on their full shingle sets.

Groups of copies cost no pairs: documents with equal sets are one class, and in
a band only a centre is compared with the others. Where that leaves a band in
several components, documents of different components that share one of their
rarest shingles are compared as well, so that no link between different texts is
lost. Where many share one, they are compared with a typical one among them, and
with each other only where they differ from it in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.llm.arrays import mix, pieces, ragged, utf8
from tableprofile.llm.components import connected_components
from tableprofile.llm.shingles import shingles, words
from tableprofile.llm.storage import saved

BUCKET_BITS, REGISTERS = 6, 64
ZERO_BITS, MANTISSA_BITS = 6, 10
ROWS = 4                     # registers per band: 16 bands miss a pair of similarity 0.85 once in 100,000
FEW, PIVOTS = 16, 4          # groups of up to FEW documents are compared pair by pair, larger ones through up to PIVOTS pivots
CHANCE = 0.17                # unrelated registers agree with probability CHANCE * 4ab / (a + b)^2 / 2^MANTISSA_BITS


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text in a row, and where each text's begin."""
    hashes, _, _, per_text = words(*utf8(texts))
    values, offsets = shingles(hashes, per_text, width)
    sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return np.concatenate([*sets, values[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def registers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted sets, one row each.

    Buckets that a small set leaves empty take the smallest of all its hashes,
    scrambled anew for each bucket; two registers then still agree with the
    probability of the sets' Jaccard similarity.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shift = np.uint64(64 - BUCKET_BITS)
    cell = owner * REGISTERS + (values >> shift).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    least = np.zeros(len(sizes) * REGISTERS, np.uint64)
    full = np.zeros(len(least), bool)
    least[cell[first]] = values[first] << np.uint64(BUCKET_BITS)
    full[cell[first]] = True
    empty = np.flatnonzero(~full & np.repeat(sizes > 0, REGISTERS))
    for at in range(0, len(empty), 4096):
        some = empty[at:at + 4096]
        doc, bucket = some // REGISTERS, (some % REGISTERS).astype(np.uint64)
        again = values[ragged(offsets[doc], sizes[doc])]
        again = mix(again + np.repeat(mix(bucket + np.uint64(1)), sizes[doc]))
        least[some] = np.minimum.reduceat(again, np.cumsum(sizes[doc]) - sizes[doc])
    # The exponent of the value as a float is the place of its first set bit; rounding down keeps it exact.
    top = np.frexp((least >> np.uint64(11)).astype(np.float64))[1].astype(np.int64)
    zeros = np.clip(53 - top, 0, (1 << ZERO_BITS) - 1)
    rest = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS) | rest.astype(np.uint16)).reshape(-1, REGISTERS)


def set_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Size, fingerprint and registers of the shingle set of each text (``id``, ``text``); null and blank texts have size 0."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, some in pieces(batches):
            values, offsets = distinct_shingles(some, width)
            sums = np.concatenate([np.zeros((2, 1), np.uint64),
                                   np.cumsum([mix(values + np.uint64(7)), mix(values ^ np.uint64(77))], 1)], 1)
            prints = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "id": ids, "size": pa.array(np.diff(offsets)), "print1": pa.array(prints[0]), "print2": pa.array(prints[1]),
                "registers": pa.array([r.tobytes() for r in registers(values, offsets)], pa.binary())})

    return texts.mapInArrow(emit, "id long, size long, print1 long, print2 long, registers binary")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """The distinct shingle hashes of each text (``id``, ``text``), as the array ``set``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, some in pieces(batches):
            values, offsets = distinct_shingles(some, width)
            sets = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_pydict({"id": ids, "set": sets})

    return texts.mapInArrow(emit, "id long, set array<long>")


@F.arrow_udf(T.DoubleType())
def estimated_similarity(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    """Jaccard similarity that two register rows suggest, without the agreement expected by chance."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (a, b))
    n, m = size_a.to_numpy().astype(float), size_b.to_numpy().astype(float)
    chance = CHANCE * 4 * n * m / (n + m) ** 2 / (1 << MANTISSA_BITS)
    return pa.array(((x == y).mean(1) - chance) / (1 - chance))


def crowded_pairs(rows: DataFrame, texts: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare the members of large groups through one pivot each, without forming all pairs.

    ``rows`` has the group ``x``, a member's ``id``, ``part`` and set size ``n``, and the group's
    ``pivot`` (``id``, ``part``). Every member is compared with its pivot. Two members whose
    differences from the pivot have nothing in common are alike enough only if both
    are alike enough to the pivot. So others meet only over a difference that
    they share, and only if enough of them can be shared.

    Returns links to pivots, pairs to compare, and the members (``id``, ``pivot``) that
    are too far from their pivot to be settled by it.
    """
    less, more = 100 - percent, 100 + percent
    members = saved(rows.select("id", "part", "n", F.col("pivot.id").alias("pivot"), F.col("pivot.part").alias("main")).distinct(), "members")
    asked = saved(members.select(F.explode(F.array("id", "pivot")).alias("id")).distinct(), "asked")
    sets = saved(shingle_sets(texts.join(asked, "id", "left_semi"), width), "sets")
    pivots = sets.select(F.col("id").alias("pivot"), F.col("set").alias("other"))
    apart = (members.join(sets, "id").join(pivots, "pivot")
             .withColumn("both", F.col("n") + F.size("other"))
             .withColumn("delta", F.concat(F.array_except("set", "other"), F.array_except("other", "set")))
             .withColumn("m", F.size("delta")))
    # Half alike or more: near. A partner of a near member is at most 1 - percent / 100 further away.
    reached = (F.col("both") - F.col("m")) * 100 >= (F.col("both") + F.col("m")) * (percent - 50)
    apart = saved(apart.select("id", "pivot", "part", "main", "n", "both", "m", (F.col("m") * 3 <= F.col("both")).alias("near"),
                               (F.col("m") * more <= F.col("both") * less).alias("linked"),
                               F.when(reached, F.col("delta")).alias("delta")), "differences")
    links = apart.where("linked AND id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))

    home = F.when(F.col("linked"), F.col("main")).otherwise(F.col("part"))
    single = apart.withColumn("home", home).select("pivot", "id", "home", "main", "n", "both", "m", "near", F.explode("delta").alias("e"))
    often = single.groupBy("pivot", "e").agg(F.count("*").alias("times")).where("times > 1")
    member = Window.partitionBy("pivot", "id")
    # Differences that no other member has come first.
    rank = F.col("m") - F.count("*").over(member) + F.row_number().over(member.orderBy("times", "e"))
    least = F.greatest(F.lit(1), F.ceil((F.col("m") * more - F.col("both") * less) / (2 * more)))
    ranked = saved(single.join(often, ["pivot", "e"]).withColumn("rank", rank).where(F.col("rank") <= F.col("m") - least + 1)
                   .select("pivot", "e", "id", "home", "main", "n", "m", "near", "rank"), "ranked")
    a, b = ranked.where("home <> main").alias("a"), ranked.alias("b")
    possible = F.least(F.col("a.m") - F.col("a.rank"), F.col("b.m") - F.col("b.rank")) + 1
    enough = possible * 2 * more >= (F.col("a.m") + F.col("b.m")) * more - (F.col("a.n") + F.col("b.n")) * less
    pairs = a.join(b, (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.e") == F.col("b.e")) & (F.col("a.home") != F.col("b.home"))
                   & (F.col("a.near") | F.col("b.near")) & enough)
    return links, _ordered(pairs), apart.where("NOT near").select("id", "pivot")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of ``a.id`` and ``b.id`` once, the smaller id first."""
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the document
    itself). Null and blank texts have no shingles and stay alone; ids must be
    distinct integers; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = saved(set_sketches(texts, width), "sketches")
    prints = ["size", "print1", "print2"]
    classes = sketches.where("size > 0").groupBy(prints).agg(F.min("id").alias("first"))
    classes = saved(classes, "classes")
    first = sketches.select("id", "size", "registers").join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    first = saved(first, "classes")
    step = 4 * ROWS      # hexadecimal digits of a band
    bands = saved(first.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // ROWS - 1)),
        lambda i: F.substring(F.hex("registers"), i * step + 1, F.lit(step)))).alias("band", "value"))
        .select("id", F.xxhash64("band", "value").alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", "band").alias("h"), "id")).alias("centre"),
                                       F.count("*").alias("n")).where("n > 1").select("band", "centre.id")
    shared = saved(shared.withColumnRenamed("id", "a"), "centres")
    stars = bands.join(shared, "band").where("a <> id").select("a", F.col("id").alias("b")).distinct()

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs whose sketches suggest a similarity within five standard deviations of the bound."""
        bound = percent / 100
        bound -= 5 * (bound * (1 - bound) / REGISTERS) ** 0.5
        left, right = (first.select(F.col("id").alias(k), F.col("size").alias(f"n{k}"), F.col("registers").alias(f"r{k}"))
                       for k in "ab")
        size_fits = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
        return (pairs.join(left, "a").join(right, "b").where(size_fits)
                .withColumn("s", estimated_similarity("ra", "rb", "na", "nb")).where(F.col("s") >= bound)
                .select("a", "b", "s"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs that reach the bound on their full shingle sets."""
        asked = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "asked")
        sets = saved(shingle_sets(texts.join(asked, "id", "left_semi"), width), "sets")
        left, right = (sets.select(F.col("id").alias(k), F.col("set").alias(f"s{k}")) for k in "ab")
        both = pairs.select("a", "b").join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
        union = F.size("sa") + F.size("sb") - F.col("common")
        return both.where(F.col("common") * 100 >= union * percent).select("a", "b")

    stars = saved(likely(stars), "pairs")
    best = stars.groupBy("b").agg(F.max_by("a", F.struct("s", "a")).alias("a")).select("a", "b")
    links = saved(confirmed(saved(best, "pairs")), "links")
    parts = saved(connected_components(links), "parts")

    def across(pairs: DataFrame) -> DataFrame:
        """Pairs whose documents are not in one component yet."""
        home = parts.select(F.col("node").alias("a"), F.col("component").alias("pa"))
        other = parts.select(F.col("node").alias("b"), F.col("component").alias("pb"))
        return (pairs.join(home, "a", "left").join(other, "b", "left")
                .where(F.coalesce("pa", "a") != F.coalesce("pb", "b")).select(*pairs.columns))

    # The other centres of documents that their most similar one did not connect.
    links = saved(links.union(confirmed(saved(across(stars), "pairs"))), "links")
    parts = saved(connected_components(links), "parts")

    # Bands that still hold several components may hide further links. Two sets that are alike enough share
    # one of their rarest shingles: of x elements, at most x - percent * x can be missing in the other set.
    placed = (bands.join(shared.select("band"), "band", "left_semi").join(parts, bands["id"] == parts["node"], "left")
              .select("band", "id", F.coalesce("component", "id").alias("part")))
    placed = saved(placed, "placed")
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    unsure = saved(placed.join(split, "band", "left_semi").select("id", "part").distinct(), "unsure")
    elements = saved(shingle_sets(texts.join(unsure, "id", "left_semi"), width)
                     .select("id", F.size("set").alias("n"), F.explode("set").alias("x")), "elements")
    often = elements.groupBy("x").agg(F.count("*").alias("times"))
    own = Window.partitionBy("id")
    rare = (elements.join(often, "x").withColumn("rank", F.row_number().over(own.orderBy("times", "x")))
            .withColumn("typical", F.avg("times").over(own))
            .where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).where("times > 1")
            .join(unsure, "id").select("x", "id", "part", "n", "rank", "typical"))
    rare = saved(rare, "rare")
    together, candidates = [], []
    for last in [False] * PIVOTS + [True]:
        groups = (rare.groupBy("x").agg(F.count("*").alias("members"), F.min("part").alias("low"), F.max("part").alias("high"),
                                        F.max(F.struct("typical", "id", "part")).alias("pivot"))
                  .where("low < high").select("x", "members", "pivot"))
        grouped = saved(rare.join(groups, "x"), "grouped")
        crowded = F.lit(False) if last else F.col("members") > FEW
        together.append(grouped.where(~crowded))
        crowds = grouped.where(crowded)
        if last or crowds.isEmpty():
            break
        near_pivots, pairs, far = crowded_pairs(crowds, texts, width, percent)
        links = links.union(near_pivots)
        candidates.append(pairs)
        # Members far from their pivot form groups of their own.
        rare = crowds.join(far.withColumnRenamed("pivot", "p"), ["id"]).where("pivot.id = p").select(*rare.columns)
        rare = saved(rare, "rare")
    small = saved(reduce(DataFrame.union, together).select("x", "id", "part", "n", "rank"), "groups")
    # At the first shingle that two sets share, enough must be left in both for the overlap they need.
    enough = (F.least(F.col("a.n") - F.col("a.rank"), F.col("b.n") - F.col("b.rank")) + 1) * (100 + percent) \
        >= (F.col("a.n") + F.col("b.n")) * percent
    apart = small.alias("a").join(small.alias("b"), (F.col("a.x") == F.col("b.x")) & (F.col("a.id") < F.col("b.id"))
                                  & (F.col("a.part") != F.col("b.part")) & enough)
    more = saved(likely(reduce(DataFrame.union, candidates, _ordered(apart)).distinct()), "pairs")
    links = links.union(confirmed(more))

    copies = (sketches.join(classes, prints)
              .where(F.col("first") != F.col("id")).select("first", "id"))
    parts = connected_components(links.union(copies))
    return (sketches.join(parts, sketches["id"] == parts["node"], "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
