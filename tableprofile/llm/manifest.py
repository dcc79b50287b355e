"""A Merkle tree over a dataset, so that one digest stands for all of it and each row can be proved to belong.

Rows form one tree per group, and the groups' roots form a tree of their own. In each
step, conditional aggregates spread the children of a parent into slot columns: all
slots together give the parent's digest, and all but a child's own are its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.storage import saved
from tableprofile.operators.numbering import number_within

NODE = ["tree", "place"]
#: Most descendants that one aggregate spreads into slots.
SPREAD = 4
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts in lower-case hex; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or a dash if it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level and left to right."""
    return digest(F.transform(path, lambda level: F.concat(level["before"], level["after"])))


def _with_levels(runs: DataFrame, slots: list[str], fanout: int) -> tuple[DataFrame, list[list[str]]]:
    """Add the digests of all nodes above the ``slots`` of each run, and return their names level by level."""
    levels = [slots]
    while len(levels[-1]) > 1:
        below = [levels[-1][i:i + fanout] for i in range(0, len(levels[-1]), fanout)]
        above = {f"level{len(levels)}_{i}": F.when(_alone(levels[-1]), F.col(children[0])).when(F.col(children[0]).isNotNull(), digest(*children))
                 for i, children in enumerate(below)}
        runs = runs.withColumns(above)
        levels.append(list(above))
    return runs, levels


def _alone(nodes: list[str]) -> Column:
    """Whether a level of a run holds the only node of its tree, which is then the root and goes up as it is."""
    return (F.col("place") == 0) & F.col(nodes[1]).isNull()


def _siblings(slot: int, levels: list[list[str]], fanout: int) -> Column:
    """What stands beside a slot and the nodes above it, level by level."""
    found = []
    for nodes in levels[:-1]:
        run = slot // fanout * fanout
        before, after = [F.concat_ws("", F.lit(""), *part) for part in (nodes[run:slot], nodes[slot + 1:run + fanout])]
        found.append(F.when(~_alone(nodes), F.struct(before.alias("before"), after.alias("after"))))
        slot //= fanout
    return F.array_compact(F.array(*found))


def tree_paths(nodes: DataFrame, fanout: int = 2) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``nodes`` (``tree``, ``place`` from 0 without gaps, ``digest``, and any ``row``).

    Returns every tree's root (``tree``, ``digest``) and every node's ``row`` with its ``path``
    to the root: for each level, the joined digests of its siblings ``before`` and
    ``after`` it. A parent has up to ``fanout`` children. A tree of one node is its own root.

    One aggregate spreads the descendants of several levels, at most :data:`SPREAD` nodes or one level, so that
    paths are joined on few levels only, where there are few nodes.
    """
    size = fanout
    while size * fanout <= SPREAD:
        size *= fanout
    names = [f"slot{s}" for s in range(size)]
    widest = (nodes.agg(F.max("place")).first()[0] or 0) + 1
    steps, top = [], nodes
    while widest > 1:
        at = F.col("place") % size
        slots = [F.max(F.when(at == s, F.col("digest"))).alias(n) for s, n in enumerate(names)]
        rows = [] if steps else [F.max(F.when(at == s, F.col("row"))).alias(f"row{s}") for s in range(size)]
        runs, levels = _with_levels(top.groupBy("tree", F.floor(F.col("place") / size).alias("place")).agg(*slots, *rows), names, fanout)
        steps.append(saved(runs, "runs"))
        top = steps[-1].select(*NODE, F.col(levels[-1][0]).alias("digest"))
        widest = -(-widest // size)
    if not steps:
        return nodes.select("tree", "digest"), nodes.select("tree", "row", F.lit([]).cast(PATH).alias("path"))
    paths = top.select(*NODE, F.lit([]).cast(PATH).alias("path"))
    for runs in reversed(steps):
        last = runs is steps[0]
        children = F.array(*[F.when(F.col(n).isNotNull(), F.struct(
            (F.col(f"row{s}") if last else F.col("place") * size + s).alias("row" if last else "place"),
            _siblings(s, levels, fanout).alias("levels"))) for s, n in enumerate(names)])
        below = runs.select(*NODE, F.array_compact(children).alias("children")).join(paths, NODE)
        paths = (below.select("tree", "path", F.explode("children").alias("child"))
                 .select("tree", "child.row" if last else "child.place", F.concat("child.levels", "path").cast(PATH).alias("path")))
    return top.select("tree", "digest"), paths


def manifest(rows: DataFrame, keep: Sequence[str] = (), fanout: int = 2) -> DataFrame:
    """Each row's ``doc_id`` and ``leaf`` with its ``subroot``, the ``root`` of all rows and its ``path`` there.

    ``rows`` has ``doc_id``, the group ``lang`` and the digest ``leaf``; columns named in
    ``keep`` are kept, others are not. Rows of a group go by ``doc_id``, then ``leaf``, null
    ids first; repeated rows are leaves of their own. Groups go by ``lang``, byte by byte,
    null first. Without rows, there is no root and the result is empty.
    """
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = saved(rows.select("doc_id", "leaf", *keep, group.alias("tree")), "leaves")
    numbered = number_within(leaves, "tree", [F.asc_nulls_first("doc_id"), F.asc("leaf")], "place")
    subroots, paths = tree_paths(saved(numbered.select(
        "tree", (F.col("place") - 1).alias("place"), F.col("leaf").alias("digest"), F.struct("doc_id", "leaf", *keep).alias("row")), "leaves"), fanout)
    groups = number_within(saved(subroots.select(F.lit("").alias("all"), "tree", "digest"), "groups"), "all", [F.asc("tree")], "place")
    _, upper = tree_paths(saved(groups.select(
        F.col("all").alias("tree"), (F.col("place") - 1).alias("place"), "digest", F.struct("tree", "digest").alias("row")), "groups"), fanout)
    upper = saved(upper.select("row.tree", F.col("row.digest").alias("subroot"), F.col("path").alias("upper"))
                  .withColumn("root", fold(F.col("subroot"), F.col("upper"))), "groups")
    return paths.join(upper, "tree").select("row.*", "subroot", "root", F.concat("path", "upper").alias("path"))
