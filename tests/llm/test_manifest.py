"""The manifest against a Merkle tree built in plain Python."""

import hashlib

import pytest

from tableprofile.llm.manifest import fold, manifest, record_digest, siblings_digest
from tableprofile.llm.queries import proved_documents
from pyspark.sql import functions as F


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and the siblings (before, after) of every node on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            run = node // fanout * fanout
            paths[i].append(("".join(nodes[run:node]), "".join(nodes[node + 1:run + fanout])))
        at = [node // fanout for node in at]
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for doc_id, lang, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(lang, []).append((doc_id, leaf))
    built = [tree([leaf for _, leaf in g], fanout) for g in groups.values()]
    root, upper = tree([subroot for subroot, _ in built], fanout)
    return sorted(((doc_id or 0, leaf, subroot, root, path + up) for g, (subroot, paths), up in zip(groups.values(), built, upper)
                   for (doc_id, leaf), path in zip(g, paths)), key=repr)


@pytest.mark.parametrize("fanout", [2, 3])
def test_same_tree_as_plain_python(spark, fanout):
    sizes = {"en": 37, "é": 1, None: 8, "": 2, "z": 17}
    rows = [(i * 7 % 50, lang, h(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[3], rows[3], (None, "en", h("?"))]                        # repeated rows and a missing id
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, leaf string, root string, place int")
    out = manifest(df, fanout=fanout)
    got = sorted(((r.doc_id or 0, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in out.collect()), key=repr)
    assert got == expected(rows, fanout)
    assert out.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in manifest(df).collect()] == [(1, "a", "a", "a", [])]
    assert manifest(df.limit(0)).collect() == []


def test_documents_query(spark, tmp_path):
    docs = [(i, None if i % 5 == 0 else "é" * i, ["en", None, "fr"][i % 3], "s" if i % 4 else None, None if i % 9 == 0 else i) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")

    def leaf(doc_id, text, lang, source, n_chars):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    rows = {d[0]: leaf(*d) for d in docs}
    paths = {leaf: (subroot, root, path) for _, leaf, subroot, root, path in expected([(d[0], d[2], rows[d[0]]) for d in docs], 2)}
    import zlib
    broken = 0
    for r in proved_documents(spark, str(tmp_path)).collect():
        d = docs[r.doc_id]
        subroot, root, path = paths[r.leaf]
        changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and d[4] is not None
        node = leaf(*d[:4], d[4] + 1) if changed else r.leaf
        for before, after in path:
            node = h(before, node, after)
        assert (r.leaf, r.subroot, r.root, r.folded_root, r.verified) == (rows[r.doc_id], subroot, root, node, not changed)
        assert r.proof_sha256 == h(*[b + a for b, a in path])
        broken += changed
    assert broken > 3


def test_record_digest_tells_rows_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("", "a"), ("a", ""), ("-", "a"), ("1:a", None)], "a string, b string")
    assert rows.select(record_digest(F.col("a"), F.col("b")).alias("h")).distinct().count() == 6
    assert rows.select(siblings_digest(F.lit([]).cast("array<struct<before:string,after:string>>")).alias("h")).first().h == h("")
