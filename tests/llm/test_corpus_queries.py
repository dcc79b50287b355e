"""The corpus queries on small made-up tables, against plain Python."""

import math
import random
import re
import zlib

import pytest

from tableprofile.llm import queries


def least_reachable(ids, linked):
    """The smallest id that each id reaches over links, itself included."""
    home = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            home[a] = home[b] = min(home[a], home[b])
    return home


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(5)
    vectors = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(40)]
    vectors += [[x + draw.gauss(0, 0.12) for x in draw.choice(vectors[:40])] for _ in range(160)]
    vectors += [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] + [1.0] * 15, vectors[0], vectors[0]]
    labels = [None if i % 23 == 0 else i % 2 for i in range(len(vectors))]
    spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<float>, label int") \
        .write.parquet(f"{folder}/embeddings.parquet")
    words = [draw.choice("Alpha beta gamma Delta épée ÉPÉE zeta eta theta iota kappa mu".split()) + str(draw.randrange(9)) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two\vwords", "a\u00a0b c d", "a b c " * 5000]
    for start in range(0, 300, 60):
        for edits in range(8):
            part = words[start:start + 60]
            for place in draw.sample(range(60), edits):
                part[place] = "new"
            texts.append(draw.choice([" ", "  ", "\n"]).join(part))
    texts += texts[-3:]
    rows = [(i, t, [None, "en", "de"][i % 3], None if i % 5 == 0 else "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    return folder


def stored_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return {r.vec_id: (r.embedding, r.label) for r in rows
            if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}


def test_nearest_vectors(spark, tables):
    steps = {i: [math.floor(1024 * x) for x in v] for i, (v, _) in stored_vectors(spark, tables).items()}
    expected = set()
    for q in (i for i in steps if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = queries.nearest_vectors(spark, tables).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_linked_vectors(spark, tables):
    ids = range(spark.read.parquet(f"{tables}/embeddings.parquet").count())
    some = {i: (v, label) for i, (v, label) in stored_vectors(spark, tables).items() if label is not None and any(v)}
    linked = [(a, b) for a in some for b in some if a < b and some[a][1] == some[b][1]
              and sum(x * y for x, y in zip(some[a][0], some[b][0])) >= 0.98 * math.hypot(*some[a][0]) * math.hypot(*some[b][0])]
    assert len(linked) > 20
    home = least_reachable(ids, linked)
    expected = {(i, sum(i in pair for pair in linked), home[i], home[i] == i) for i in ids}
    got = queries.linked_vectors(spark, tables).select("vec_id", "n_links", "component_id", "kept").collect()
    assert len(got) == len(ids) and {tuple(r) for r in got} == expected


def test_near_duplicate_documents(spark, tables):
    sets = {}
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[r.doc_id] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    home = least_reachable(sets, linked)
    expected = {(i, len(s), home[i], home[i] == i) for i, s in sets.items()}
    got = queries.near_duplicate_documents(spark, tables).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert len(got) == len(sets) and {tuple(r) for r in got} == expected


def test_document_languages(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert got[i].lang_pred in (("en", "de") if any(c.isalpha() for c in text or "") else ("und",))
        assert 0 <= got[i].score <= 1
