"""Near-duplicate classes against a comparison of all pairs of documents."""

import os
import random
import re

import pytest

from tableprofile.llm.components import connected_components
from tableprofile.llm.near_duplicates import near_duplicates


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def all_pairs(docs, width, percent):
    """Size of each set, and the smallest id reachable over links."""
    sets = {i: shingle_set(t, width) for i, t in docs}
    home = {i: i for i in sets}

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, set()).add(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            home[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up_documents():
    """Copies, near copies around the bound, chains, short, blank and null texts, all made up."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE  two", "one two three", "a b c d", "a b c d e", "É é", "é é"]
    for size in (30, 60, 120, 300):
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(25):
            edited = list(base)
            for _ in range(rng.randrange(0, max(2, size // 25))):
                edited[rng.randrange(size)] = rng.choice(vocabulary)
            texts += [" ".join(edited)] * rng.choice([1, 1, 3])
            base = edited if rng.random() < 0.3 else base
    texts += [" ".join(rng.choice(vocabulary) for _ in range(80)) for _ in range(60)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, width, percent):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width=width, percent=percent).collect()}
    assert got == all_pairs(docs, width, percent)


@pytest.mark.parametrize("few", [2, 16])
def test_large_family_around_the_bound(spark, monkeypatch, few):
    """Variants of made-up texts that are not in the table themselves, many of them just too different to be linked."""
    monkeypatch.setattr("tableprofile.llm.near_duplicates.FEW", few)
    rng, texts = random.Random(11), []
    vocabulary = [f"w{i}" for i in range(900)]
    for size in (60, 150):
        base = [rng.choice(vocabulary) for _ in range(size)]
        places = [rng.randrange(size) for _ in range(12)]
        for _ in range(90):
            edited = list(base)
            for _ in range(rng.randrange(size // 60, size // 15)):
                edited[rng.choice([rng.choice(places), rng.randrange(size)])] = rng.choice(vocabulary[:3] + vocabulary[-3:])
            texts.append(" ".join(edited))
    docs = list(enumerate(texts, 1))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width=3, percent=85).collect()}
    assert got == all_pairs(docs, 3, 85)
    assert len({c for _, c in got.values()}) > 10


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sample_documents(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, width=3, percent=85).collect()}
    assert got == all_pairs([tuple(r) for r in df.collect()], 3, 85)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(10, 90)]
    hub = [(500, i) for i in range(200, 400)] + [(7, 8), (8, 7), (9, 9)]
    random.Random(1).shuffle(chain)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 91)} | {i: 200 for i in [*range(201, 400), 500]} | {8: 7}
