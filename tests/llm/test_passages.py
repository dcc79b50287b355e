"""Repeated passages planted in made-up documents, and windows against their definition."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa

from tableprofile.llm import passages as p
from tableprofile.llm.arrays import utf8
from tableprofile.llm.shingles import shingles, words
from tableprofile.session import checkpoint_root


def test_windows_are_the_widest_stretches_with_one_minimum():
    rng = np.random.default_rng(2)
    values, offsets, least = rng.integers(0, 1 << 62, 90).astype(np.uint64), np.array([0, 3, 3, 60, 90]), 7
    for n, found in enumerate(p.compact_windows(values, offsets, least)):
        hashes = p.mix(values + np.uint64((n + 1) * p.SALT % (1 << 64)))
        expected = []
        for text, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            for c in range(a, b):
                lo = hi = c
                while lo > a and hashes[lo - 1] > hashes[c]:
                    lo -= 1
                while hi < b - 1 and hashes[hi + 1] > hashes[c]:
                    hi += 1
                if hi - lo + 1 >= least:
                    expected.append((int(hashes[c]), text, lo - a, c - a, hi - a))
        assert sorted(zip(*(x.tolist() for x in found))) == sorted(expected)


def made_up_documents():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]

    def text(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    exact, near = text(60), text(120)
    rows, planted = [], {}
    for i in range(80):
        body = text(rng.randrange(20, 400))
        at = rng.randrange(len(body))
        if i % 4 == 1:
            body[at:at] = exact
            planted[i] = (at, at + 59, 1)
        elif i % 8 == 2:
            edited = list(near)
            edited[40 + i % 3] = "edit"
            body[at:at] = edited
            planted[i] = (at, at + 119, 2)
        elif i % 8 == 3:
            body[at:at] = exact[:45]                 # too short
        rows.append((i, " ".join(body)))
    return rows + [(900, None), (901, ""), (902, "a " * 30)], planted


def test_planted_passages(spark):
    rows, planted = made_up_documents()
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, similarity int")
    found = p.repeated_passages(df)
    got = {r.doc_id: (r.first_word, r.last_word, r.source_id) for r in found.collect()}
    assert got.keys() == planted.keys() - {1, 2}
    for i, (first, last, source) in got.items():
        assert source == planted[i][2] and abs(first - planted[i][0]) <= 2 and abs(last - planted[i][1]) <= 2
    left = {r.doc_id: r.text for r in p.without_passages(df, found).collect()}
    for i, text in rows:
        words = (text or "").split()
        if i in got:
            del words[got[i][0]:got[i][1] + 1]
            assert left[i].split() == words
        else:
            assert left[i] == text
    assert p.repeated_passages(p.without_passages(df, found)).count() == 0


def matches(mine, theirs):
    """Word ranges of ``mine``, a list of made-up words, that ``theirs`` has as well."""
    a, b = (shingles(*(words(*utf8(pa.array([" ".join(text)])))[i] for i in (0, 3)), 5)[0] for text in (mine, theirs))
    return sorted((first, last + 4) for first, last, _ in p.all_matches(a, b, 46, 0.8))


def run(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_one_edit_anywhere_keeps_a_short_passage():
    lost = {}
    for n in (55, 60, 65, 70, 75):
        for at in range(n):
            edited = run("p", n)
            edited[at] = "edit"
            found = matches(run("a", 30) + edited + run("b", 40), run("c", 80) + run("p", n) + run("d", 10))
            if len(found) != 1 or found[0][0] < 30 or found[0][1] > 29 + n:
                lost[n] = lost.get(n, 0) + 1
    assert lost == {}


def test_repeats_in_the_source_do_not_hide_a_passage():
    p60, q70 = run("p", 60), run("q", 70)
    twice = run("c", 5) + p60 + run("x", 30) + p60 + run("d", 5)
    assert matches(run("a", 20) + p60 + run("b", 20), twice) == [(20, 79)]
    phrase = run("c", 5) + p60 + run("x", 30) + p60[10:15] + run("y", 30) + q70
    assert matches(run("a", 20) + p60 + run("b", 20) + q70, phrase) == [(20, 79), (100, 169)]
    assert matches(run("a", 20) + p60 + q70, q70 + run("x", 300) + p60) == [(20, 79), (80, 149)]


def test_quotes_and_variants_before_the_copies(spark):
    rng, rows, copies = random.Random(7), [], []
    for n in range(40):
        passage = run(f"p{n}x", 80 if n % 2 else 100)
        if n % 2:
            before = [passage[:40], passage[40:]]                    # too short to count
        else:
            before = [[f"e{n}v{v}" if i in spots else w for i, w in enumerate(passage)]
                      for v, spots in enumerate(([15, 45, 75], [25, 50, 85], [10, 40, 70]))]
        for part in [*before, passage, passage]:
            at = len(rows)
            rows.append((at, " ".join(run(f"a{at}x", rng.randrange(20, 90)) + part + run(f"b{at}x", 60))))
        copies.append((len(rows) - 1, rows[-1][1].split().index(passage[0]), len(passage)))
    found = p.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lost = {}
    for copy, first, n in copies:
        covered = {w for r in found if r.doc_id == copy for w in range(r.first_word, r.last_word + 1)}
        if not covered.issuperset(range(first, first + n)):
            lost[copy] = len(set(range(first, first + n)) - covered)
    assert lost == {}


def test_copies_that_are_explained_are_not_looked_at_again(spark, monkeypatch):
    again, real = [], p._surrounded

    def counted(texts, windows, *sizes):
        again.append(windows.count())
        return real(texts, windows, *sizes)

    monkeypatch.setattr(p, "_surrounded", counted)
    rows = [(i, " ".join(run(f"t{i % 2}x", 400))) for i in range(8)]
    found = p.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.last_word, r.source_id) for r in found) == [(i, 0, 399, i % 2) for i in range(2, 8)]
    assert again == [0]


def test_no_rows(spark):
    assert p.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_the_result_stays_on_disk(spark):
    rows, planted = made_up_documents()
    work = Path(checkpoint_root(spark).removeprefix("file:"), "tableprofile")
    before = set(work.glob("*"))
    found = p.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    left = set(work.glob("*")) - before
    assert len(left) == 1 and spark.read.parquet(str(left.pop())).count() == found.count() >= len(planted) - 2
