"""Filter interactions against applying every order to plain Python lists. All texts are made up."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tableprofile.llm.filter_audit import filter_orders, running_failures
from tableprofile.llm.queries import document_filter_orders

DOCS = "doc_id long, text string, lang string, part string"


def made_up_documents(n):
    pick = random.Random(3)
    words = ["a", "B", "cc", "dé", "#", "E*", "\x0b", " x"] + [f"w{i}" for i in range(300)]
    texts = [None, "", " \t"] + [" ".join(pick.choices(words[:pick.choice([4, 8, 308])], k=pick.choice([1, 199, 200, 320]))) for _ in range(25)]
    ids = pick.sample(range(10 * n), n)
    return [(i, pick.choice(texts), pick.choice(["en", "fr", None, ""]), "x") for i in ids]


def by_hand(docs, labels):
    least, rows = {}, []
    for doc_id, text, *_ in docs:
        least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    for doc_id, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id > least[text]}
        rows.append((lang or "", {k for k, v in tests.items() if v}, labels.get(doc_id, (0, 0))))
    out, removed_by = {}, Counter()
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_by[part, f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in r[1] for r in mine) - len(gone), sum(r[1] == {f} for r in mine),
                                                   sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def as_dict(df):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in df.collect()}


def test_query_matches_every_order_by_hand(spark, tmp_path):
    docs = made_up_documents(400)
    labels = {d[0]: (i % 2, i % 3 % 2) for i, d in enumerate(docs[:200])}
    for i in range(5):                      # smaller ids arrive late, in later files
        spark.createDataFrame(sorted(docs, reverse=True)[i::5] if i else sorted(docs, reverse=True)[::5], DOCS).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = as_dict(document_filter_orders(spark, str(tmp_path)))
    assert got == by_hand(docs, labels)
    assert len(got) == 3 * 600


def test_smaller_ids_arrive_later(spark, tmp_path):
    docs = made_up_documents(90)
    docs.sort(reverse=True)
    none = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    source, work = f"{tmp_path}/documents", f"{tmp_path}/work"
    for end in (30, 60, 90):
        spark.createDataFrame(docs[end - 30:end], DOCS).repartition(3).write.mode("append").parquet(source)
        got = as_dict(filter_orders(running_failures(spark, source, none, work, buckets=2, files_per_batch=1)))
        assert got == by_hand(docs[:end], {})


def test_no_documents_and_repeated_ids(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/none")
    assert filter_orders(running_failures(spark, f"{tmp_path}/none", none, f"{tmp_path}/a", 1)).collect() == []
    rows = [(1, "x", "en", ""), (1, "x", "en", ""), (2, "x", "en", ""), (None, "x", "en", ""), (None, "y", "en", "")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/some")
    got = running_failures(spark, f"{tmp_path}/some", none, f"{tmp_path}/b", 3)
    assert sorted((r.mask & 16, r.n) for r in got.collect()) == [(0, 3), (16, 2)]
