"""Held-out accuracy on the sample documents, and odd rows. Texts built here are made up."""

import os

from pyspark.sql import functions as F

from tableprofile.llm.quality import judge_documents, site_posteriors


def levels():
    return {"host": F.col("source"), "path": F.col("lang")}


def test_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    labels = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    judged = judge_documents(docs, labels.where("doc_id % 4 <> 0"), levels())
    rows = judged.join(labels.where("doc_id % 4 = 0"), "doc_id").select("good", "kept").collect()
    for good in (0, 1):
        right = [r.kept == bool(good) for r in rows if r.good == good]
        assert sum(right) > 0.97 * len(right)


def test_small_sites_are_shrunk_more(spark):
    rows = [("a", 0.8), ("a", 1.0), ("b", 0.0), ("b", 0.2)] * 25 + [("c", 0.0), ("c", 0.2), (None, 0.8), (None, 1.0)]
    sites, base = site_posteriors(spark.createDataFrame(rows, "site string, evidence double"), ["site"])
    got = {r.site: r.posterior for r in sites.collect()}
    assert got["b"] < got["c"] < base < got[None] < got["a"]


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, evidence int"
    docs = spark.createDataFrame([(1, None, None, None, 1), (2, "", "s", "en", 1), (3, "a b", "s", None, 1)], schema)
    none = spark.createDataFrame([], "doc_id long, good int")
    assert {r.doc_id: r.kept for r in judge_documents(docs, none, levels()).collect()} == {1: True, 2: True, 3: True}
    assert judge_documents(docs.where("false"), none, levels()).collect() == []
