"""Phrase counts against a plain parse, and accuracy on documents that were held out."""

import os

import numpy as np
from pyspark.sql import functions as F

from tableprofile.llm import language


def test_phrases_match_a_plain_parse():
    sample, text = b"the cat and the hat that sat", b"that cat sat and ate zebra hats the the"
    tables = language.parse_tables({"en": sample, "xx": b"zebra"})
    got = language.count_phrases(tables, np.frombuffer(text, np.uint8), np.array([0, 10, 10, len(text)]))
    for column, source in enumerate((sample, b"zebra")):
        for row, part in enumerate((text[:10], b"", text[10:])):
            known, phrase, phrases = set(sample + b"zebra"), b"", int(bool(part))
            for byte in part:
                if phrase + bytes([byte]) in source:
                    phrase += bytes([byte])
                else:
                    phrases += 1
                    phrase = bytes([byte]) if byte in source and byte in known else b""
            assert got[row, column] == phrases


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    name = language.learn(docs.where(~held_out))
    rows = docs.where(held_out & (F.length("text") > 50)).select("lang", language.identify("text", name).alias("p")).collect()
    right = sum(r.lang == r.p.lang_pred for r in rows)
    print(right, len(rows), min(r.p.score for r in rows))
    assert right >= 0.98 * len(rows)
    assert all(0.5 <= r.p.score <= 1 for r in rows)


def test_common_opening_teaches_little(spark):
    # Made-up texts: the German ones all begin with the same long English banner.
    banner = "please read this notice about cookies before you go on to the page " * 10
    german = "die katze schläft heute lange unter dem alten tisch in der küche "
    english = "the dog runs over the green field and looks for its old ball "
    rows = [(i, banner + german * 200, "de") if i % 2 else (i, english * 200, "en") for i in range(60)]
    name = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, german), (2, english)], "doc_id long, text string")
    got = {r.doc_id: r.p.lang_pred for r in asked.select("doc_id", language.identify("text", name).alias("p")).collect()}
    assert got == {1: "de", 2: "en"}
    assert asked.where("false").select(language.identify("text", name)).collect() == []


def test_odd_texts(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "die katze sass auf der matte", "de"), (3, None, "de"), (4, "", None),
            (5, "123 !?", "en"), (6, "猫", None), (7, "the cat " * 50000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.p for r in df.select("doc_id", language.identify("text", language.learn(df)).alias("p")).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert got[6].lang_pred in ("en", "de")
    assert got[3].score == 0
    unlearned = language.learn(df.where("false"))
    assert {r.p.lang_pred for r in df.select(language.identify("text", unlearned).alias("p")).collect()} == {"und"}
