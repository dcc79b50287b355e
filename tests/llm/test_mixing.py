"""Raked weights must meet their targets; the draw must keep the wanted share. All rows are made up."""

from pyspark.sql import functions as F

from tableprofile.llm.mixing import mix_documents, rake, token_count


def test_margins_meet_targets(spark):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20), ("b", "z", 0)],
                                  "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "value string, share double"),
               "lang": spark.createDataFrame([("x", 0.7), ("y", 0.3)], "value string, share double")}
    fitted = rake(cells, targets, tolerance=1e-6)
    for column, shares in (("source", {"a": 0.5, "b": 0.5}), ("lang", {"x": 0.7, "y": 0.3, "z": 0.0})):
        got = {r[0]: r[1] for r in fitted.groupBy(column).agg(F.sum("weight")).collect()}
        assert got.keys() == shares.keys()
        assert all(abs(got[k] - shares[k]) < 1e-4 for k in shares)


def test_draw(spark):
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 else "small", None if i % 3 else "en", 1) for i in range(6000)]
    df = spark.createDataFrame([*rows, (9001, None, "big", "en", 1), (9002, " ", None, None, 1)],
                               "doc_id long, text string, source string, lang string, tokens int")
    out = mix_documents(df.drop("tokens"), {"source": F.col("source"), "lang": F.col("lang")}, keep=0.5)
    got = out.groupBy("source").agg(F.sum("tokens").alias("had"), F.sum(F.col("tokens") * F.col("chosen").cast("int")).alias("kept"))
    got = {r.source: r for r in got.collect()}
    kept, had = (sum(r[k] for r in got.values()) for k in ("kept", "had"))
    assert abs(kept / had - 0.5) < 0.03
    assert got["small"].kept / got["small"].had > got["big"].kept / got["big"].had
    assert out.where("doc_id > 9000 and chosen").count() == 0
    assert out.count() == 6002


def test_drawn_shares_meet_reachable_targets(spark):
    rows = [(i, "w " * 10, "rare" if i % 50 == 0 else "some" if i % 10 == 1 else "big", "x" if i % 7 < 2 else "y") for i in range(20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    wanted = spark.createDataFrame([("rare", 0.05), ("some", 0.11), ("big", 0.84)], "value string, share double")
    out = mix_documents(df, {"source": F.col("source"), "lang": F.col("lang")}, {"source": wanted}, keep=0.8)
    drawn = {r[0]: r[1] / 160000 for r in out.groupBy("source").agg(F.sum(F.col("probability") * F.col("tokens"))).collect()}
    # All of the rare ones make 0.02 / 0.8; the others share the rest as 11 to 84.
    expected = {"rare": 0.025, "some": 0.975 * 11 / 95, "big": 0.975 * 84 / 95}
    assert all(abs(drawn[k] - expected[k]) < 2e-3 * expected[k] for k in expected)
    chosen = {r[0]: r[1] / 160000 for r in out.where("chosen").groupBy("source").agg(F.sum("tokens")).collect()}
    assert all(abs(chosen[k] - expected[k]) < 0.01 for k in expected)


def test_words_and_no_rows(spark):
    df = spark.createDataFrame([(None,), ("",), (" \n",), ("a",), (" a\tb \n c",)], "text string")
    assert [r[0] for r in df.select(token_count(F.col("text"))).collect()] == [0, 0, 0, 1, 3]
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_documents(empty, {"source": F.col("source")}).collect() == []
