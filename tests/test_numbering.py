"""Numbers within a key must have no gap, however the rows are spread over tasks."""

from pyspark.sql import functions as F

from tableprofile.operators.numbering import number_within


def test_a_common_key_over_many_ranges(spark):
    rows = spark.range(20_000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 != 1, F.concat(F.lit("k"), F.col("id") % 40)).alias("a key"),
        F.pmod(F.hash("id"), F.lit(5000)).alias("at"), "id")
    got = {}
    for r in number_within(rows, "a key", [F.asc("at"), F.asc("id")]).collect():
        got.setdefault(r["a key"], []).append((r.seq, r.at, r.id))
    assert None in got and len(got["hot"]) == 6667
    for found in got.values():
        found.sort()
        assert [s for s, _, _ in found] == list(range(1, len(found) + 1))
        assert [f[1:] for f in found] == sorted(f[1:] for f in found)


def test_ties_and_no_rows(spark):
    rows = spark.createDataFrame([("a", 1)] * 5 + [(None, 1)] * 2, "k string, v int")
    got = number_within(rows, "k", [F.asc("v")], "n")
    assert sorted((r.k or "", r.n) for r in got.collect()) == [("", 1), ("", 2)] + [("a", i) for i in range(1, 6)]
    assert number_within(rows.limit(0), "k", [F.asc("v")]).collect() == []
