"""Frequency tables, top and bottom values, repeated keys and heavy hitters."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableprofile.operators import (
    frequent_values,
    least_frequent,
    most_frequent,
    repeated_keys,
    value_counts,
    with_position,
)

ROWS = [("b", None), ("a", "x"), ("a", None), (None, None), ("A", "y"), ("a ", None), ("b", "z")]


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, "v string, stop string")


def test_value_counts_keep_null_and_order(df):
    got = [tuple(r) for r in value_counts(df, "v").collect()]
    assert got == [("a", 2), ("b", 2), (None, 1), ("A", 1), ("a ", 1)]


def test_value_counts_where_null(df):
    got = [tuple(r) for r in value_counts(df, "v", where_null="stop").collect()]
    assert got == [(None, 1), ("a", 1), ("a ", 1), ("b", 1)]


def test_count_column_clash(spark):
    df = spark.createDataFrame([("x",)], "count string")
    with pytest.raises(ValueError):
        value_counts(df, "count")
    assert value_counts(df, "count", count_col="n").collect()[0].n == 1


def test_odd_column_names(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,)], "`a.b c``d` string")
    got = value_counts(df, "a.b c`d").collect()
    assert [tuple(r) for r in got] == [("x", 2), (None, 1)]


def test_top_and_bottom(df):
    assert [tuple(r) for r in most_frequent(df, "v", k=2).collect()] == [("a", 2), ("b", 2)]
    assert [tuple(r) for r in least_frequent(df, "v", k=2).collect()] == [(None, 1), ("A", 1)]


def test_repeated_keys(spark):
    df = spark.createDataFrame([("p1", None), ("p1", None), ("p2", None), ("p2", "d"), ("p3", None)] * 1,
                               "PATIENT string, STOP string")
    got = repeated_keys(df, "PATIENT", where_null="STOP").collect()
    assert [tuple(r) for r in got] == [("p1", 2)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    assert value_counts(df, "v").collect() == []


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", "d", None]), min_size=1, max_size=60))
def test_counts_sum_to_rows_and_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    got = {r.v: r["count"] for r in value_counts(df, "v").collect()}
    assert got == dict(Counter(values))
    assert sum(got.values()) == len(values)


def test_frequent_values_against_brute_force(spark):
    # One hot key with a third of the rows, a few warm keys near the support
    # and a long tail of rare ones.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(120)]
    rows += [(f"rare{i}",) for i in range(5400)] + [(None,)] * 200
    df = spark.createDataFrame(rows, "k string").repartition(7)
    total = len(rows)
    exact = Counter(r[0] for r in rows)
    got = {r.k: r.count_approx for r in frequent_values(df, "k", support=0.01).collect()}
    must = {k for k, n in exact.items() if n >= 0.01 * total}
    assert must <= set(got)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got)


def test_with_position_numbers_across_partitions(spark):
    from tableprofile.operators import with_position
    from tableprofile.operators.frequency import count_order
    rows = [(f"k{i:05d}", (i * 7919) % 1000) for i in range(5000)] + [(None, 3)]
    df = spark.createDataFrame(rows, "k string, count bigint").repartition(9)
    got = with_position(df, count_order("k")).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
    assert [(r.k, r["count"]) for r in got] == expected
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    plan = with_position(df, count_order("k"))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_with_position_without_exchange_reuse(spark):
    from tableprofile.operators import with_position
    from tableprofile.operators.frequency import count_order
    rows = [(f"k{i:04d}", i % 37) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, count bigint").repartition(5)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_position(df, count_order("k")).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert [r.pos for r in got] == list(range(1, 3001))
    assert [r.k for r in got] == [k for k, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]


def test_frequent_values_with_dotted_name(spark):
    from tableprofile.operators import frequent_values
    df = spark.createDataFrame([("hot",)] * 50 + [(f"r{i}",) for i in range(50)], "`p.id` string")
    got = {r["p.id"]: r.count_approx for r in frequent_values(df, "p.id", support=0.1).collect()}
    assert got == {"hot": 50.0}


def test_positions_of_a_table_with_further_columns(spark):
    df = spark.range(300_000).withColumn("other", F.sha2(F.col("id").cast("string"), 256))
    out = with_position(df, [F.desc("id")])
    assert out.count() == 300_000
    assert out.where("pos <> 300000 - id").count() == 0


def test_support_below_the_sketch_is_refused(spark):
    with pytest.raises(ValueError):
        frequent_values(spark.range(10), "id", support=2e-5)
