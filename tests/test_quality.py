"""Profiles of unwanted values, distinct counts, findings and value kinds."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableprofile.operators import (
    approx_profile_distinct,
    count_where,
    profile_distinct,
    profile_unwanted,
    quality_findings,
    value_kinds,
)
from pyspark.sql import functions as F

# Rows made up for the test: dates, placeholders and zero-like amounts.
ROWS = [
    ("2020-01-01", None, "NaN", "0.00"),
    ("2020-01-02", "?", "x", " 0 "),
    ("2020-01-02", "?", None, "0.4"),
    ("2020-01-02", "?", None, "0.4"),
    (None, "NaN", "0", "12"),
]
SCHEMA = "START string, STOP string, VALUE string, COST string"


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_profile_counts_in_schema_order(df):
    got = [tuple(r) for r in profile_unwanted(df).collect()]
    assert got == [
        ("START", 1, 0, 0, 0),
        ("STOP", 1, 1, 3, 0),
        ("VALUE", 2, 1, 0, 1),
        ("COST", 0, 0, 0, 2),
    ]


def test_profile_as_coded(df):
    prof = profile_unwanted(df, compat=True)
    assert prof.columns == ["column_name", "nan_count", "null_count", "q_count", "zero_count"]
    cost = [tuple(r) for r in prof.collect() if r.column_name == "COST"][0]
    assert cost == ("COST", 0, 0, 0, 4)


def test_profile_empty_and_typed(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [tuple(r) for r in profile_unwanted(empty).collect()] == [
        (c, 0, 0, 0, 0) for c in ["START", "STOP", "VALUE", "COST"]]
    typed = spark.createDataFrame([(0, 1.5), (3, 0.0), (None, None)], "a int, b double")
    assert [tuple(r) for r in profile_unwanted(typed).collect()] == [("a", 1, 0, 0, 1), ("b", 1, 0, 0, 1)]


def test_profile_odd_names(spark):
    df = spark.createDataFrame([("?", None)], "`a.b` string, `c d` string")
    assert [tuple(r) for r in profile_unwanted(df).collect()] == [("a.b", 0, 0, 1, 0), ("c d", 1, 0, 0, 0)]


def test_count_where(df):
    assert count_where(df, F.col("STOP") == "?").first()[0] == 3


def test_profile_distinct_counts_null_once(spark, df):
    got = {r.column_name: r.n_distinct for r in profile_distinct(df).collect()}
    assert got == {"START": 3, "STOP": 3, "VALUE": 4, "COST": 4}
    all_null = spark.createDataFrame([(None,), (None,)], "v string")
    assert profile_distinct(all_null).first().n_distinct == 1


def test_approx_distinct_within_five_percent(spark):
    rows = [(f"id{i}", f"g{i % 7}", None) for i in range(20000)]
    df = spark.createDataFrame(rows, "id string, g string, nothing string").repartition(5)
    got = {r.column_name: r.n_distinct_approx for r in approx_profile_distinct(df).collect()}
    assert abs(got["id"] - 20000) <= 0.05 * 20000
    assert got["g"] == 7
    assert got["nothing"] == 0


def test_findings_mark_expected(df):
    got = {(r.column_name, r.kind): (r.n, r.expected)
           for r in quality_findings(df, [("STOP", "n_null"), ("COST", "n_zero")]).collect()}
    assert got == {
        ("START", "n_null"): (1, False),
        ("STOP", "n_null"): (1, True),
        ("STOP", "n_nan"): (1, False),
        ("STOP", "n_question"): (3, False),
        ("VALUE", "n_null"): (2, False),
        ("VALUE", "n_nan"): (1, False),
        ("VALUE", "n_zero"): (1, False),
        ("COST", "n_zero"): (2, True),
    }


def test_value_kinds_partition_rows(spark):
    df = spark.createDataFrame(
        [("m", None), ("m", "NaN"), ("m", "?"), ("m", "0.0"), ("m", "7.5"), ("m", "high"), ("m", ""), (None, "1")],
        "DESCRIPTION string, VALUE string")
    got = {r.DESCRIPTION: tuple(r)[1:] for r in value_kinds(df, "DESCRIPTION", "VALUE").collect()}
    assert got == {"m": (7, 1, 1, 1, 1, 1, 2), None: (1, 0, 0, 0, 0, 1, 0)}


_CELLS = ["0", "0.0", " 0 ", "\t-0\n", "0.4", ".", ".0", "NaN", "nan", "?", "", "x", "12", None]
_ZERO = r"^[ \t\n\x0b\f\r]*[+-]?(0+[.]?0*|[.]0+)[ \t\n\x0b\f\r]*$"


def _brute_profile(rows, names):
    import re
    out = []
    for i, n in enumerate(names):
        cells = [r[i] for r in rows]
        out.append((n, sum(c is None for c in cells), sum(c == "NaN" for c in cells),
                    sum(c == "?" for c in cells), sum(c is not None and re.match(_ZERO, c) is not None for c in cells)))
    return out



@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(_CELLS), st.sampled_from(_CELLS)), max_size=40),
       st.integers(min_value=1, max_value=4))
def test_profile_matches_brute_force_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a string, b string").repartition(parts)
    assert [tuple(r) for r in profile_unwanted(df).collect()] == _brute_profile(rows, ["a", "b"])


def test_wide_table_profiled_in_slices(spark):
    names = [f"c{i}" for i in range(300)]
    rows = [tuple("0" if (r + i) % 7 == 0 else ("?" if (r + i) % 11 == 0 else None if (r + i) % 5 == 0 else "v")
                  for i in range(300)) for r in range(20)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = [tuple(r) for r in profile_unwanted(df, columns_per_aggregate=128).collect()]
    assert got == _brute_profile(rows, names)
    plan = profile_unwanted(df, columns_per_aggregate=128)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") + plan.count("Scan ExistingRDD") == 3


_NUMBER = r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[ \t\n\x0b\f\r]*$"


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["m1", "m2", None]), st.sampled_from(_CELLS + ["7.5", "-3", "high"])),
                max_size=40),
       st.integers(min_value=1, max_value=3))
def test_value_kinds_match_brute_force(spark, rows, parts):
    import re
    df = spark.createDataFrame(rows, "DESCRIPTION string, VALUE string").repartition(parts)
    got = {r.DESCRIPTION: tuple(r)[1:] for r in value_kinds(df, "DESCRIPTION", "VALUE").collect()}

    def kind(v):
        if v is None:
            return 0
        if v == "NaN":
            return 1
        if v == "?":
            return 2
        if re.match(_ZERO, v):
            return 3
        return 4 if re.match(_NUMBER, v) else 5

    expected = {}
    for key in {k for k, _ in rows}:
        kinds = [kind(v) for k, v in rows if k == key]
        expected[key] = (len(kinds), *[kinds.count(i) for i in range(6)])
    assert got == expected
