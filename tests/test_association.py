"""Contingency tables, grouped values and the grouped text report."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tableprofile.operators import (
    crosstab,
    crosstab_long,
    group_report_lines,
    group_values,
    null_coverage,
    one_to_many,
    report_order,
    value_counts,
)


def test_crosstab_null_label_merges_with_text_null(spark):
    df = spark.createDataFrame([("x", "null"), ("x", None), (None, "q"), ("null", "q")], "a string, b string")
    wide = crosstab(df, "a", "b")
    assert wide.columns == ["a_b", "null", "q"]
    assert sorted(tuple(r) for r in wide.collect()) == [("null", 0, 2), ("x", 2, 0)]
    long = crosstab_long(df, "a", "b").collect()
    assert len(long) == 4 and all(r["count"] == 1 for r in long)


def test_crosstab_labels_differing_in_case(spark):
    df = spark.createDataFrame([("r", "ambulatory"), ("r", "AMBULATORY"), ("s", "ambulatory")], "a string, b string")
    wide = crosstab(df, "a", "b")
    assert wide.columns == ["a_b", "AMBULATORY", "ambulatory"]
    assert sorted(tuple(r) for r in wide.collect()) == [("r", 1, 1), ("s", 0, 1)]


def test_crosstab_refuses_too_many_columns(spark):
    df = spark.createDataFrame([("r", str(i)) for i in range(12)], "a string, b string")
    import pytest
    with pytest.raises(ValueError):
        crosstab(df, "a", "b", max_columns=10)


def test_crosstab_empty_input(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert crosstab(df, "a", "b").columns == ["a_b"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.sampled_from(["p", "q", "r", None])),
                min_size=1, max_size=40))
def test_crosstab_margins_equal_value_counts(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").repartition(2)
    wide = crosstab(df, "a", "b").collect()
    row_sums = {r[0]: sum(r[1:]) for r in wide}
    counts = Counter("null" if a is None else a for a, _ in pairs)
    assert row_sums == dict(counts)
    long = {(r.a, r.b): r["count"] for r in crosstab_long(df, "a", "b").collect()}
    assert long == dict(Counter(pairs))


GROUP_ROWS = [(None, "X"), (None, None), ("a", "B"), ("a", "b"), ("a", "b"), ("a", None)]


def test_group_values_pairs_and_arrays(spark):
    df = spark.createDataFrame(GROUP_ROWS, "g string, v string")
    pairs = sorted(group_values(df, "g", "v").collect(), key=repr)
    assert len(pairs) == 5
    arrays = {r.g: r.v for r in group_values(df, "g", "v", as_array=True).collect()}
    assert arrays == {None: [None, "X"], "a": [None, "B", "b"]}


def test_group_report_layout(spark):
    df = spark.createDataFrame(GROUP_ROWS, "g string, v string")
    lines = group_report_lines(group_values(df, "g", "v"), "g", "v")
    got = [r.line for r in lines.orderBy(*report_order()).collect()]
    assert got == ["GROUPED BY: g", "VALUES: v", "_" * 59, "", "NONE ",
                   "none", "x", "A", "none", "b", "b", ""]


def test_one_to_many_and_null_coverage(spark):
    df = spark.createDataFrame([("k", "u"), ("k", None), ("k", "u"), ("j", "u"), (None, None)], "a string, b string")
    got = {r.a: (r.n_values, r.is_many) for r in one_to_many(df, "a", "b").collect()}
    assert got == {"k": (2, True), "j": (1, False), None: (1, False)}
    cov = {r.a: (r.n_rows, r.n_null, r.all_null) for r in null_coverage(df, "a", "b").collect()}
    assert cov == {"k": (3, 1, False), "j": (1, 0, False), None: (1, 1, True)}
    assert sum(r["count"] for r in value_counts(df, "a").collect()) == 5


def test_write_group_report_file(spark, tmp_path):
    import glob

    from pyspark.sql import Observation

    from tableprofile.operators import write_group_report
    df = spark.createDataFrame(GROUP_ROWS, "g string, v string")
    obs = Observation("pairs")
    path = write_group_report(df, "g", "v", str(tmp_path / "report.txt"), observation=obs)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(path + "/part-*")))
    assert text == "\n".join(["GROUPED BY: g", "VALUES: v", "_" * 59, "", "NONE ",
                              "none", "x", "A", "none", "b", "b", ""]) + "\n"
    assert obs.get["n_rows"] == 5


def test_crosstab_long_flag(spark):
    df = spark.createDataFrame([("x", None), ("x", None)], "a string, b string")
    assert [tuple(r) for r in crosstab(df, "a", "b", long=True).collect()] == [("x", None, 2)]


def test_crosstab_with_dotted_names(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q"), ("y", "p")], "`a.b` string, `c d` string")
    wide = crosstab(df, "a.b", "c d")
    assert wide.columns == ["a.b_c d", "p", "q"]
    assert sorted(tuple(r) for r in wide.collect()) == [("x", 1, 1), ("y", 1, 0)]


def _report_by_hand(pairs, group, value):
    distinct = set(pairs)
    lines = [f"GROUPED BY: {group}", f"VALUES: {value}", "_" * 59, "", "NONE "]

    def ordered(values):
        return sorted(values, key=lambda v: (v is not None, v or ""))

    lines += [("None" if v is None else v).lower() for v in ordered({v for g, v in distinct if g is None})]
    for g in sorted({g for g, _ in distinct if g is not None}):
        lines.append(g.upper())
        lines += [("None" if v is None else v).lower() for v in ordered({v for gg, v in distinct if gg == g})]
        lines.append("")
    return lines


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "B", "b", "Straße", None]),
                          st.sampled_from(["x", "X", "y z", "", None])), max_size=30),
       st.integers(min_value=1, max_value=3))
def test_group_report_matches_hand_rendering(spark, pairs, parts):
    df = spark.createDataFrame(pairs, "g string, v string").repartition(parts)
    lines = group_report_lines(group_values(df, "g", "v"), "g", "v")
    assert [r.line for r in lines.orderBy(*report_order()).collect()] == _report_by_hand(pairs, "g", "v")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["v1", "v2", None]), st.sampled_from(["r", "", None])), max_size=40),
       st.integers(min_value=1, max_value=3))
def test_null_coverage_and_one_to_many_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "a string, b string").repartition(parts)
    cov = {r.a: (r.n_rows, r.n_null, r.all_null) for r in null_coverage(df, "a", "b").collect()}
    many = {r.a: (r.n_values, r.is_many) for r in one_to_many(df, "a", "b").collect()}
    for key in {k for k, _ in rows}:
        mine = [b for k, b in rows if k == key]
        n_null = sum(b is None for b in mine)
        assert cov[key] == (len(mine), n_null, n_null == len(mine))
        assert many[key] == (len(set(mine)), len(set(mine)) > 1)
    assert set(cov) == {k for k, _ in rows} == set(many)
