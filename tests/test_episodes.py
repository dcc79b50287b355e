"""Ongoing versus ended rows, and the chronic lists."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableprofile.operators import (
    assumed_chronic,
    chronic,
    except_values,
    open_counts_by_key,
    open_status,
    pseudo_chronic,
    where_in_table,
    where_not_null,
    where_null,
)

# Condition rows made up for the test; D stands for any stop date.
D = "2020-01-01"
ROWS = [("a", None), ("a", None), ("b", None), ("b", D), ("b", D), ("c", D), (None, None), (None, D), ("e", " ")]


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, "DESCRIPTION string, STOP string")


def test_open_status(df):
    got = {r.DESCRIPTION: (r.n_open, r.n_closed, r.status) for r in open_status(df, "DESCRIPTION").collect()}
    assert got == {
        "a": (2, 0, "always_open"),
        "b": (1, 2, "mixed"),
        "c": (0, 1, "never_open"),
        None: (1, 1, "always_open"),
        "e": (0, 1, "never_open"),
    }


def test_chronic_lists(df):
    assert sorted(assumed_chronic(df, "DESCRIPTION").collect(), key=repr) == sorted(
        [(v,) for v in ["a", "b", None]], key=repr)
    assert [tuple(r) for r in pseudo_chronic(df, "DESCRIPTION").collect()] == [("b", 2)]
    assert {r[0] for r in chronic(df, "DESCRIPTION").collect()} == {"a", None}


def test_chronic_equals_assumed_minus_pseudo(df):
    pseudo = pseudo_chronic(df, "DESCRIPTION")
    by_difference = except_values(assumed_chronic(df, "DESCRIPTION"), pseudo, "DESCRIPTION")
    assert {r[0] for r in by_difference.collect()} == {r[0] for r in chronic(df, "DESCRIPTION").collect()}


def test_semi_join_never_matches_null(df):
    got = where_in_table(df, where_null(df, "STOP"), "DESCRIPTION").collect()
    assert sorted(r.DESCRIPTION for r in got) == ["a", "a", "b", "b", "b"]
    assert where_not_null(df, "STOP").count() == 5


def test_open_counts_by_key(spark):
    allergies = spark.createDataFrame([("p1", None), ("p1", None), ("p2", D)], "PATIENT string, STOP string")
    plans = spark.createDataFrame([("p2", None), ("p3", None), (None, None)], "PATIENT string, STOP string")
    got = {r.PATIENT: tuple(r)[1:] for r in
           open_counts_by_key({"allergies": allergies, "careplans": plans}, "PATIENT").collect()}
    assert got == {"p1": (2, 0), "p2": (0, 1), "p3": (0, 1), None: (0, 1)}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from([None, "2020-01-01", " "])),
                max_size=40),
       st.integers(min_value=1, max_value=4))
def test_open_status_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "DESCRIPTION string, STOP string").repartition(parts)
    got = {r.DESCRIPTION: (r.n_open, r.n_closed, r.status) for r in open_status(df, "DESCRIPTION").collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        n_open = sum(1 for k, s in rows if k == key and s is None)
        n_closed = sum(1 for k, s in rows if k == key and s is not None)
        status = ("never_open" if n_open == 0 else "always_open" if n_closed == 0 or key is None else "mixed")
        expected[key] = (n_open, n_closed, status)
    assert got == expected
    chronic_keys = {r[0] for r in chronic(df, "DESCRIPTION").collect()}
    pseudo_keys = {r[0] for r in pseudo_chronic(df, "DESCRIPTION").collect()}
    assumed = {r[0] for r in assumed_chronic(df, "DESCRIPTION").collect()}
    assert chronic_keys | pseudo_keys == assumed and not chronic_keys & pseudo_keys
