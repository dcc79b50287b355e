"""Cell tests: zero, number and placeholder texts, and report labels."""

import pytest
from pyspark.sql import functions as F

from tableprofile.functions import group_label, is_number, is_text, is_zero, value_label

ZERO = ["0", "00", "0.00", "-0.0", " 0 ", "0.", ".0", "+0", "\t0\t"]
ZERO_ONLY_WHEN_TRUNCATED = ["0.4", "-0.9", ".5", "."]
NEVER_ZERO = ["1.0", "0e0", "0d", "0f", "abc", "NaN", "?", "", "10", "0x0", "0.0.0", "--0"]


def _zero_flags(spark, values, compat):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    rows = df.select("v", is_zero(df, "v", compat).alias("z")).collect()
    return {r.v: r.z for r in rows}


@pytest.mark.parametrize("compat", [False, True])
def test_zero_text(spark, compat):
    flags = _zero_flags(spark, ZERO + ZERO_ONLY_WHEN_TRUNCATED + NEVER_ZERO, compat)
    assert all(flags[v] for v in ZERO)
    assert all(flags[v] is compat for v in ZERO_ONLY_WHEN_TRUNCATED)
    assert not any(flags[v] for v in NEVER_ZERO)
    assert flags[None] is False


def test_zero_on_numbers(spark):
    df = spark.createDataFrame([(0.0,), (0.4,), (-0.9,), (2.0,), (None,)], "v double")
    got = [r[0] for r in df.select(is_zero(df, "v")).collect()]
    compat = [r[0] for r in df.select(is_zero(df, "v", compat=True)).collect()]
    assert got == [True, False, False, False, False]
    assert compat == [True, True, True, False, False]


def test_number_and_placeholders(spark):
    df = spark.createDataFrame([("12.5",), (" -3 ",), (".5",), ("1e3",), ("NaN",), ("nan",), ("?",), (None,)], "v string")
    rows = df.select(is_number(df, "v"), is_text(df, "v", "NaN"), is_text(df, "v", "?")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False]
    assert [r[1] for r in rows] == [False, False, False, False, True, False, False, False]
    assert [r[2] for r in rows] == [False, False, False, False, False, False, True, False]


def test_report_labels(spark):
    df = spark.createDataFrame([("Chest",), (None,)], "v string")
    rows = df.select(group_label(F.col("v")), value_label(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [("CHEST", "chest"), ("NONE", "none")]
