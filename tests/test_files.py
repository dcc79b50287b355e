"""CSV and text output, and reading it back."""

import glob
import os

from pyspark.sql import functions as F

from tableprofile.operators import profile_unwanted
from tableprofile.sources import read_lines, read_list, read_result, read_table, write_lines, write_list, write_table


def _text(path, pattern="part-*"):
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(path, pattern))))


def test_csv_reader_keeps_text(spark, out_dir):
    path = os.path.join(out_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        # A CSV export made up for the test, with quoting and padding cases.
        f.write('A,B\n1,\n2,""\n3,NaN\n4,?\n5,"x, y"\n6,"say ""hi"", ok"\n7, pad \n8\n9,a,extra\n10,null\n')
    got = {r.A: r.B for r in read_table(spark, path).collect()}
    assert read_table(spark, path).dtypes == [("A", "string"), ("B", "string")]
    assert got["1"] is None and got["8"] is None
    assert got["2"] is None
    assert got["3"] == "NaN" and got["4"] == "?" and got["10"] == "null"
    assert got["5"] == "x, y"
    assert got["6"] == 'say "hi", ok'
    assert got["7"] == " pad "
    assert got["9"] == "a"


def test_table_round_trip_with_order(spark, out_dir):
    df = spark.createDataFrame([("b", 2), ('say "hi", ok', 3), (None, 1), (" pad ", 4)], "v string, n bigint")
    path = write_table(df, os.path.join(out_dir, "t.csv"), order=[F.col("n")])
    assert _text(path).splitlines() == ["v,n", ",1", "b,2", '"say ""hi"", ok",3', " pad ,4"]
    back = read_result(spark, path, "v string, n bigint").orderBy("n").collect()
    assert [tuple(r) for r in back] == [(None, 1), ("b", 2), ('say "hi", ok', 3), (" pad ", 4)]


def test_labelled_profile_has_empty_first_header(spark, out_dir):
    df = spark.createDataFrame([(None, "?")], "a string, b string")
    path = write_table(profile_unwanted(df), os.path.join(out_dir, "p.csv"), label_col="column_name",
                       single_file=True)
    assert _text(path).splitlines() == [",n_null,n_nan,n_question,n_zero", "a,1,0,0,0", "b,0,0,1,0"]


def test_list_writes_null_as_empty_line(spark, out_dir):
    df = spark.createDataFrame([("a",), (None,), ("x, y",)], "v string")
    path = write_list(df, os.path.join(out_dir, "l.csv"), order=[F.asc_nulls_first("v")])
    assert _text(path).splitlines() == ["", "a", '"x, y"']
    assert sorted(read_list(spark, path).collect(), key=repr) == sorted([(None,), ("a",), ("x, y",)], key=repr)


def test_lines_keep_order_across_parts(spark, out_dir):
    lines = spark.range(0, 5000).select("id", F.format_string("line %d", "id").alias("line")).repartition(6)
    path = write_lines(lines, os.path.join(out_dir, "r.txt"), [F.col("id")])
    text = _text(path, "part-*.txt").splitlines()
    assert text == [f"line {i}" for i in range(5000)]
    back = read_lines(spark, path).orderBy("line_no").collect()
    assert [r.line for r in back] == text and back[-1].line_no == 5000


def test_rerun_replaces_output(spark, out_dir):
    path = os.path.join(out_dir, "t.csv")
    write_table(spark.createDataFrame([("a", 1)] * 3, "v string, n int"), path)
    write_table(spark.createDataFrame([("b", 2)], "v string, n int"), path)
    assert [tuple(r) for r in read_result(spark, path, "v string, n int").collect()] == [("b", 2)]


def test_multiline_fields(spark, out_dir):
    path = os.path.join(out_dir, "notes.csv")
    with open(path, "w", encoding="utf-8") as f:
        # A made-up export with a free-text note that spans two lines.
        f.write('ID,NOTE\n1,"first line\nsecond line"\n2,short\n')
    got = {r.ID: r.NOTE for r in read_table(spark, path, multiline=True).collect()}
    assert got == {"1": "first line\nsecond line", "2": "short"}


def test_list_keeps_empty_text_apart_from_null(spark, out_dir):
    df = spark.createDataFrame([("",), (None,), ("a",)], "v string")
    back = read_list(spark, write_list(df, out_dir + "/list"), "v").collect()
    assert sorted((r.v for r in back), key=repr) == ["", "a", None]
