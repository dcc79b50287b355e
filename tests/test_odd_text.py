"""Empty text, NULL, quotes and line breaks come back unchanged from every kind of written result."""

import pytest

from tableprofile.plans import health_records as hr
from tableprofile.sources.files import read_list, read_result, write_list, write_table

ODD = ["", None, "a\nb", "a\r\nb", 'say "x"', '"', " , ", "\n", "plain", "NULL"]


@pytest.fixture
def tables(spark, tmp_path):
    rows = [(text, text, None if i % 3 else "2020-01-01") for i, text in enumerate(ODD) for _ in range(i + 1)]
    for table in ("conditions", "careplans", "encounters"):
        spark.createDataFrame(rows, "DESCRIPTION string, REASONDESCRIPTION string, STOP string").write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_frequency_table(spark, tables):
    got = [tuple(r) for r in hr.condition_description_counts(spark, tables).collect()]
    assert got == [(text, i + 1) for i, text in reversed(list(enumerate(ODD)))]
    assert sorted(map(tuple, hr.reread_ongoing_condition_counts(spark, tables).collect()), key=repr) == sorted(
        ((text, i + 1) for i, text in enumerate(ODD) if i % 3), key=repr)


def test_crosstab(spark, tables):
    got = {r[0]: r.asDict() for r in hr.encounter_type_by_reason(spark, tables).collect()}
    assert set(got) == {"null" if t is None else t for t in ODD}
    assert got["a\nb"]["a\nb"] == 3 and got[""][""] == 1 and got["plain"]["a\nb"] == 0


def test_chronic_list_and_pairs(spark, tables):
    assert {r[0] for r in hr.chronic_conditions(spark, tables).collect()} == {t for i, t in enumerate(ODD) if i % 3}
    assert {r[0] for r in hr.written_assumed_chronic_list(spark, tables).collect()} == {t for i, t in enumerate(ODD) if i % 3}
    assert sorted(map(tuple, hr.careplan_reasons_by_description(spark, tables).collect()), key=repr) == sorted(((t, t) for t in ODD), key=repr)


def test_files_read_back(spark, tmp_path):
    df = spark.createDataFrame([(t, i) for i, t in enumerate(ODD)], "v string, n long")
    write_table(df, f"{tmp_path}/t.csv")
    assert {r.n: r.v for r in read_result(spark, f"{tmp_path}/t.csv", df.schema).collect()} == dict(enumerate(ODD))
    write_list(df, f"{tmp_path}/l.csv", "v")
    assert sorted((r.value for r in read_list(spark, f"{tmp_path}/l.csv").collect()), key=repr) == sorted(ODD, key=repr)
