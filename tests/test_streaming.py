"""Streaming analyses: files arrive in several steps, a run stops and resumes."""

import os

import pytest
from pyspark.sql import types as T

from tableprofile.operators import open_status, profile_unwanted, value_counts
from tableprofile.streaming.incremental import (
    UpsertLog,
    running_daily_counts,
    running_open_status,
    running_profile,
    running_value_counts,
    text_schema,
)

# Made-up encounter rows for the test; the third file holds a late row of 2012.
FILES = [
    [("2012-01-03T10:00:00Z", "ambulatory", None), ("2012-01-03T11:00:00Z", "wellness", "2012-01-04")],
    [("2012-01-05T09:00:00Z", "ambulatory", None), ("2012-01-05T09:00:00Z", "ambulatory", None),
     ("2012-01-06T09:00:00Z", None, "2012-02-01")],
    [("2012-01-01T08:00:00Z", "AMBULATORY", "2012-01-02"), ("2012-01-06T10:00:00Z", "wellness", None)],
]
SCHEMA = "START string, ENCOUNTERCLASS string, STOP string"


def _land(spark, folder, i):
    rows = FILES[i]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"encounters-{i}.parquet"))


def _all(spark):
    return spark.createDataFrame([r for f in FILES for r in f], SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "work")


def test_counts_resume_without_double_counting(spark, landing):
    folder, work = landing
    source = os.path.join(folder, "encounters*.parquet")
    _land(spark, folder, 0)
    schema = text_schema(spark, source)
    first = running_value_counts(spark, source, "ENCOUNTERCLASS", work, schema)
    assert _rows(first) == [("ambulatory", 1), ("wellness", 1)]
    _land(spark, folder, 1)
    _land(spark, folder, 2)
    # Same work folder: the run resumes from its checkpoint.
    final = running_value_counts(spark, source, "ENCOUNTERCLASS", work, schema, files_per_batch=1)
    assert _rows(final) == _rows(value_counts(_all(spark), "ENCOUNTERCLASS"))
    again = running_value_counts(spark, source, "ENCOUNTERCLASS", work, schema)
    assert _rows(again) == _rows(final)


def test_open_status_and_profile_match_batch(spark, landing):
    folder, work = landing
    source = os.path.join(folder, "encounters*.parquet")
    for i in range(3):
        _land(spark, folder, i)
    schema = text_schema(spark, source)
    status = running_open_status(spark, source, "ENCOUNTERCLASS", work + "/s", schema, files_per_batch=1)
    assert _rows(status) == _rows(open_status(_all(spark), "ENCOUNTERCLASS"))
    profile = running_profile(spark, source, work + "/p", schema, files_per_batch=2)
    assert [tuple(r) for r in profile.collect()] == [tuple(r) for r in profile_unwanted(_all(spark)).collect()]


def test_daily_counts_take_late_rows(spark, landing):
    folder, work = landing
    source = os.path.join(folder, "encounters*.parquet")
    for i in range(3):
        _land(spark, folder, i)
    got = running_daily_counts(spark, source, "START", "ENCOUNTERCLASS", work, text_schema(spark, source),
                               files_per_batch=1)
    assert _rows(got) == sorted([
        ("2012-01-01", "AMBULATORY", 1), ("2012-01-03", "ambulatory", 1), ("2012-01-03", "wellness", 1),
        ("2012-01-05", "ambulatory", 2), ("2012-01-06", None, 1), ("2012-01-06", "wellness", 1)], key=repr)


def test_snapshots_bound_the_read(spark, landing):
    folder, work = landing
    source = os.path.join(folder, "encounters*.parquet")
    for i in range(3):
        _land(spark, folder, i)
    schema = text_schema(spark, source)
    # A snapshot every second batch: batch 2 holds the whole table.
    got = running_value_counts(spark, source, "ENCOUNTERCLASS", work, schema, files_per_batch=1, snapshot_every=2)
    assert _rows(got) == _rows(value_counts(_all(spark), "ENCOUNTERCLASS"))
    result = os.path.join(work, "result")
    assert sorted(d for d in os.listdir(result) if d.startswith("since=")) == ["since=0", "since=2"]
    log = UpsertLog(result, ["ENCOUNTERCLASS"], got.schema, snapshot_every=2)
    assert all("since=2/batch_id=2" in f for f in log.current(spark).inputFiles())


def test_files_read_stay_level_over_many_batches(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("count", T.LongType())])
    log = UpsertLog(str(tmp_path / "log"), ["k"], schema, snapshot_every=4)
    for batch in range(14):
        changed = spark.createDataFrame([("all", batch), (f"k{batch % 3}", batch)], schema).coalesce(1)
        log.write(changed, batch)
        if batch in (4, 9):                     # a batch that is run again after a stop
            log.write(changed, batch)
        assert len(log.current(spark).inputFiles()) <= 4 + spark.sparkContext.defaultParallelism
    assert _rows(log.current(spark)) == [("all", 13), ("k0", 12), ("k1", 13), ("k2", 11)]


def test_job_starts_on_an_empty_landing_folder(spark, landing):
    from tableprofile.streaming.jobs import encounter_class_counts_stream
    folder, work = landing
    os.makedirs(folder)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["START", "ENCOUNTERCLASS", "STOP"]])
    assert encounter_class_counts_stream(spark, folder, work_dir=work, schema=schema).count() == 0
    _land(spark, folder, 0)
    got = encounter_class_counts_stream(spark, folder, work_dir=work, schema=schema)
    assert _rows(got) == [("ambulatory", 1), ("wellness", 1)]
