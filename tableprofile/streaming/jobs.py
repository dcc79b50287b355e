"""The streaming health-record analyses.

New files of a table land beside the existing ones in the tables folder,
named after the table (``encounters.parquet``, ``encounters-0002.parquet``,
...). Each job streams the files matching ``<table>*.parquet`` and keeps its
result current; passing the same ``work_dir`` again resumes where the last
run stopped, and leaving it out starts afresh in a new folder under the
shared checkpoint folder. The columns come from the files already landed;
pass ``schema`` to start on an empty landing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprofile.functions.times import as_time
from tableprofile.session import new_work_dir
from tableprofile.streaming.incremental import (
    running_daily_counts,
    running_latest,
    running_open_status,
    running_profile,
    running_value_counts,
    text_schema,
)


# Files taken per micro-batch: a cold start over a large backlog is split into
# batches of bounded size instead of one batch holding every file.
FILES_PER_BATCH = 1000


def arrivals_of(tables_dir: str, table: str) -> str:
    """The glob matching every file of ``table`` in the landing folder."""
    return os.path.join(tables_dir, f"{table}*.parquet")


def encounter_class_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Running counts of encounter classes as encounter files arrive."""
    source = arrivals_of(tables_dir, "encounters")
    return running_value_counts(spark, source, "ENCOUNTERCLASS", work_dir or new_work_dir(spark, "stream"),
                                schema or text_schema(spark, source), files_per_batch)


def observations_profile_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """The observations profile, kept current as observation files arrive."""
    source = arrivals_of(tables_dir, "observations")
    return running_profile(spark, source, work_dir or new_work_dir(spark, "stream"),
                           schema or text_schema(spark, source), files_per_batch)


def condition_open_status_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Each condition's open and ended counts and status, upserted per batch."""
    source = arrivals_of(tables_dir, "conditions")
    return running_open_status(spark, source, "DESCRIPTION", work_dir or new_work_dir(spark, "stream"),
                               schema or text_schema(spark, source), files_per_batch=files_per_batch)


DAILY_ENCOUNTER_COUNTS_SQL = """SELECT substr(START, 1, 10) AS day, ENCOUNTERCLASS, count(*) AS "count"
FROM encounters GROUP BY ALL"""


def daily_encounter_counts_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Encounters per calendar day and class; late rows update their own day."""
    source = arrivals_of(tables_dir, "encounters")
    return running_daily_counts(spark, source, "START", "ENCOUNTERCLASS", work_dir or new_work_dir(spark, "stream"),
                                schema or text_schema(spark, source), files_per_batch)


LATEST_OBSERVATIONS_SQL = """SELECT PATIENT, DESCRIPTION, DATE, VALUE, UNITS FROM observations
WHERE VALUE NOT IN ('NaN', '?') AND regexp_full_match(DATE, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ')
      AND try_cast(DATE AS TIMESTAMPTZ) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY PATIENT, DESCRIPTION
                           ORDER BY DATE DESC, VALUE DESC, UNITS DESC NULLS LAST) = 1"""


def latest_observations_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Each patient's latest usable reading of every measure; placeholders and rows without a real time are no readings."""
    source = arrivals_of(tables_dir, "observations")
    usable = ~F.col("VALUE").isin("NaN", "?") & as_time(F.col("DATE")).isNotNull()
    return running_latest(spark, source, ["PATIENT", "DESCRIPTION"], "DATE", ["VALUE", "UNITS"], usable,
                          work_dir or new_work_dir(spark, "stream"), schema or text_schema(spark, source), files_per_batch)
