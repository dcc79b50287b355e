"""Ongoing versus ended episodes, and the chronic-condition lists built on them.

An episode row is open (ongoing) when its stop column is NULL; a blank stop is
a value and counts as ended. One aggregate per key gives both counts, so the
chronic classification reads the table once instead of collecting key sets on
the driver and scanning again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.functions.expressions import col_ref, count_true

ALWAYS_OPEN = "always_open"
MIXED = "mixed"
NEVER_OPEN = "never_open"


def open_status(df: DataFrame, key: str, stop: str = "STOP", weight: str | None = None) -> DataFrame:
    """Classify each value of ``key`` by how its rows end.

    Columns: ``key``, ``n_open`` (rows with NULL ``stop``), ``n_closed`` (the
    others) and ``status``: 'never_open' without open rows; else 'always_open'
    when no row ended or the key is NULL; else 'mixed'. The NULL key is always
    open once it has an open row, because a membership test never matches
    NULL, so its ended rows never mark it as only looking chronic. ``weight`` names
    a column of row counts, where rows were counted before.
    """
    rows = F.lit(1) if weight is None else col_ref(weight)
    counts = df.groupBy(col_ref(key).alias(key)).agg(*[
        F.sum(F.when(test, rows).otherwise(0)).cast("long").alias(name)
        for name, test in (("n_open", col_ref(stop).isNull()), ("n_closed", col_ref(stop).isNotNull()))])
    return counts.withColumn("status", status_of(key))


def status_of(key: str):
    """The status expression over ``n_open``, ``n_closed`` and the key column."""
    return (F.when(F.col("n_open") == 0, F.lit(NEVER_OPEN))
            .when((F.col("n_closed") == 0) | col_ref(key).isNull(), F.lit(ALWAYS_OPEN))
            .otherwise(F.lit(MIXED)))


def assumed_chronic(df: DataFrame, key: str, stop: str = "STOP") -> DataFrame:
    """Every value of ``key`` with at least one open row (NULL included)."""
    return df.where(col_ref(stop).isNull()).select(col_ref(key).alias(key)).distinct()


def pseudo_chronic(df: DataFrame, key: str, stop: str = "STOP", count_col: str = "count",
                   weight: str | None = None) -> DataFrame:
    """Values that are open in some rows yet ended in others, with the number
    of ended rows; largest first, ties by value. The NULL key never appears."""
    status = open_status(df, key, stop, weight)
    return (status.where(F.col("status") == MIXED)
            .select(col_ref(key), F.col("n_closed").alias(count_col))
            .orderBy(F.desc(count_col), F.asc_nulls_first(col_ref(key))))


def chronic(df: DataFrame, key: str, stop: str = "STOP") -> DataFrame:
    """Values that are open somewhere and never end anywhere (plus the NULL key
    whenever it has an open row): the assumed-chronic values minus the
    pseudo-chronic ones."""
    status = open_status(df, key, stop)
    return status.where(F.col("status") == ALWAYS_OPEN).select(col_ref(key))


def except_values(left: DataFrame, right: DataFrame, c: str) -> DataFrame:
    """Distinct values of ``c`` in ``left`` that are not in ``right``; NULLs
    compare equal, as they do in a set difference."""
    return left.select(col_ref(c).alias(c)).subtract(right.select(col_ref(c).alias(c)).distinct())


def open_counts_by_key(tables: dict[str, DataFrame], key: str, stop: str = "STOP",
                       prefix: str = "n_") -> DataFrame:
    """Per key, the number of open rows in each of several tables.

    The open rows of all tables are tagged and unioned, then counted in one
    aggregate: a single shuffle, whatever the number of tables, and no outer
    joins. Keys without any open row do not appear; absent counts are 0.
    """
    names = list(tables)
    tagged = None
    for i, name in enumerate(names):
        part = tables[name].where(col_ref(stop).isNull()).select(
            col_ref(key).alias(key), F.lit(i).alias("_table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(col_ref(key)).agg(*[
        count_true(F.col("_table") == i).alias(f"{prefix}{name}") for i, name in enumerate(names)
    ])
