"""Projections and row filters.

Each is one DataFrame call. NULL and equality tests are pushed into the Parquet
scan by Catalyst, so only matching row groups are decoded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.functions.expressions import col_ref, is_text, is_zero
from tableprofile.session import new_work_dir


def project(df: DataFrame, *cols: str) -> DataFrame:
    """Keep only ``cols``; duplicate rows stay."""
    return df.select(*[col_ref(c) for c in cols])


def where_null(df: DataFrame, c: str) -> DataFrame:
    """Rows where ``c`` is NULL: ongoing episodes, or rows without a reason.

    A blank text is not NULL."""
    return df.where(col_ref(c).isNull())


def where_not_null(df: DataFrame, c: str) -> DataFrame:
    """Rows where ``c`` holds a value: ended episodes, or rows with a group."""
    return df.where(col_ref(c).isNotNull())


def where_equals(df: DataFrame, c: str, value: str) -> DataFrame:
    """Rows whose ``c`` is exactly ``value`` (case-sensitive; NULL never matches)."""
    return df.where(is_text(df, c, value))


def where_zero(df: DataFrame, c: str, compat: bool = False) -> DataFrame:
    """Rows whose ``c`` reads as the number zero, such as suspect zero costs.

    ``compat`` also accepts fractions below one, as a truncating comparison
    of the text with 0 does."""
    return df.where(is_zero(df, c, compat))


def where_in(df: DataFrame, c: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``c`` is one of a short literal list; NULL never matches."""
    values = list(values)
    return df.where(F.coalesce(col_ref(c).isin(values), F.lit(False)))


def where_in_table(df: DataFrame, other: DataFrame, c: str) -> DataFrame:
    """Rows of ``df`` whose ``c`` occurs in ``other``; NULL never matches.

    A left semi join on ``other``'s distinct keys. These are first written to
    the shared checkpoint folder, so their size is known when the join is
    planned: a short list is broadcast before any row of ``df`` is shuffled.
    """
    keys = other.select(col_ref(c).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    path = new_work_dir(df.sparkSession, "keys")
    keys.write.parquet(path)
    keys = df.sparkSession.read.schema(keys.schema).parquet(path)
    return df.join(keys, col_ref(c) == F.col("_key"), "left_semi")
