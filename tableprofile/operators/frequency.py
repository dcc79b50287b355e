"""Frequency tables and the reports built on them.

A frequency table is ``groupBy(c).count()``: Spark aggregates partially inside
each scan task before the shuffle, so a value that holds a third of all rows
still reaches the exchange as one row per task, and no task ever sees a hot
group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableprofile.functions.expressions import col_ref, count_rows
from tableprofile.operators.filters import where_null as keep_null

COUNT = "count"


def count_order(c: str, count_col: str = COUNT) -> list[Column]:
    """Largest count first; ties by value ascending, NULL first."""
    return [F.desc(count_col), F.asc_nulls_first(col_ref(c))]


def _check_name(c: str, count_col: str) -> None:
    if c == count_col:
        raise ValueError(f"column {c!r} clashes with the count column; pass another count_col")


def value_counts(
    df: DataFrame,
    c: str,
    where_null: str | None = None,
    sort: bool = True,
    count_col: str = COUNT,
    weight: str | None = None,
) -> DataFrame:
    """One row per distinct value of ``c`` (NULL is a value) with its row count.

    ``where_null`` first keeps only rows where that column is NULL. Values are
    compared as exact text. Sorted by :func:`count_order` unless ``sort`` is
    False. ``weight`` names a column of row counts, where rows were counted before.
    """
    _check_name(c, count_col)
    if where_null is not None:
        df = keep_null(df, where_null)
    counts = df.groupBy(col_ref(c).alias(c)).agg(count_rows(weight).alias(count_col))
    return sort_by_count(counts, c, count_col) if sort else counts


def sort_by_count(counts: DataFrame, c: str, count_col: str = COUNT) -> DataFrame:
    """Order a frequency table by descending count, then by value (NULL first)."""
    return counts.orderBy(*count_order(c, count_col))


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Sort ``df`` and number its rows 1, 2, ... in that order, without
    moving them into one task.

    The sort range-partitions the rows; each sorted partition's row count goes
    into a table with one row per partition, whose running sum gives every
    partition its starting offset. Rows then add their position within the
    partition. ``order`` must be a total order (no ties) for the numbering to
    be repeatable.

    Both uses of the sorted rows must see the same partitions, so the sorted
    rows are checkpointed to the shared checkpoint folder first.
    """
    from tableprofile.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint()
    sorted_rows = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    parts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    offsets = parts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_id") - F.col("_first") + 1)
    return numbered.drop("_part", "_id", "_first", "_offset").orderBy(name)


def most_frequent(df: DataFrame, c: str, k: int = 1, count_col: str = COUNT) -> DataFrame:
    """The ``k`` most common values of ``c`` with their counts.

    ``orderBy().limit(k)`` runs as a per-task top-k merged once
    (TakeOrderedAndProject), not as a full sort.
    """
    return value_counts(df, c, sort=False, count_col=count_col).orderBy(
        *count_order(c, count_col)).limit(k)


def least_frequent(df: DataFrame, c: str, k: int = 1, count_col: str = COUNT) -> DataFrame:
    """The ``k`` least common values of ``c``; ties by value, NULL first."""
    return value_counts(df, c, sort=False, count_col=count_col).orderBy(
        F.asc(count_col), F.asc_nulls_first(col_ref(c))).limit(k)


def repeated_keys(
    df: DataFrame,
    key: str,
    where_null: str | None = None,
    min_count: int = 2,
    count_col: str = COUNT,
) -> DataFrame:
    """Keys with at least ``min_count`` rows, such as patients with several
    ongoing allergies when ``where_null='STOP'``."""
    counts = value_counts(df, key, where_null=where_null, sort=False, count_col=count_col)
    return counts.where(F.col(count_col) >= F.lit(min_count))


def frequent_values(
    df: DataFrame,
    c: str,
    support: float = 0.01,
    count_col: str = "count_approx",
) -> DataFrame:
    """Values holding at least ``support`` of all rows, with their row counts.

    Candidates come from one pass of Spark's frequent-items sketch (a
    Misra-Gries summary of at most ``2 / support`` counters per task, merged
    once), run at half the support so that every value at or above the support
    is among them. A second pass counts only the candidates, and the total row
    count, in one aggregate whose result has at most ``2 / support + 1`` rows.
    No sort and no per-value shuffle of the whole table is needed.
    """
    if not 1e-4 <= support < 1:
        raise ValueError("support must be at least 0.0001, the finest the sketch can serve, and below 1")
    sketch_support = max(support / 2, 1e-4)
    # Alias first: freqItems resolves plain names, where a dot means a field.
    sketch = df.select(col_ref(c).alias("_v")).stat.freqItems(["_v"], sketch_support)
    candidates = sketch.first()[0] or []
    key = col_ref(c)
    hit = F.coalesce(key.isin(candidates), F.lit(False)) if candidates else F.lit(False)
    # Bucket every non-candidate row into one 'other' group; NULL is a
    # candidate like any other value.
    if any(v is None for v in candidates):
        hit = hit | key.isNull()
    grouped = df.groupBy(hit.alias("_hit"), F.when(hit, key).alias(c)).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return (grouped.select("_hit", col_ref(c), "_n", total.alias("_total"))
            .where(F.col("_hit") & (F.col("_n") >= F.col("_total") * F.lit(support)))
            .select(col_ref(c), F.col("_n").cast("double").alias(count_col)))
