"""How two columns occur together: contingency tables and grouped value sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.functions.expressions import (
    count_rows,
    count_true,
    col_ref,
    crosstab_label,
    group_label,
    quote_name,
    value_label,
)


def crosstab_long(df: DataFrame, a: str, b: str, count_col: str = "count") -> DataFrame:
    """One row per ``(a, b)`` pair that occurs, with its row count.

    NULL stays NULL on both sides. This form has no limit on the number of
    values, and Spark combines counts inside every task before the shuffle.
    """
    if count_col in (a, b):
        raise ValueError(f"column name {count_col!r} clashes with the count column")
    return df.groupBy(col_ref(a).alias(a), col_ref(b).alias(b)).agg(F.count(F.lit(1)).alias(count_col))


def crosstab(df: DataFrame, a: str, b: str, long: bool = False,
             max_columns: int | None = None, weight: str | None = None) -> DataFrame:
    """Wide contingency table of ``a`` (rows) by ``b`` (columns); ``long=True``
    gives :func:`crosstab_long` instead.

    The first column is ``<a>_<b>`` and holds the row labels; each distinct
    label of ``b`` becomes a bigint column. Labels are the exact text with
    NULL shown as 'null' (merging with a real 'null'), and absent pairs are 0.

    The output's columns depend on the data, so the distinct labels of ``b``
    are fetched first: they are the schema. ``max_columns`` refuses a column with
    more values, for which :func:`crosstab_long` is the better form. The counts themselves are one
    ``groupBy(a, b)`` with partial aggregation followed by a pivot. ``weight`` names a
    column of row counts, where rows were counted before.
    """
    if long:
        return crosstab_long(df, a, b)
    row_label = f"{a}_{b}"
    labelled = df.select(crosstab_label(col_ref(a)).alias(row_label),
                         crosstab_label(col_ref(b)).alias("_col"), *([col_ref(weight)] if weight else []))
    labels = labelled.select("_col").distinct()
    found = [r[0] for r in (labels if max_columns is None else labels.limit(max_columns + 1)).collect()]
    if max_columns is not None and len(found) > max_columns:
        raise ValueError(f"{b!r} has more than {max_columns} distinct values; use crosstab_long")
    if row_label in found:
        raise ValueError(f"a value of {b!r} equals the label column name {row_label!r}")
    values = sorted(found)
    if not values:
        return df.sparkSession.createDataFrame([], f"{quote_name(row_label)} string")
    wide = labelled.groupBy(col_ref(row_label)).pivot("_col", values).agg(count_rows(weight))
    # Labels may differ only in case ('ambulatory', 'AMBULATORY'), which
    # name resolution treats as one name, so rename by position first.
    slots = [f"_c{i}" for i in range(len(values))]
    return wide.toDF(row_label, *slots).select(
        col_ref(row_label), *[F.coalesce(F.col(s), F.lit(0)).alias(v) for s, v in zip(slots, values)])


def distinct_values(df: DataFrame, c: str) -> DataFrame:
    """The distinct values of ``c``, NULL included."""
    return df.select(col_ref(c).alias(c)).distinct()


def group_values(df: DataFrame, group: str, value: str, as_array: bool = False) -> DataFrame:
    """The distinct values within each group, NULL kept as a group and a value.

    The default returns one row per distinct ``(group, value)`` pair, which
    stays distributed however large a group is. ``as_array`` gathers each
    group's values into one sorted array (NULL first); use it only where the
    number of distinct values per group is known to be small.
    """
    pairs = df.select(col_ref(group).alias(group), col_ref(value).alias(value)).distinct()
    if not as_array:
        return pairs
    # collect_list drops NULL, so wrap each value in a struct first.
    return pairs.groupBy(col_ref(group)).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(col_ref(value).alias("v")))),
                    lambda s: s["v"]).alias(value))


def group_report_lines(pairs: DataFrame, group: str, value: str) -> DataFrame:
    """The lines of a grouped text report, with the columns that order them.

    Layout: 'GROUPED BY: <group>', 'VALUES: <value>', 59 underscores and an
    empty line; then 'NONE ' (always present) followed by the NULL group's
    values; then for every other group its upper-case name, its lower-case
    values and an empty line. NULL values print as 'none'. Groups and values
    ascend, NULL first. Sort by :func:`report_order` before writing.
    """
    g, v = col_ref(group), col_ref(value)
    header = pairs.sparkSession.createDataFrame(
        [(0, i, line) for i, line in enumerate(
            [f"GROUPED BY: {group}", f"VALUES: {value}", "_" * 59, "", "NONE "])],
        "sec int, pos int, line string",
    ).select("sec", F.lit(None).cast("string").alias("g"), "pos",
             F.lit(None).cast("string").alias("v"), "line")
    named = pairs.where(g.isNotNull()).select(g.alias("g")).distinct()
    heads = named.select(F.lit(1).alias("sec"), "g", F.lit(0).alias("pos"),
                         F.lit(None).cast("string").alias("v"), group_label(F.col("g")).alias("line"))
    gaps = named.select(F.lit(1).alias("sec"), "g", F.lit(2).alias("pos"),
                        F.lit(None).cast("string").alias("v"), F.lit("").alias("line"))
    values = pairs.select(F.lit(1).alias("sec"), g.cast("string").alias("g"), F.lit(1).alias("pos"),
                          v.cast("string").alias("v"), value_label(v).alias("line"))
    return header.unionByName(heads).unionByName(values).unionByName(gaps)


def write_group_report(df: DataFrame, group: str, value: str, path: str, observation=None) -> str:
    """Write the grouped text report of ``value`` per ``group`` to ``path``.

    The distinct pairs and the report lines are computed and sorted by Spark
    and written as ordered text parts; no group is gathered on the driver or
    in one task. ``observation`` records the number of distinct pairs.
    """
    from tableprofile.sources.files import write_lines
    lines = group_report_lines(group_values(df, group, value), group, value)
    metric = count_true((F.col("sec") == 1) & (F.col("pos") == 1))
    return write_lines(lines, path, report_order(), observation=observation, metric=metric)


def report_order():
    """The sort that puts the lines of :func:`group_report_lines` in place."""
    return [F.asc("sec"), F.asc_nulls_first("g"), F.asc("pos"), F.asc_nulls_first("v")]


def one_to_many(df: DataFrame, a: str, b: str) -> DataFrame:
    """For each value of ``a``, how many distinct ``b`` it occurs with (NULL
    counts as a value), and whether that is more than one."""
    pairs = df.select(col_ref(a).alias(a), col_ref(b).alias(b)).distinct()
    return (pairs.groupBy(col_ref(a)).agg(F.count(F.lit(1)).alias("n_values"))
            .withColumn("is_many", F.col("n_values") > 1))


def null_coverage(df: DataFrame, c: str, n: str) -> DataFrame:
    """Each value's total rows against its rows where ``n`` is NULL, finding
    values (such as visit types) that never have a reason."""
    return (df.groupBy(col_ref(c).alias(c))
            .agg(F.count(F.lit(1)).alias("n_rows"), count_true(col_ref(n).isNull()).alias("n_null"))
            .withColumn("all_null", F.col("n_null") == F.col("n_rows")))
