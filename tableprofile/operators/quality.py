"""Data-quality profiles: missing, placeholder and zero values per column.

A profile is one aggregate over the table: every counter of every column is a
conditional count in the same ``agg``, so the table is scanned once, each task emits
one partial row, and the single final row is turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.functions.expressions import (
    NAN_TEXT,
    QUESTION_TEXT,
    col_ref,
    count_true,
    count_true_sql,
    is_number,
    is_text,
    is_zero,
    null_sql,
    quote_name,
    sql_string,
    text_equals_sql,
    text_sql,
    zero_sql,
)

# Counter names, in output order, for the default profile.
PROFILE_COUNTERS = ("n_null", "n_nan", "n_question", "n_zero")

# The same counters under their legacy labels, whose first two names are
# swapped (the NULL count is labelled nan_count and the 'NaN' count
# null_count).
COMPAT_PROFILE_COUNTERS = ("nan_count", "null_count", "q_count", "zero_count")


def unwanted_test_sql(df: DataFrame, c: str, compat: bool = False) -> list[str]:
    """The four cell tests of a profile as SQL, in counter order."""
    return [
        null_sql(c),
        text_equals_sql(df, c, NAN_TEXT),
        text_equals_sql(df, c, QUESTION_TEXT),
        zero_sql(df, c, compat),
    ]


def unwanted_tests(df: DataFrame, c: str, compat: bool = False) -> list[Column]:
    """The four cell tests of a profile, in counter order."""
    return [F.expr(t) for t in unwanted_test_sql(df, c, compat)]


def _counter_struct(tests: list[str], counters: list[str] | tuple[str, ...]) -> str:
    """SQL for one column's counters: a struct of conditional counts."""
    return "named_struct(" + ", ".join(
        f"{sql_string(k)}, {count_true_sql(t)}" for t, k in zip(tests, counters)) + ")"


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One row, one column: the number of rows meeting ``predicate``."""
    return df.agg(count_true(F.coalesce(predicate, F.lit(False))).alias(name))


def _unpivot_single_row(agg_row: DataFrame, names: list[str], fields: list[str],
                        label: str = "column_name") -> DataFrame:
    """Turn the one-row result of a profile aggregate into one row per column.

    The aggregate holds a struct ``_p<i>`` per column; ``inline`` over an
    array of them keeps the array order, which is the schema order.
    """
    if not names:
        schema_fields = ", ".join([f"{label} string"] + [f"{f} bigint" for f in fields])
        return agg_row.sparkSession.createDataFrame([], schema_fields)
    structs = [
        "named_struct(" + ", ".join(
            [f"{sql_string(label)}, {sql_string(n)}"]
            + [f"{sql_string(f)}, `_p{i}`.{quote_name(f)}" for f in fields]) + ")"
        for i, n in enumerate(names)
    ]
    return agg_row.selectExpr(f"inline(array({', '.join(structs)}))")


# Columns profiled by one aggregate. Wider tables are profiled in slices of
# this many columns: each slice's scan reads only its own columns, so every
# column is still read once, while each aggregate's generated code stays small.
COLUMNS_PER_AGGREGATE = 128


def _sliced_profile(df: DataFrame, names: list[str], tests_of, counters: list[str],
                    columns_per_aggregate: int) -> DataFrame:
    """One row per column of conditional counts; ``tests_of(c)`` gives the SQL
    tests of column ``c`` in counter order. Columns are aggregated in slices."""
    if not names:
        return _unpivot_single_row(df.limit(0), names, counters)
    step = max(1, columns_per_aggregate)
    parts = []
    for start in range(0, len(names), step):
        chunk = names[start:start + step]
        aggs = [F.expr(_counter_struct(tests_of(c), counters)).alias(f"_p{i}") for i, c in enumerate(chunk)]
        parts.append(_unpivot_single_row(df.agg(*aggs), chunk, counters))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def profile_unwanted(
    df: DataFrame,
    compat: bool = False,
    columns: Iterable[str] | None = None,
    columns_per_aggregate: int = COLUMNS_PER_AGGREGATE,
) -> DataFrame:
    """Count NULL, 'NaN', '?' and zero cells in every column, in one scan.

    Returns ``column_name`` and four bigint counters, one row per column in
    schema order; a clean column gets zeros and extra columns are included.
    ``compat`` uses the legacy counter labels and the legacy truncating
    zero test (which also counts fractions such as '0.4'). Tables wider than
    ``columns_per_aggregate`` are profiled slice by slice in one job.
    """
    names = list(columns) if columns is not None else list(df.columns)
    counters = list(COMPAT_PROFILE_COUNTERS if compat else PROFILE_COUNTERS)
    return _sliced_profile(df, names, lambda c: unwanted_test_sql(df, c, compat), counters,
                           columns_per_aggregate)


def profile_distinct(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Exact number of distinct values per column, NULL counting as one value.

    The table is unpivoted to ``(column, value)`` cells, made distinct (with
    partial de-duplication inside every task) and counted per column. A column
    with millions of values never lands in one task: the distinct step is
    spread by (column, value), and the final count is a partial aggregate.
    """
    names = list(columns) if columns is not None else list(df.columns)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct bigint")
    cells = df.selectExpr("inline(array(" + ", ".join(
        f"named_struct('pos', {i}, 'column_name', {sql_string(n)}, 'value', {text_sql(df, n)})"
        for i, n in enumerate(names)) + "))")
    counts = cells.distinct().groupBy("pos", "column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return counts.orderBy("pos").select("column_name", "n_distinct")


def approx_profile_distinct(
    df: DataFrame,
    lg_k: int = 14,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Estimated distinct non-NULL values per column, in one scan.

    Each column feeds a DataSketches HLL sketch (``hll_sketch_agg``) of
    ``2**lg_k`` slots. Sketches have a fixed size, merge across tasks and
    never hold the values themselves, so memory does not grow with the data.
    Small cardinalities stay in the sketch's exact list mode, so a column with
    a handful of values is not miscounted; large ones get a relative standard
    error near ``0.8 / sqrt(2**lg_k)``, about 0.65% at the default, keeping
    estimates well within 5% of the exact count.
    """
    names = list(columns) if columns is not None else list(df.columns)
    # The sketch skips empty text, so every value gets a character in front.
    aggs = [
        F.expr("named_struct('n_distinct_approx', "
               f"CAST(hll_sketch_estimate(hll_sketch_agg('=' || {text_sql(df, c)}, {int(lg_k)})) AS DOUBLE))")
        .alias(f"_p{i}")
        for i, c in enumerate(names)
    ]
    if not aggs:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct_approx double")
    return _unpivot_single_row(df.agg(*aggs), names, ["n_distinct_approx"])


def quality_findings(
    df: DataFrame,
    expected: Iterable[tuple[str, str]],
) -> DataFrame:
    """Each non-zero profile counter as a finding, marked expected or suspect.

    A cell gets at most one kind, tested in the order NULL, 'NaN', '?', zero.
    ``expected`` lists the ``(column_name, kind)`` pairs that the data's
    meaning explains, such as ``('STOP', 'n_null')`` for ongoing episodes.
    """
    names = list(df.columns)
    kinds = list(PROFILE_COUNTERS)

    def exclusive(c: str) -> list[str]:
        null, nan, question, zero = unwanted_test_sql(df, c)
        return [null, f"NOT ({null}) AND {nan}", f"NOT ({null}) AND NOT {nan} AND {question}",
                f"NOT ({null}) AND NOT {nan} AND NOT {question} AND {zero}"]

    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, kind string, n bigint, expected boolean")
    wide = _sliced_profile(df, names, exclusive, kinds, COLUMNS_PER_AGGREGATE)
    stacked = wide.select("column_name", F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).alias("n")) for k in kinds
    ])))
    pairs = [f"{c}\u0000{k}" for c, k in expected]
    key = F.concat_ws("\u0000", "column_name", "kind")
    return (stacked.where(F.col("n") > 0)
            .select("column_name", "kind", "n",
                    (key.isin(pairs) if pairs else F.lit(False)).alias("expected")))


# Kinds of a measured value, in the order they are tested.
VALUE_KINDS = ("n_null", "n_nan", "n_question", "n_zero", "n_number", "n_other")


def value_kinds(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, split ``value`` cells into missing, placeholder, zero, number
    and other text; the six counts sum to ``n_rows``.

    One aggregate, partially computed in every task before the shuffle.
    """
    null = col_ref(value).isNull()
    nan = is_text(df, value, NAN_TEXT)
    question = is_text(df, value, QUESTION_TEXT)
    zero = is_zero(df, value)
    number = is_number(df, value)
    earlier = ~null & ~nan & ~question
    tests = [null, ~null & nan, ~null & ~nan & question, earlier & zero,
             earlier & ~zero & number, earlier & ~zero & ~number]
    return df.groupBy(col_ref(group).alias(group)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[count_true(t).alias(k) for t, k in zip(tests, VALUE_KINDS)],
    )
