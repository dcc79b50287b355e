"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that reads as the number zero, once surrounding white space is trimmed:
# '0', '00', '0.', '0.00', '-0.0', '.0'. Fractions such as '0.4' are not zero.
ZERO_PATTERN = r"^[+-]?(0+[.]?0*|[.]0+)$"

# The zero test as a truncating numeric comparison with 0 behaves on text:
# it also accepts fractions below one, such as '0.4', '-0.9', '.5' and '.'.
COMPAT_ZERO_PATTERN = r"^[+-]?(0+|0*[.][0-9]*)$"

# Plain decimal numbers: an optional sign, digits and at most one point.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Placeholder texts that an export writes for a missing value.
NAN_TEXT = "NaN"
QUESTION_TEXT = "?"

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                  T.FloatType, T.DoubleType, T.DecimalType)


def quote_name(name: str) -> str:
    """Quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col_ref(name: str) -> Column:
    """A reference to the column called exactly ``name``."""
    return F.col(quote_name(name))


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The cell tests below are built as SQL expression text and turned into a
# Column with one call. A profile of a wide table holds hundreds of tests;
# composing each from Column operations costs one driver-to-JVM round trip
# per operation, which dominated planning. The expressions are the same.

def text_sql(df: DataFrame, name: str) -> str:
    """SQL for the column as text; string columns are left as they are."""
    ref = quote_name(name)
    return ref if isinstance(column_type(df, name), T.StringType) else f"CAST({ref} AS STRING)"


def _trimmed_match_sql(text: str, pattern: str) -> str:
    # Strip all surrounding white space (tabs too), not only ASCII spaces.
    body = pattern[1:-1]
    return f"{text} RLIKE {sql_string('^' + chr(92) + 's*' + body + chr(92) + 's*$')}"


def null_sql(name: str) -> str:
    """SQL that is true where the cell is NULL."""
    return f"{quote_name(name)} IS NULL"


def text_equals_sql(df: DataFrame, name: str, text: str) -> str:
    """SQL for exact, case-sensitive equality with ``text``; never NULL."""
    return f"coalesce({text_sql(df, name)} = {sql_string(text)}, false)"


def zero_sql(df: DataFrame, name: str, compat: bool = False) -> str:
    """SQL that is true where the cell is zero; never NULL.

    Text is matched against a pattern instead of being cast, so the result
    does not depend on the session's ANSI mode. Numeric columns compare with 0
    directly; ``compat`` truncates toward zero first, so any |x| < 1 counts.
    """
    dtype = column_type(df, name)
    ref = quote_name(name)
    if isinstance(dtype, _NUMERIC_TYPES):
        return f"coalesce(abs({ref}) < 1, false)" if compat else f"coalesce({ref} = 0, false)"
    if isinstance(dtype, T.BooleanType):
        return "false"
    pattern = COMPAT_ZERO_PATTERN if compat else ZERO_PATTERN
    text = text_sql(df, name)
    # A zero's text starts with white space, a sign, a point or '0', all of
    # which sort before '1'. One byte comparison lets the regular expression
    # run only on the few cells that can be zero at all.
    return f"coalesce({text} < '1' AND {_trimmed_match_sql(text, pattern)}, false)"


def number_sql(df: DataFrame, name: str) -> str:
    """SQL that is true where the trimmed text is a plain decimal number.

    A number's text starts with white space, a sign, a point or a digit, all
    of which sort before ':'; categories and notes skip the regular expression.
    """
    text = text_sql(df, name)
    return f"coalesce({text} < ':' AND {_trimmed_match_sql(text, NUMBER_PATTERN)}, false)"


def as_text(df: DataFrame, name: str) -> Column:
    """The column as text; string columns are left as they are."""
    return F.expr(text_sql(df, name))


def count_rows(weight: str | None = None) -> Column:
    """The number of rows; ``weight`` names a column that tells how many rows each one stands for."""
    return F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(col_ref(weight)), F.lit(0))


def count_true(test: Column) -> Column:
    """The number of rows where ``test`` is true (NULL counts as false).

    Same result as ``count_if``, written as ``count(when(...))``, which the
    optimizer plans without an extra common-expression rewrite per counter.
    """
    return F.count(F.when(test, F.lit(1)))


def count_true_sql(test: str) -> str:
    """SQL for :func:`count_true`."""
    return f"count(CASE WHEN {test} THEN 1 END)"


def is_zero(df: DataFrame, name: str, compat: bool = False) -> Column:
    """True where the cell is zero; never NULL. See :func:`zero_sql`."""
    return F.expr(zero_sql(df, name, compat))


def is_number(df: DataFrame, name: str) -> Column:
    """True where the trimmed text is a plain decimal number; never NULL."""
    return F.expr(number_sql(df, name))


def is_text(df: DataFrame, name: str, text: str) -> Column:
    """Exact, case-sensitive equality with ``text``; never NULL."""
    return F.expr(text_equals_sql(df, name, text))


def group_label(c: Column) -> Column:
    """A group's heading in a grouped report: upper case, NULL shown as NONE."""
    return F.upper(F.coalesce(c.cast("string"), F.lit("None")))


def value_label(c: Column) -> Column:
    """A value's line in a grouped report: lower case, NULL shown as none."""
    return F.lower(F.coalesce(c.cast("string"), F.lit("None")))


def crosstab_label(c: Column) -> Column:
    """A contingency-table label: the text itself, NULL shown as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def first_word(c: Column) -> Column:
    """The first run of Unicode letters in the lower-cased text ('' if none)."""
    return F.regexp_extract(F.lower(c), r"\p{L}+", 0)
