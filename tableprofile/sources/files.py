"""Writing results as CSV and text, and reading them back.

Every writer is a distributed Spark write: no result rows pass through the
driver. A sorted DataFrame is written as a folder of parts whose names follow
the sort order, so concatenating the parts by name gives the ordered file.
``single_file=True`` writes one part from one task and is meant only for
small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tableprofile.functions.expressions import col_ref
from tableprofile.session import new_work_dir

# CSV options that write what a spreadsheet export reads back unchanged: quotes
# are doubled inside quoted fields, and leading or trailing spaces are kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stands for NULL while a result is read, so that it differs from empty text.
NO_TEXT = "\x01"


def _single(df: DataFrame, order: list[Column] | None) -> DataFrame:
    one = df.repartition(1)
    return one.sortWithinPartitions(*order) if order else one


def write_table(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    label_col: str | None = None,
    order: list[Column] | None = None,
    observation: Observation | None = None,
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as CSV with a header row and no index column.

    ``label_col`` names a column of row labels that is written first under an
    empty header, as a profile indexed by column name is. ``order`` sorts the
    output; ``observation`` collects metrics (such as the row count) during the
    write itself, so no second pass is needed. An overwrite replaces partial
    output left by an earlier, interrupted run.
    """
    options = dict(CSV_WRITE_OPTIONS)
    if label_col is not None:
        rest = [c for c in df.columns if c != label_col]
        df = df.select(col_ref(label_col).alias(""), *[col_ref(c) for c in rest])
        # An empty header cell is written bare, as spreadsheet exports do.
        options["emptyValue"] = ""
    if single_file:
        df = _single(df, order)
    elif order:
        df = df.orderBy(*order)
    # Observe above the sort: the sort's sampling pass must not be counted.
    df = _observed(df, observation)
    df.write.mode(mode).options(**options).csv(path)
    return path


def _observed(df: DataFrame, observation: Observation | None) -> DataFrame:
    if observation is None:
        return df
    return df.observe(observation, F.count(F.lit(1)).alias("n_rows"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back, to compute it only once."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def csv_field(c: Column) -> Column:
    """Render text as one CSV field: quoted, with doubled quotes, only when needed."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when((text == "") | text.rlike('[",\\r\\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def write_list(
    df: DataFrame,
    path: str,
    column: str | None = None,
    order: list[Column] | None = None,
    observation: Observation | None = None,
    mode: str = "overwrite",
) -> str:
    """Write one column, one value per line, without a header; NULL is an empty line and empty text is `""`."""
    # Spark's CSV writer skips empty records, so the list is written as text
    # lines that are already CSV fields; a NULL becomes an empty line.
    column = column or df.columns[0]
    if order:
        df = df.orderBy(*order)
    out = _observed(df.select(csv_field(col_ref(column)).alias("value")), observation)
    out.write.mode(mode).text(path)
    return path


def write_lines(lines: DataFrame, path: str, order: list[Column], line_col: str = "line",
                observation: Observation | None = None, metric: Column | None = None,
                mode: str = "overwrite") -> str:
    """Write a text file of ``line_col``, one row per line, sorted by ``order``.

    ``observation`` records ``metric`` (by default the number of lines) while
    the file is written.
    """
    ordered = lines.orderBy(*order)
    if observation is not None:
        counted = F.count(F.lit(1)) if metric is None else metric
        ordered = ordered.observe(observation, counted.alias("n_rows"))
    (ordered.select(F.coalesce(col_ref(line_col), F.lit("")).alias("value"))
        .write.mode(mode).text(path))
    return path


def read_result(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back a CSV result written by :func:`write_table`, with a fixed schema.

    Text comes back as it was: an empty field is NULL, a quoted empty field is
    empty text, and quoted fields may span lines (each part is read by one task).
    """
    from tableprofile.sources.tables import CSV_READ_OPTIONS
    options = {**CSV_READ_OPTIONS, "multiLine": "true", "nullValue": NO_TEXT}
    return spark.read.options(**options).schema(schema).csv(path)


def read_list(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Read back a list written by :func:`write_list`; empty lines become NULL.

    A quoted value may span lines, so each part of the list is read whole.
    """
    fields = F.regexp_extract_all("value", F.lit(r'("(?:[^"]++|"")*+"|[^"\n][^\n]*+|)\n'), 1)
    field = F.col("field")
    unquoted = F.regexp_replace(F.expr("substring(field, 2, length(field) - 2)"), '""', '"')
    return spark.read.text(path, wholetext=True).select(F.explode(fields).alias("field")).select(
        F.when(field == "", F.lit(None).cast("string")).when(field.startswith('"'), unquoted).otherwise(field).alias(column))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a written text folder back as ``(line_no, line)`` in file order.

    Parts are ordered by file name and rows by their position within a part.
    Line numbers are assigned without moving the lines into one task: each
    block's line count is summed in a small table, and every block adds its
    starting offset to its own running position.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = blocks.select(
        "_file", "_block", "_first",
        (F.sum("_n").over(Window.orderBy("_file", "_block")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n"))
        .alias("_offset"),
    )
    return (raw.join(offsets, ["_file", "_block"])
            .select((F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line"))
