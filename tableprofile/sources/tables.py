"""Reading record tables.

Tables arrive as CSV exports (every field text, an empty field NULL) or as
Parquet files of the same text columns. Both readers return a DataFrame whose
columns are all nullable strings, in file order; extra columns are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableprofile.functions.expressions import col_ref

# The nine record tables of the health-record catalog, in the order it runs them.
RECORD_TABLES = (
    "allergies",
    "careplans",
    "conditions",
    "encounters",
    "imaging_studies",
    "immunizations",
    "medications",
    "observations",
    "procedures",
)

# CSV options that read quoted fields the way a spreadsheet export writes them:
# a doubled quote inside quotes is one quote, and padding spaces are data.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _format_of(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    if lowered.endswith(".txt"):
        return "text"
    for fmt in ("orc", "json"):
        if lowered.endswith("." + fmt):
            return fmt
    return "parquet"


def text_columns(df: DataFrame) -> DataFrame:
    """Cast every non-string column to string, keeping names and order."""
    if all(isinstance(f.dataType, T.StringType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            col_ref(f.name) if isinstance(f.dataType, T.StringType)
            else col_ref(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    fmt: str | None = None,
    as_text: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read one table; CSV keeps every column as text, no types are inferred.

    ``schema`` fixes the columns when reading back an earlier result. ``fmt``
    is 'csv', 'parquet', or another Spark source such as 'orc' or 'json'
    (whose typed columns are cast to text); it is guessed from the path when
    left out.
    ``multiline`` lets quoted CSV fields span lines (free-text notes); Spark
    then reads each file in one task, so use it only for exports that need it.
    """
    fmt = fmt or _format_of(path)
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if multiline:
            reader = reader.option("multiLine", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.format(fmt).load(path)
    return text_columns(df) if as_text else df


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.{fmt}")


def load_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with every column as text."""
    return read_table(spark, table_path(tables_dir, name, fmt), fmt=fmt)


def require_columns(df: DataFrame, table: str, columns) -> DataFrame:
    """Fail, naming the table, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks column(s) {', '.join(missing)}; it has {', '.join(df.columns)}")
    return df
