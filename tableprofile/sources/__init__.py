"""Reading record tables and writing results (CSV, lists and text reports)."""

from tableprofile.sources.files import (
    read_lines,
    read_list,
    read_result,
    write_lines,
    write_list,
    write_table,
)
from tableprofile.sources.tables import (
    RECORD_TABLES,
    load_table,
    read_table,
    require_columns,
    table_path,
    text_columns,
)

__all__ = [
    "RECORD_TABLES",
    "load_table",
    "read_lines",
    "read_list",
    "read_result",
    "read_table",
    "require_columns",
    "table_path",
    "text_columns",
    "write_lines",
    "write_list",
    "write_table",
]
