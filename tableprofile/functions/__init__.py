"""Scalar column expressions: zero and placeholder tests, labels, quoting."""

from tableprofile.functions.expressions import (
    COMPAT_ZERO_PATTERN,
    NAN_TEXT,
    NUMBER_PATTERN,
    QUESTION_TEXT,
    ZERO_PATTERN,
    as_text,
    col_ref,
    count_true,
    crosstab_label,
    first_word,
    group_label,
    is_number,
    is_text,
    is_zero,
    quote_name,
    value_label,
)

__all__ = [
    "COMPAT_ZERO_PATTERN",
    "NAN_TEXT",
    "NUMBER_PATTERN",
    "QUESTION_TEXT",
    "ZERO_PATTERN",
    "as_text",
    "col_ref",
    "count_true",
    "crosstab_label",
    "first_word",
    "group_label",
    "is_number",
    "is_text",
    "is_zero",
    "quote_name",
    "value_label",
]
