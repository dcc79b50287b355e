"""DataFrame-to-DataFrame operators for profiling categorical tables."""

from tableprofile.operators.association import (
    crosstab,
    crosstab_long,
    distinct_values,
    group_report_lines,
    group_values,
    null_coverage,
    one_to_many,
    report_order,
    write_group_report,
)
from tableprofile.operators.episodes import (
    assumed_chronic,
    chronic,
    except_values,
    open_counts_by_key,
    open_status,
    pseudo_chronic,
)
from tableprofile.operators.filters import (
    project,
    where_equals,
    where_in,
    where_in_table,
    where_not_null,
    where_null,
    where_zero,
)
from tableprofile.operators.frequency import (
    frequent_values,
    least_frequent,
    most_frequent,
    repeated_keys,
    sort_by_count,
    value_counts,
    with_position,
)
from tableprofile.operators.labels import label_variants, merge_label_variants
from tableprofile.operators.quality import (
    approx_profile_distinct,
    count_where,
    profile_distinct,
    profile_unwanted,
    quality_findings,
    value_kinds,
)

__all__ = [
    "approx_profile_distinct",
    "assumed_chronic",
    "chronic",
    "count_where",
    "crosstab",
    "crosstab_long",
    "distinct_values",
    "except_values",
    "frequent_values",
    "group_report_lines",
    "group_values",
    "label_variants",
    "least_frequent",
    "merge_label_variants",
    "most_frequent",
    "null_coverage",
    "one_to_many",
    "open_counts_by_key",
    "open_status",
    "profile_distinct",
    "profile_unwanted",
    "project",
    "pseudo_chronic",
    "quality_findings",
    "repeated_keys",
    "report_order",
    "where_in_table",
    "sort_by_count",
    "value_counts",
    "value_kinds",
    "where_equals",
    "where_in",
    "where_not_null",
    "where_null",
    "where_zero",
    "with_position",
    "write_group_report",
]
