"""Label variants: the same category written with different case, spacing or
a trailing qualifier, such as 'Chest region', ' Chest region' and
'Chest region (body structure)'.

Both operators work on the frequency table of the label column, so the wide
input is reduced by one partial aggregate before anything else happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.functions.expressions import col_ref, first_word

# One or more trailing qualifiers in parentheses, such as ' (disorder)' or
# ' (body structure)', with the white space around them.
TRAILING_QUALIFIERS = r"(\s*\([^()]*\))+\s*$"


def label_variants(df: DataFrame, c: str, count_col: str = "count") -> DataFrame:
    """Labels of ``c`` that share a first word with another label, with counts.

    ``stem`` is the first run of letters of the lower-cased label; labels
    without letters (and NULL) are left out. Only stems shared by at least two
    distinct labels are listed. Nothing is merged.

    Labels per stem are counted with an aggregate and joined back, not with a
    window, so a stem shared by very many labels is never held in one task.
    """
    counts = (df.where(col_ref(c).isNotNull())
              .groupBy(col_ref(c).alias(c)).agg(F.count(F.lit(1)).alias(count_col))
              .withColumn("stem", first_word(col_ref(c)))
              .where(F.col("stem") != ""))
    shared = counts.groupBy("stem").agg(F.count(F.lit(1)).alias("_labels")).where(F.col("_labels") > 1)
    return counts.join(shared.select("stem"), "stem").select("stem", col_ref(c), count_col)


def label_key(c: Column) -> Column:
    """The comparison key of a label: lower case, runs of white space made one
    space, surrounding space and trailing parenthesised qualifiers removed.

    Removing a qualifier can expose another one; the pattern takes every
    trailing qualifier at once, so applying the key to its own result changes
    nothing (it is already stable). A label that is only a qualifier keeps it.
    """
    squeezed = F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))
    bare = F.trim(F.regexp_replace(squeezed, TRAILING_QUALIFIERS, ""))
    return F.when(bare == "", squeezed).otherwise(bare)


def merge_label_variants(df: DataFrame, c: str, count_col: str = "count") -> DataFrame:
    """Map every label of ``c`` to one canonical label per variant group.

    Labels with the same :func:`label_key` form a group; the canonical label is
    the group's most frequent original label (ties to the smallest text), so
    the choice follows the data rather than a hand-made list. Returns one row
    per distinct non-NULL label: ``label``, ``label_key``,
    ``canonical_label``, its ``count``, and ``n_variants`` in its group. NULL
    is never merged. Merging the merged labels again maps each to itself.

    Groups are summarised by an aggregate (``min_by`` over descending count,
    then label) and joined back, so no group is gathered into one task.
    """
    counts = (df.where(col_ref(c).isNotNull())
              .groupBy(col_ref(c).alias("label")).agg(F.count(F.lit(1)).alias(count_col))
              .withColumn("label_key", label_key(F.col("label"))))
    groups = counts.groupBy("label_key").agg(
        F.min_by("label", F.struct(-F.col(count_col), F.col("label"))).alias("canonical_label"),
        F.count(F.lit(1)).alias("n_variants"))
    return counts.join(groups, "label_key").select("label", "label_key", "canonical_label", count_col,
                                                   "n_variants")
