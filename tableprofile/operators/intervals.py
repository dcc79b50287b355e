"""Joining intervals of time, and counting at many points in time what came before.

Both work on slices of time first, so that a key with very many rows is spread
over tasks: what is left of each slice is one row, and only those meet per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.functions.expressions import col_ref

NO_END = 1 << 62


def merge_intervals(df: DataFrame, keys: Sequence[str], start: Column, stop: Column, gap: int = 0) -> DataFrame:
    """Join the intervals of each key that overlap or lie at most ``gap`` apart, directly or through others.

    ``start`` and ``stop`` are whole numbers, NULL ``stop`` means no end; no interval
    stops before it starts. Returns the keys, ``start``, ``stop`` and ``n``, the number of
    intervals joined. A long interval bridges whatever gaps follow while it lasts.

    Starts less than ``gap`` apart always belong together, so intervals are first added
    up per slice of that width; without a gap, where they start together.
    """
    width = max(gap, 1)
    names = [col_ref(k) for k in keys]
    per_slice = (df.select(*names, start.alias("start"), F.coalesce(stop, F.lit(NO_END)).alias("stop"))
                 .groupBy(*names, F.floor(F.col("start") / width).alias("_slice"))
                 .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.count(F.lit(1)).alias("n")))
    by_start = Window.partitionBy(*names).orderBy("start")
    latest = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") - latest <= gap, 0).otherwise(1)
    spans = per_slice.withColumn("_new", begins).withColumn("_span", F.sum("_new").over(by_start))
    return (spans.groupBy(*names, "_span")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n").alias("n"))
            .select(*names, "start", F.when(F.col("stop") < NO_END, F.col("stop")).alias("stop"), "n"))


def sums_before(events: DataFrame, points: DataFrame, keys: Sequence[str], slice_width: int) -> DataFrame:
    """For every row of ``points``, the ``total`` of its key's events with a smaller ``at``.

    ``events`` has the keys, ``at`` and ``value``, ``points`` the keys, ``at`` and any other
    columns, all of which are kept. No event meets a point one by one: both are sorted
    together, once within each slice of ``slice_width``, and slices add what earlier ones hold.
    """
    names, others = [col_ref(k) for k in keys], [f"_key{i}" for i in range(len(keys))]
    in_slice = F.floor(F.col("at") / slice_width).alias("_slice")
    nothing = F.lit(None).cast(points.select(F.struct("*")).schema[0].dataType)
    added = events.groupBy(*names, "at").agg(F.sum("value").alias("value"))
    both = added.select(*names, "at", in_slice, "value", F.lit(1).alias("_event"), nothing.alias("_row")).unionByName(
        points.select(*names, "at", in_slice, F.lit(0).cast("long").alias("value"), F.lit(0).alias("_event"), F.struct("*").alias("_row")))
    so_far = Window.partitionBy(*names, "_slice").orderBy("at", "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*others).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    slices = (both.groupBy(*names, "_slice").agg(F.sum("value")).toDF(*others, "_of", "_sum")
              .select(*others, "_of", F.sum("_sum").over(earlier).alias("_carried")))
    same = F.col("_slice") == F.col("_of")
    for name, other in zip(names, others):
        same &= name.eqNullSafe(F.col(other))
    within = both.withColumn("_within", F.sum("value").over(so_far)).where("_event = 0")
    return within.join(slices, same).select("_row.*", (F.col("_within") + F.coalesce("_carried", F.lit(0))).alias("total"))
