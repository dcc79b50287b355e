"""Gapless numbers within a key whose rows may fill many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.functions.expressions import col_ref
from tableprofile.session import new_work_dir


def number_within(df: DataFrame, key: str, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number the rows of each ``key`` 1, 2, 3 and so on in ``order``; NULL is a key.

    Rows are range-partitioned by key and order, so a very common key spreads
    over as many tasks as its rows need. They are written to the shared folder
    with the number of their range. Each range then counts its own rows of a
    key, and a key that continues from earlier ranges adds what those hold; that
    is at most one row per range, which is small enough to broadcast. Rows that
    tie in ``order`` are numbered in any order, but all are numbered.
    """
    spark, k = df.sparkSession, col_ref(key)
    path = new_work_dir(spark, "ranges")
    df.orderBy(k.asc_nulls_first(), *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    earlier = Window.partitionBy(k).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(k, "_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", k.alias("_key"), F.sum("_n").over(earlier).alias("_carried")).where("_carried > 0"))
    within = Window.partitionBy("_range", k).orderBy(*order)
    numbered = rows.withColumn("_at", F.row_number().over(within)).join(
        F.broadcast(carried), (rows["_range"] == carried["_range"]) & k.eqNullSafe(carried["_key"]), "left")
    return numbered.select(*map(col_ref, df.columns), (F.col("_at") + F.coalesce("_carried", F.lit(0))).alias(name))
