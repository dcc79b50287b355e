"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id for every node that is not itself that id.

    ``edges`` has two long columns. Returns ``node``, ``component``. Alternating
    star steps (each node hands its neighbours to its smallest neighbour) need a
    number of steps logarithmic in the component sizes; minima are combined
    before they are shuffled, so a hub with most of the edges does no harm. Every
    step is written to the shared folder, so lost executors cost one step at most.
    """
    a, b = edges.columns
    now = saved(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "edges")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = mark
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large, "edges")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("m", F.explode(F.array("u", "v")).alias("u"))
        now = saved(small.select("u", F.col("m").alias("v")).where("u > v").distinct(), "edges")
