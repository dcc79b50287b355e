"""How text filters interact, kept current while document files arrive.

Every file is read once, as part of a micro-batch. What a text fails by itself
becomes a mask of bits. Whether it is a copy depends on all files, so a keyed state
remembers the smallest id of every text: when a smaller one arrives, the counters
lose the earlier document as an original and gain it as a copy. The counters per
part and mask then answer for every order of the filters.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tableprofile.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: The filter that removes copies, and what a text fails by itself.
COPIES = "E"
FAILURES = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "text RLIKE '[#$%&*|]'",
}
COUNTED = ["part", "good", "toxic"]
CHANGES = "part string, good boolean, toxic boolean, mask int, n long"
#: A document that has no id counts as later than all others.
LAST = (1 << 63) - 1


def bit(name: str) -> int:
    return 1 << [*FAILURES, COPIES].index(name)


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a digest of the text and the ``mask`` of what it fails by itself."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
    measured = words.select("doc_id", "part", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
                            F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"), F.length("text").alias("n_chars"))
    mask = sum((F.when(F.expr(test), bit(name)).otherwise(0) for name, test in FAILURES.items()), F.lit(0))
    return measured.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), "part", F.unhex(F.sha2("text", 256)).alias("copy_of"), mask.alias("mask"))


def combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the copies of a text within each batch: those with its smallest id, and the others."""
    for rows in frames:
        first = rows["doc_id"] == rows.groupby("copy_of")["doc_id"].transform("min")
        yield (rows.assign(first=first).groupby([*COUNTED, "mask", "bucket", "copy_of", "first"], sort=False)
               .agg(doc_id=("doc_id", "min"), n=("n", "sum")).reset_index()[rows.columns])


def settled(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters from new documents, given the smallest id of each text so far."""
    texts = pickle.loads(state.get[0]) if state.exists else {}
    changes, copy = Counter(), bit(COPIES)
    for rows in frames:
        for text, doc_id, mask, n, *counted in rows[["copy_of", "doc_id", "mask", "n", *COUNTED]].itertuples(index=False, name=None):
            least, holders = texts.get(text, (None, {}))
            who = tuple(counted)
            if least is None or doc_id < least:
                for other, m in holders.items():
                    changes[*other, mask] -= m
                    changes[*other, mask | copy] += m
                texts[text] = doc_id, {who: n}
            elif doc_id == least:
                holders[who] = holders.get(who, 0) + n
            changes[*who, mask if least is None or doc_id <= least else mask | copy] += n
    state.update((pickle.dumps(texts),))
    yield pd.DataFrame([(*k, n) for k, n in changes.items() if n], columns=[*COUNTED, "mask", "n"])


def running_failures(spark: SparkSession, source: str, labels: DataFrame, work_dir: str, buckets: int,
                     files_per_batch: int = 100) -> DataFrame:
    """Documents per ``part``, label and ``mask`` of failures, over all files of ``source`` (a folder or a pattern) so far.

    ``labels`` has ``doc_id``, ``good`` and ``toxic``. Calling again with the same
    ``work_dir`` takes up new files only; a batch that is run again replaces its own
    changes. The state keeps texts in ``buckets`` groups, a number that must stay the same for a
    ``work_dir``: a few hundred texts in each keep both Python's calls and each group's state small.
    """
    known = saved(labels.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic")), "labels")
    docs = (spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_per_batch).parquet(source))
    rows = (failures(docs).join(known, "doc_id", "left")
            .select("doc_id", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")], "mask", "copy_of",
                    (F.crc32("copy_of") % buckets).alias("bucket"), F.lit(1).cast("long").alias("n")))
    changes = (rows.mapInPandas(combined, rows.schema).groupBy("bucket")
               .applyInPandasWithState(settled, CHANGES, "texts binary", "update", GroupStateTimeout.NoTimeout))
    out = f"{work_dir}/changes"
    spark.createDataFrame([], CHANGES).write.mode("ignore").parquet(f"{out}/start")

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*COUNTED, "mask").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{out}/{batch_id}")

    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/checkpoint")
     .foreachBatch(record).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(CHANGES).parquet(f"{out}/*").groupBy(*COUNTED, "mask").agg(F.sum("n").alias("n")).where("n > 0")


def filter_orders(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per ``part``.

    For any set of filters, the documents that pass all of them are those whose mask
    shares no bit with the set. Every count follows from these sums.
    """
    names = [*FAILURES, COPIES]

    def passing(where: str) -> Column:
        return F.array(*[F.sum(F.expr(f"CASE WHEN mask & {s} = 0 AND {where} THEN n ELSE 0 END")) for s in range(1 << len(names))])

    sums = counters.groupBy("part").agg(passing("true").alias("all"), passing("good").alias("good"), passing("toxic").alias("toxic"))
    orders = F.explode(F.lit(["".join(p) for p in permutations(names)])).alias("filter_order")
    steps = sums.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
    applied = [F.when(F.instr("filter_order", n) < F.col("step"), bit(n)).otherwise(0) for n in names]
    own = sum((F.when(F.instr("filter_order", n) == F.col("step"), bit(n)).otherwise(0) for n in names), F.lit(0))
    everything = (1 << len(names)) - 1
    at = steps.withColumn("before", sum(applied, F.lit(0))).withColumn("own", own).withColumn("after", F.col("before") + F.col("own"))

    def lost(which: str) -> Column:
        return F.col(which)[F.col("before")] - F.col(which)[F.col("after")]

    result = at.select(
        "part", "filter_order", "step", "own", F.col("all")[F.col("after")].alias("kept"), lost("all").alias("removed"),
        (F.col("all")[0] - F.col("all")[F.col("own")] - lost("all")).alias("redundant"),
        (F.col("all")[everything - F.col("own")] - F.col("all")[everything]).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"))
    return result.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
