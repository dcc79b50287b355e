"""Keep analyses current while table files arrive, with Structured Streaming.

Each analysis reads a landing folder as a file stream, keeps its running
counts in Spark's checkpointed state store (a streaming aggregation in update
mode), and after every micro-batch upserts the changed rows into a result
table. A restart with the same work folder resumes from the last committed
batch: the source offsets and the state come back from the checkpoint, and a
batch that is run again overwrites only its own slice of the result table, so
no row is counted twice.

The result table is an append-only change log partitioned by ``batch_id``;
the current result is the latest row of every key. A batch is written with
dynamic partition overwrite, which replaces that batch's slice atomically.
No watermark is set: rows are never dropped for lateness, and the state holds
one row per key (a condition, a class, a day and class), whose number grows
with the key space, not with the data.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprofile.functions.expressions import col_ref, count_true
from tableprofile.operators.episodes import status_of
from tableprofile.operators.quality import PROFILE_COUNTERS, unwanted_tests


def text_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """The schema of files already in the landing folder, every column as text."""
    fields = spark.read.parquet(sample_path).schema.fields
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in fields])


def read_arrivals(spark: SparkSession, source: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files matching ``source`` (a folder or a glob),
    taken in arrival order, ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return stream.select(*[col_ref(f.name).cast("string").alias(f.name) for f in schema.fields])


class UpsertLog:
    """A result table kept as a log of upserted rows, one partition per batch.

    A batch normally writes only its changed rows. After ``snapshot_every``
    batches the next one writes the whole current table into a new folder,
    ``since=<batch>``, and later batches join it there. Only the latest folder
    is read or listed, so reading stays bounded by the number of keys plus the
    changes since that snapshot, however long the stream runs. Earlier folders
    remain as history; all but the last two can be deleted.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType, snapshot_every: int = 16):
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = max(1, snapshot_every)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*[col_ref(k) for k in self.keys]).agg(
            F.max_by(F.struct(*[col_ref(v) for v in values]), "batch_id").alias("_row"))
        return latest.select(*[col_ref(f.name) if f.name in self.keys else F.col("_row." + f.name).alias(f.name)
                               for f in self.schema.fields])

    def _folder(self, start: int) -> str:
        return os.path.join(self.path, f"since={start}")

    def _last_start(self, spark: SparkSession, below: float = float("inf")) -> int | None:
        """First batch of the latest folder that starts before batch ``below`` and has that batch in place."""
        path = spark._jvm.org.apache.hadoop.fs.Path
        store = path(self.path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        folders = store.globStatus(path(self._folder("*"))) or []
        starts = [int(f.getPath().getName().removeprefix("since=")) for f in folders]
        return next((s for s in sorted(starts, reverse=True)
                     if s < below and store.exists(path(self._folder(s), f"batch_id={s}"))), None)

    def _rows(self, spark: SparkSession, start: int) -> DataFrame:
        """Logged rows from the snapshot at batch ``start`` onwards."""
        fields = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        return spark.read.schema(fields).parquet(self._folder(start))

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Record one batch; running it again replaces what it wrote before."""
        rows = changed.select(*map(col_ref, self.schema.fieldNames()), F.lit(batch_id).cast("long").alias("batch_id"))
        start = self._last_start(changed.sparkSession, below=batch_id)
        if start is None:
            start = batch_id
        elif batch_id - start >= self.snapshot_every:
            merged = self._rows(changed.sparkSession, start).where(F.col("batch_id") < batch_id).unionByName(rows)
            rows = self._latest(merged).withColumn("batch_id", F.lit(batch_id).cast("long"))
            start = batch_id
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id")
         .parquet(self._folder(start)))

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key; an empty table before the first batch."""
        start = self._last_start(spark)
        if start is None:
            return spark.createDataFrame([], self.schema)
        return self._latest(self._rows(spark, start))


def run_until_caught_up(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
) -> None:
    """Process everything that has arrived, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _paths(work_dir: str) -> tuple[str, str]:
    return os.path.join(work_dir, "checkpoint"), os.path.join(work_dir, "result")


def running_value_counts(spark: SparkSession, source: str, column: str, work_dir: str,
                         schema: T.StructType, files_per_batch: int | None = None,
                         snapshot_every: int = 16) -> DataFrame:
    """Running row counts per value of ``column`` (NULL a value) over all
    files received; the final result equals the batch frequency table."""
    checkpoint, result = _paths(work_dir)
    log = UpsertLog(result, [column], T.StructType([
        T.StructField(column, T.StringType()), T.StructField("count", T.LongType())]), snapshot_every)
    counts = read_arrivals(spark, source, schema, files_per_batch).groupBy(col_ref(column)).agg(
        F.count(F.lit(1)).alias("count"))
    run_until_caught_up(counts, log.write, checkpoint)
    return log.current(spark)


def running_profile(spark: SparkSession, source: str, work_dir: str, schema: T.StructType,
                    files_per_batch: int | None = None, snapshot_every: int = 16) -> DataFrame:
    """The NULL / 'NaN' / '?' / zero profile of every column over all files
    received, kept as one row per column."""
    checkpoint, result = _paths(work_dir)
    out_schema = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("column_name", T.StringType())]
                              + [T.StructField(k, T.LongType()) for k in PROFILE_COUNTERS])
    log = UpsertLog(result, ["column_name"], out_schema, snapshot_every)
    names = schema.fieldNames()
    stream = read_arrivals(spark, source, schema, files_per_batch)
    aggs = []
    for i, c in enumerate(names):
        tests = unwanted_tests(stream, c)
        aggs += [count_true(t).alias(f"_{i}_{k}") for t, k in zip(tests, PROFILE_COUNTERS)]
    totals = stream.agg(*aggs)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                     *[F.col(f"_{i}_{k}").alias(k) for k in PROFILE_COUNTERS])
            for i, c in enumerate(names)])))
        log.write(rows, batch_id)

    run_until_caught_up(totals, upsert, checkpoint)
    return log.current(spark).orderBy("pos").drop("pos")


def running_open_status(spark: SparkSession, source: str, key: str, work_dir: str, schema: T.StructType,
                        stop: str = "STOP", files_per_batch: int | None = None,
                        snapshot_every: int = 16) -> DataFrame:
    """Open and ended row counts, and the chronic status, of every value of
    ``key``, upserted after each batch; final rows equal the batch result."""
    checkpoint, result = _paths(work_dir)
    log = UpsertLog(result, [key], T.StructType([
        T.StructField(key, T.StringType()), T.StructField("n_open", T.LongType()),
        T.StructField("n_closed", T.LongType()), T.StructField("status", T.StringType())]), snapshot_every)
    counts = read_arrivals(spark, source, schema, files_per_batch).groupBy(col_ref(key)).agg(
        count_true(col_ref(stop).isNull()).alias("n_open"), F.count(col_ref(stop)).alias("n_closed"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.withColumn("status", status_of(key)), batch_id)

    run_until_caught_up(counts, upsert, checkpoint)
    return log.current(spark)


def day_of(timestamp_text: Column) -> Column:
    """The calendar day of a 'YYYY-MM-DDTHH:MM:SSZ' timestamp: its first ten characters."""
    return F.substring(timestamp_text, 1, 10)


def running_daily_counts(spark: SparkSession, source: str, time_col: str, group: str, work_dir: str,
                         schema: T.StructType, files_per_batch: int | None = None,
                         snapshot_every: int = 16) -> DataFrame:
    """Rows per calendar day and ``group`` over all files received. A late
    row updates its own (earlier) day; nothing is dropped."""
    checkpoint, result = _paths(work_dir)
    log = UpsertLog(result, ["day", group], T.StructType([
        T.StructField("day", T.StringType()), T.StructField(group, T.StringType()),
        T.StructField("count", T.LongType())]), snapshot_every)
    counts = read_arrivals(spark, source, schema, files_per_batch).groupBy(
        day_of(col_ref(time_col)).alias("day"), col_ref(group)).agg(F.count(F.lit(1)).alias("count"))
    run_until_caught_up(counts, log.write, checkpoint)
    return log.current(spark)


def running_latest(spark: SparkSession, source: str, keys: Sequence[str], time_col: str, values: Sequence[str], usable: Column,
                   work_dir: str, schema: T.StructType, files_per_batch: int | None = None, snapshot_every: int = 16) -> DataFrame:
    """The row with the greatest ``time_col`` of every combination of ``keys``, over all ``usable`` rows received.

    Rows of the same time go by ``values`` from left to right, the greatest first and NULL
    last. The greatest of all rows is the same in whatever order they arrive, so a late or
    repeated row changes nothing unless it is the greatest.
    """
    checkpoint, result = _paths(work_dir)
    columns = [time_col, *values]
    log = UpsertLog(result, keys, T.StructType([T.StructField(c, T.StringType()) for c in [*keys, *columns]]), snapshot_every)
    latest = (read_arrivals(spark, source, schema, files_per_batch).where(usable).groupBy(*map(col_ref, keys))
              .agg(F.max(F.struct(*map(col_ref, columns))).alias("_latest")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(*map(col_ref, keys), "_latest.*"), batch_id)

    run_until_caught_up(latest, upsert, checkpoint)
    return log.current(spark)
