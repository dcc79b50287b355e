"""Intermediate tables and files that every executor can reach."""

from __future__ import annotations

import json
import uuid
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tableprofile.session import checkpoint_root, new_work_dir

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()     # where each table of saved() lies


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors, and lets Spark know the size
    of the table when it plans later joins. Its shuffle files, which nothing
    needs any more, are deleted at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(DELETE_SHUFFLES, "false")
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`saved` returned; nothing may read them any more."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def share_arrays(spark: SparkSession, arrays: dict[str, np.ndarray], purpose: str) -> str:
    """Write arrays into one file, hand it to every executor and return its name there.

    The file is a JSON header line followed by the raw arrays, so that
    :func:`map_arrays` can memory-map it: all workers of a machine share one copy.
    """
    header, offset, parts = {}, 0, []
    for name, a in arrays.items():
        a = np.ascontiguousarray(a)
        header[name] = [a.dtype.str, list(a.shape), offset]
        padding = -a.nbytes % 64
        parts += [a.tobytes(), b"\0" * padding]
        offset += a.nbytes + padding
    head = json.dumps(header).encode()
    head += b" " * (-(len(head) + 1) % 64) + b"\n"
    name = f"{purpose}-{uuid.uuid4().hex}.bin"
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/tableprofile/{name}")
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    for part in [head, *parts]:
        for at in range(0, len(part), 1 << 22):
            out.write(bytearray(part[at:at + (1 << 22)]))
    out.close()
    sc.addFile(path.toString())
    return name


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file written by :func:`share_arrays`, memory-mapped read-only."""
    with open(path, "rb") as f:
        head = f.readline()
    data = np.memmap(path, np.uint8, "r", len(head))
    out = {}
    for name, (dtype, shape, offset) in json.loads(head).items():
        size = int(np.prod(shape)) * np.dtype(dtype).itemsize
        out[name] = data[offset:offset + size].view(dtype).reshape(shape)
    return out
