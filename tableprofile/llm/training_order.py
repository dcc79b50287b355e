"""Token files in training order.

Documents are packed into sequences of equal length. A keyed Feistel network,
walked until it lands inside the range, permutes the sequence numbers: every
sequence gets its own slot, and any slot can be computed without a table. Slots
are dealt over shards by range and written one after the other with a fixed
stride, so training reads files from start to end and can resume at any slot.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.llm.arrays import mix
from tableprofile.llm.storage import saved

ROUNDS = 6
RUNS = 3                     # shards are written in this many runs, so that only a part of all tokens is shuffled at a time


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 .. ``size`` - 1 that depends on ``key`` alone, applied to some of its numbers."""
    half = np.uint64(max(1, -(-int(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, left = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(left):
        high, low = out[left] >> half, out[left] & mask
        for i in range(ROUNDS):
            high, low = low, high ^ mix(low + np.uint64((key * ROUNDS + i) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask
        out[left] = high << half | low
        left = left[out[left] >= size]
    return out.astype(np.int64)


def pack_sequences(tokens: DataFrame, length: int, end_token: int, wide: bool) -> DataFrame:
    """Join the texts of each partition, with ``end_token`` after each, and cut them into equal sequences.

    The last sequence of a partition is filled up with ``end_token``.
    """
    kind = np.uint32 if wide else np.uint16

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        rest, rest_ids = np.zeros(0, kind), np.zeros(0, np.int64)

        def cut(whole: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
            count = len(whole) // length
            rows = whole[:count * length].reshape(count, length)
            new = np.diff(ids[:count * length].reshape(count, length), axis=1, prepend=-1 << 62) != 0
            offsets = np.concatenate([[0], np.cumsum(new.sum(1))]).astype(np.int32)
            docs = pa.ListArray.from_arrays(offsets, pa.array(ids[:count * length][new.ravel()]))
            return pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(count, part)), "row": pa.array(np.arange(row, row + count)), "doc_ids": docs,
                "tokens": pa.array([r.tobytes() for r in rows], pa.binary())})

        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                lists = some.column(1)
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.cumsum(sizes + 1)
                flat = np.full(int(ends[-1]), end_token, kind)
                text = np.ones(len(flat), bool)
                text[ends - 1] = False
                flat[text] = lists.flatten().to_numpy(zero_copy_only=False)
                rest = np.concatenate([rest, flat])
                rest_ids = np.concatenate([rest_ids, np.repeat(some.column(0).to_numpy(zero_copy_only=False), sizes + 1)])
                if len(rest) >= length:
                    out = cut(rest, rest_ids)
                    yield out
                    row += len(out)
                    rest, rest_ids = rest[len(out) * length:], rest_ids[len(out) * length:]
        if len(rest):
            missing = length - len(rest)
            yield cut(np.append(rest, np.full(missing, end_token, kind)), np.append(rest_ids, np.full(missing, rest_ids[-1])))

    return tokens.mapInArrow(pack, "part long, row long, doc_ids array<long>, tokens binary")


def write_in_training_order(tokens: DataFrame, folder: str, end_token: int, vocabulary_size: int, key: int = 0,
                            length: int = 2048, shard_rows: int = 4096, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Write all texts as token files under ``folder``; ``tokens`` has an id (long) and an array of token ids.

    Token ids take two bytes each, or four if the vocabulary needs them. Slot ``s``
    is at byte ``(s % shard_rows) * length * bytes`` of file ``shard-<s // shard_rows>``. Returns one row
    per sequence: ``slot``, ``shard``, ``offset`` and the ``doc_ids`` it holds. Null and empty
    texts are a single end token. A shard appears under its name only once it is
    complete, so a task that runs again replaces it with the same bytes.
    """
    wide = vocabulary_size > 1 << 16
    stride = length * (4 if wide else 2)
    packed = saved(pack_sequences(tokens.select(id_column, ids_column), length, end_token, wide), "sequences")
    parts = packed.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = saved(parts.select("part", before.alias("before"), "n"), "parts")      # one row per input partition
    size = parts.agg(F.sum("n")).first()[0] or 0

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(), size, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        now, out, draft = -1, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(draft, f"{root}/shard-{now:08d}")

        for batch in batches:
            shards = batch.column(1).to_numpy()
            for shard in np.unique(shards).tolist():
                if shard != now:
                    finish()
                    now, draft = shard, f"{root}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(draft)
                a, b = np.searchsorted(shards, [shard, shard + 1])
                out.write(b"".join(batch.column(3).slice(a, b - a).to_pylist()))
            yield batch.drop_columns(["tokens"])
        finish()

    placed = (packed.join(F.broadcast(parts), "part").withColumn("slot", slot(F.col("before") + F.col("row")))
              .select("slot", F.floor(F.col("slot") / shard_rows).alias("shard"), "doc_ids", "tokens"))
    shards = -(-size // shard_rows)
    bounds = [shards * run // RUNS for run in range(RUNS + 1)]
    slots = [saved(placed.where(F.col("shard").between(first, end - 1)).repartition("shard").sortWithinPartitions("slot")
                   .mapInArrow(write, "slot long, shard long, doc_ids array<long>"), "slots")
             for first, end in zip(bounds, bounds[1:]) if first < end or end == shards]
    return reduce(DataFrame.union, slots).select("slot", "shard", (F.col("slot") % shard_rows * stride).alias("offset"), "doc_ids")


def read_slots(folder: str, first: int, count: int, length: int = 2048, shard_rows: int = 4096, wide: bool = False) -> np.ndarray:
    """Token ids of consecutive slots, read from the files that hold them; fewer rows at the end."""
    store, root = fs.FileSystem.from_uri(folder)
    kind, rows = np.dtype(np.uint32 if wide else np.uint16), []
    while count > 0:
        shard, at = divmod(first, shard_rows)
        if store.get_file_info(f"{root}/shard-{shard:08d}").type == fs.FileType.NotFound:
            break
        take = min(count, shard_rows - at)
        with store.open_input_file(f"{root}/shard-{shard:08d}") as f:
            f.seek(at * length * kind.itemsize)
            rows.append(np.frombuffer(f.read(take * length * kind.itemsize), kind).reshape(-1, length))
        first, count = first + take, count - take
    return np.concatenate(rows) if rows else np.zeros((0, length), kind)
