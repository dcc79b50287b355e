"""Passages that repeat across documents, found by compact windows.

Each document is a row of word-shingle hashes. For several scramblings of these
hashes, a Cartesian tree tells for every shingle the widest stretch in which it
is the smallest: all passages inside it that contain the shingle have the same
min-hash, so one compact window stands for all of them. Documents that share
windows in enough scramblings are compared shingle by shingle, which confirms
the passage and finds its ends.

The holders of a window are compared with the first of them, the document with
the smallest id, so a passage in thousands of documents costs one comparison
each. The first holder may have a short quote or a distant variant only. Holders
that it does not explain are therefore grouped again by what surrounds the
window, more closely each time, and every group has a first holder of its own.
The last groups share a whole passage word by word, which leaves none open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.arrays import mix, pieces, slices, utf8
from tableprofile.llm.shingles import shingles, words
from tableprofile.llm.storage import discard, saved

SCRAMBLES, AGREE = 4, 2
SALT = 0xA0761D6478BD642F
PLACE = np.uint64((1 << 26) - 1)       # low bits that hold a shingle's place while minima are taken


def compact_windows(values: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each scrambling: min-hash, text, and first, centre and last shingle of all windows of ``least`` or more shingles.

    Only the minima of stretches of exactly ``least`` shingles can be centres, and
    the next smaller shingle on either side is one of them, so the tree is built on these few.
    """
    n = len(values)
    blocks = -(-n // least)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(owner[:max(n - least + 1, 0)] == owner[least - 1:]) if n >= least else np.zeros(0, np.int64)
    for scramble in range(SCRAMBLES):
        keys = np.full((blocks + 1) * least, np.uint64(0xFFFFFFFFFFFFFFFF))
        hashes = mix(values + np.uint64((scramble + 1) * SALT % (1 << 64)))
        keys[:n] = hashes & ~PLACE | np.arange(n, dtype=np.uint64)
        table = keys.reshape(-1, least)
        upto = np.minimum.accumulate(table, axis=1).ravel()
        onward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(onward[inside], upto[inside + least - 1])
        is_centre = np.zeros(n, bool)
        is_centre[(lowest & PLACE).astype(np.int64)] = True
        centres = np.flatnonzero(is_centre)
        rank, place = keys[centres], np.concatenate([[-1], centres, [n]])
        before = place[smaller_before(rank)]
        after = place[len(rank) + 1 - smaller_before(rank[::-1])[::-1]]
        text = owner[centres]
        begin = offsets[text]
        yield (hashes[centres], text, np.maximum(before + 1 - begin, 0), centres - begin,
               np.minimum(after, offsets[text + 1]) - 1 - begin)


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each of several distinct values the place, from 1, of the last smaller one before it; 0 if there is none."""
    padded, found, left = np.append(np.uint64(0), values), np.arange(-1, len(values)), np.arange(1, len(values) + 1)
    while len(left):
        # All between a value and the place found so far are larger, so it can go on from what that place has found.
        left = left[(found[left] > 0) & (padded[found[left]] > padded[left])]
        found[left] = found[found[left]]
    return found[1:]


def surroundings(values: np.ndarray, size: int) -> np.ndarray:
    """For every shingle but the last ones, 16 bits of each of four min-hashes of the ``size`` shingles that begin there."""
    number = max(len(values) - size + 1, 0)
    out, blocks = np.zeros(number, np.uint64), -(-len(values) // size)
    for scramble in range(SCRAMBLES, SCRAMBLES + 4):
        keys = np.zeros(blocks * size, np.uint64)
        keys[:len(values)] = mix(values + np.uint64((scramble + 1) * SALT % (1 << 64)))
        table = keys.reshape(-1, size)
        upto = np.minimum.accumulate(table, axis=1).ravel()
        onward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(onward[:number], upto[size - 1:size - 1 + number])
        out = out << np.uint64(16) | lowest & np.uint64(0xFFFF)
    return out


def _windows(texts: DataFrame, width: int, least: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, some in pieces(batches):
            hashes, _, _, per_text = words(*utf8(some))
            values, offsets = shingles(hashes, per_text, width)
            for n, (key, text, first, centre, last) in enumerate(compact_windows(values, offsets, least)):
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array((key & ~np.uint64(7) | np.uint64(n)).view(np.int64)), "id": pa.array(ids.to_numpy()[text]),
                    "first": pa.array(first.astype(np.int32)), "centre": pa.array(centre.astype(np.int32)),
                    "last": pa.array(last.astype(np.int32)), "size": pa.array(np.diff(offsets)[text].astype(np.int32))})

    return texts.mapInArrow(emit, "key long, id long, first int, centre int, last int, size int")


def _with_places(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Shingles of texts, where each text's begin, and for every place listed beside a text its columns, text and id."""
    for batch in batches:
        at = 0
        for some in slices(batch.column(1)):
            hashes, _, _, per_text = words(*utf8(some))
            values, offsets = shingles(hashes, per_text, width)
            ids, places = (batch.column(i).slice(at, len(some)) for i in (0, 2))
            text = np.repeat(np.arange(len(some)), places.value_lengths().to_numpy())
            yield values, offsets, places.flatten(), text, ids.to_numpy()
            at += len(some)


def _surrounded(texts: DataFrame, windows: DataFrame, width: int, size: int) -> DataFrame:
    """The sides of ``windows`` inside their texts, ``begin`` to ``end``, with the surroundings ``around`` there."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, offsets, places, text, ids in _with_places(batches, width):
            around = surroundings(values, size).view(np.int64)
            for side, back in (("before", size - 1), ("after", 0)):
                inside = places.field(side).is_valid()
                some, owner = places.filter(inside), text[inside.to_numpy(zero_copy_only=False)]
                begin = some.field("centre").to_numpy() - np.int32(back)
                yield pa.RecordBatch.from_pydict({
                    "key": some.field("key"), "id": pa.array(ids[owner]), "first": some.field("first"), "centre": some.field("centre"),
                    "last": some.field("last"), "open": some.field(side), "begin": pa.array(begin),
                    "end": pa.array(begin + np.int32(size - 1)), "around": pa.array(around[offsets[owner] + begin])})

    places = windows.groupBy("id").agg(F.collect_list(F.struct("key", "first", "centre", "last", "before", "after")).alias("places"))
    return texts.join(places, "id").select("id", "text", "places").mapInArrow(
        emit, "key long, id long, first int, centre int, last int, open boolean, begin int, end int, around long")


def _whole_stretches(texts: DataFrame, windows: DataFrame, width: int, least: int) -> DataFrame:
    """Every stretch of ``least`` shingles around the centres of ``windows``, under a hash of all of it."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, offsets, places, text, ids in _with_places(batches, width):
            first, centre, last, is_open = (places.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            is_in = np.zeros((2, len(values) + 1), np.int64)
            for row, some in enumerate((is_open >= 0, is_open > 0)):
                np.add.at(is_in[row], (offsets[text] + np.maximum(first, centre - least + 1))[some], 1)
                np.add.at(is_in[row], (offsets[text] + np.minimum(centre, last - least + 1))[some] + 1, -1)
            wanted, asking = np.cumsum(is_in, axis=1) > 0
            start = np.flatnonzero(wanted)
            key = np.zeros(len(start), np.uint64)
            for i in range(least):
                key = mix(key + values[start + i])
            owner = np.searchsorted(offsets, start, "right") - 1
            place = (start - offsets[owner]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(key.view(np.int64)), "id": pa.array(ids[owner]), "first": pa.array(place), "centre": pa.array(place),
                "last": pa.array(place + np.int32(least - 1)), "open": pa.array(asking[start])})

    places = windows.groupBy("id").agg(F.collect_set(F.struct("first", "centre", "last", F.col("open").cast("int"))).alias("places"))
    return texts.join(places, "id").mapInArrow(emit, "key long, id long, first int, centre int, last int, open boolean")


def _stretch(width: int) -> Column:
    """Shingle hashes ``lo`` to ``hi`` of a text, eight bytes each."""

    @F.arrow_udf("binary")
    def shingle_stretch(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lo, hi in batches:
            out, at = [], 0
            for some in slices(texts):
                hashes, _, _, per_text = words(*utf8(some))
                values, offsets = shingles(hashes, per_text, width)
                for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    a, b = lo[at].as_py(), hi[at].as_py()
                    out.append(values[begin + a:min(begin + b + 1, end)].tobytes())
                    at += 1
            yield pa.array(out, pa.binary())

    return shingle_stretch("text", "lo", "hi")


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    def distinct(values: np.ndarray) -> int:
        values = np.sort(values)
        return int(np.count_nonzero(values[1:] != values[:-1])) + 1

    either = distinct(np.concatenate([a, b]))
    return (distinct(a) + distinct(b) - either) / either


def _best_sum(gain: np.ndarray) -> tuple[int, int]:
    """First and last place of the stretch with the highest sum."""
    total = np.concatenate([[0], np.cumsum(gain)])
    end = int((total - np.minimum.accumulate(total)).argmax())
    return end - int(total[:end + 1][::-1].argmin()), end - 1


def aligned_matches(a: np.ndarray, b: np.ndarray, mine: np.ndarray, theirs: np.ndarray, least: int,
                    similarity: float) -> list[tuple[int, int, float]]:
    """Passages of ``a`` along one alignment, in which shingle ``mine[k]`` of ``a`` is ``theirs[k]`` of ``b``.

    A match gains 1 - similarity; a shingle that only one side has loses similarity.
    The sum of a passage is then not negative if its Jaccard similarity is high
    enough, so the longest such stretch is taken, wherever its differences lie.
    """
    found, todo = [], [(0, len(mine))]
    while todo:
        begin, end = todo.pop()
        if end <= begin or mine[end - 1] - mine[begin] + 1 < least:
            continue
        i, j = mine[begin:end], theirs[begin:end]
        if i[-1] - i[0] == len(i) - 1 and (j - i == j[0] - i[0]).all():         # no difference anywhere
            found.append((int(i[0]), int(i[-1]), 1.0))
            continue
        lost = i[1:] - i[:-1] - 1 + np.maximum(j[1:] - j[:-1] - 1, 0)
        total = np.empty(len(i))
        total[0], total[1:] = 1 - similarity, 1 - similarity - similarity * lost
        total = np.cumsum(total)
        ahead = np.maximum.accumulate(total[::-1])[::-1]
        last = np.searchsorted(-ahead, -(total - (1 - similarity)) + 1e-9, "right") - 1
        p = int((i[last] - i).argmax())
        q = int(last[p])
        if i[q] - i[p] + 1 < least:
            continue
        # Loose ends, where less than half matches, are left out if enough remains.
        hit = np.full(i[q] - i[p] + 1, -1)
        hit[i[p:q + 1] - i[p]] = 1
        lo, hi = (int(np.searchsorted(i, i[p] + x)) for x in _best_sum(hit))
        for first, final in ((lo, hi), (p, q)):
            alike = _jaccard(a[i[first]:i[final] + 1], b[j[first:final + 1].min():j[first:final + 1].max() + 1])
            if i[final] - i[first] + 1 >= least and alike >= similarity:
                found.append((int(i[first]), int(i[final]), alike))
                todo += [(begin, begin + first), (begin + final + 1, end)]
                break
        else:
            middle = begin + (p + q + 1) // 2
            todo += [(begin, middle), (middle, end)]
    return found


def all_matches(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, float]]:
    """First and last shingle of all passages of ``a`` that ``b`` has as well, and their Jaccard similarity.

    The two are laid side by side at every shift at which several shingles match,
    and each shingle counts as matched by its nearest equal on the other side. So
    text that ``b`` repeats elsewhere does not count as part of the passage.
    """
    if min(len(a), len(b)) < least * similarity:
        return []
    values, code = np.unique(b, return_inverse=True)
    known = np.minimum(np.searchsorted(values, a), len(values) - 1)
    places = np.flatnonzero(values[known] == a)
    if len(places) < least * similarity:
        return []
    size = len(a) + len(b) + 4 * least                     # keeps places of different shingles apart
    spots, known = np.sort(code * 2 * size + np.arange(len(b)) + size), known[places] * 2 * size + size
    # Every passage has at least three of these sparse matches at about one shift.
    sparse = np.flatnonzero(places % 8 == 0)
    begin, end = np.searchsorted(spots, known[sparse]), np.searchsorted(spots, known[sparse] + len(b))
    anchor = np.repeat(places[sparse], end - begin)
    nth = np.arange(len(anchor)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)
    shift = spots[np.repeat(begin, end - begin) + nth] - np.repeat(known[sparse], end - begin) - anchor
    lane = np.concatenate([2 * (shift // least), 2 * ((shift + least // 2) // least) - 1])
    order = np.argsort(lane, kind="stable")
    lanes, first, count = np.unique(lane[order], return_index=True, return_counts=True)
    anchor = np.concatenate([anchor, anchor])[order]
    found, covered = [], np.zeros(len(a) + 1, np.int64)
    for n in np.argsort(-count, kind="stable"):
        if count[n] < 3:
            break
        # Nothing new can begin or end where a found passage reaches far enough to both sides.
        here = anchor[first[n]:first[n] + count[n]]
        lo, hi = np.maximum(here - least, 0), np.minimum(here + least, len(a))
        if (covered[hi] - covered[lo] == hi - lo).all():
            continue
        wanted = known + places + (int(lanes[n]) * least + least) // 2
        after = np.searchsorted(spots, wanted)
        right, left = spots[np.minimum(after, len(spots) - 1)], spots[np.maximum(after - 1, 0)]
        nearest = np.where(np.abs(right - wanted) < np.abs(left - wanted), right, left)
        near = np.abs(nearest - wanted) <= least
        i, j = places[near], (nearest - known)[near]
        # A single shingle out of line with both neighbours is a phrase from elsewhere.
        step = np.diff(j - i) != 0
        kept = ~(np.append(True, step) & np.append(step, True))
        fresh = aligned_matches(a, b, i[kept], j[kept], least, similarity)
        if fresh:
            found += fresh
            inside = np.diff(covered) > 0
            for begin, end, _ in fresh:
                inside[begin:end + 1] = True
            covered = np.concatenate([[0], np.cumsum(inside)])
    out, reach = [], -1
    for match in sorted(found, key=lambda m: (m[0], -m[1])):
        if match[1] > reach:                               # not inside another one
            out.append(match)
            reach = match[1]
    return out


def _held_by_several(windows: DataFrame) -> DataFrame:
    """The windows that more than one document has, with the smallest id ``lowest`` of their holders."""
    ids = windows.groupBy("key").agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    return windows.join(ids.where("lowest < highest").drop("highest"), "key")


def _place() -> Column:
    """The first holder of a group of windows and its place there."""
    return F.min(F.struct("id", "first", "centre", "last")).alias("o")


def _first_holders(windows: DataFrame) -> DataFrame:
    """The first holder ``o`` of every window that a later document has and nothing explains yet."""
    owners = windows.groupBy("key").agg(_place(), F.max(F.when(F.col("open"), F.col("id"))).alias("top")).where("o.id < top")
    return saved(owners.select("key", "o"), "owners")


def _shared(windows: DataFrame, owners: DataFrame) -> DataFrame:
    return (windows.join(owners, "key").where("open AND id > o.id")
            .select("id", F.col("o.id").alias("source"), F.col("key").bitwiseAND(7).alias("scramble"), "first", "last", "centre",
                    F.col("o.first").alias("from"), F.col("o.last").alias("to"), (F.col("centre") - F.col("o.centre")).alias("shift")))


def _agreeing(shared: DataFrame, step: int) -> DataFrame:
    """Where documents share windows of enough scramblings at about one distance."""
    # Windows of one passage keep their distance; neighbouring steps of the distance meet in one of two groups.
    # All rows of two documents are brought together first, since they become several times as many.
    lanes = shared.repartition("id", "source").withColumn("lane", F.explode(F.array(F.floor(F.col("shift") / step), F.floor(F.col("shift") / step + 0.5) + 0.5)))
    spots = lanes.withColumn("spot", F.explode(F.sequence(F.floor(F.col("first") / (4 * step)), F.floor(F.col("last") / (4 * step)))))
    return (spots.groupBy("id", "source", "lane", "spot")
            .agg(F.bit_count(F.bit_or(F.expr("shiftleft(1, int(scramble))"))).alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
                 F.min("from").alias("from"), F.max("to").alias("to")).where(F.col("n") >= AGREE))


def _confirmed(texts: DataFrame, places: DataFrame, width: int, least: int, similarity: float) -> DataFrame:
    """Passages (``first`` and ``last`` shingle) of the documents that share the given places."""
    pairs = saved(places.groupBy("id", "source").agg(F.min("first").alias("lo"), F.max("last").alias("hi"),
                                                     F.min("from").alias("slo"), F.max("to").alias("shi")), "pairs")
    asked = pairs.select("id", "lo", "hi").union(pairs.select("source", "slo", "shi"))
    asked = saved(asked.groupBy("id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")), "asked")
    parts = saved(texts.join(asked, "id").select("id", "lo", _stretch(width).alias("x")), "stretches")

    @F.arrow_udf("array<struct<first: int, last: int, similarity: double>>")
    def confirm(mine: pa.Array, theirs: pa.Array) -> pa.Array:
        found = [all_matches(*(np.frombuffer(x.as_buffer(), np.uint64) for x in two), least, similarity) for two in zip(mine, theirs)]
        match = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("similarity", pa.float64())])
        return pa.array([[dict(zip(("first", "last", "similarity"), m)) for m in ms] for ms in found], pa.list_(match))

    theirs = parts.select(F.col("id").alias("source"), F.col("x").alias("y"))
    found = pairs.select("id", "source").join(parts, "id").join(theirs, "source").withColumn("p", F.explode(confirm("x", "y")))
    found = saved(found.select("id", "source", (F.col("lo") + F.col("p.first")).alias("first"),
                               (F.col("lo") + F.col("p.last")).alias("last"), "p.similarity"), "found")
    discard(pairs, asked, parts)
    return found


def _explained(rows: DataFrame, found: DataFrame, begin: str, end: str) -> DataFrame:
    """``rows`` with ``explained``: whether one passage of ``found`` has all from ``begin`` to ``end``."""
    spans = found.groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    inside = F.exists("spans", lambda s: (s["first"] <= F.col(begin)) & (F.col(end) <= s["last"]))
    return rows.join(spans, "id", "left").withColumn("explained", F.coalesce(inside, F.lit(False))).drop("spans")


def _still_open(windows: DataFrame, owners: DataFrame, found: DataFrame) -> DataFrame:
    """The shared windows, ``open`` only where no passage found so far has all from ``begin`` to ``end``."""
    rows = _explained(windows.join(owners, "key"), found, "begin", "end")
    return rows.withColumn("open", F.col("open") & ~F.col("explained")).drop("explained")


def _unsettled(windows: DataFrame, found: DataFrame, reach: int) -> DataFrame:
    """The windows that some later holder has with a side that nothing explains yet.

    The sides ``before`` and ``after`` are the centre and ``reach`` shingles next to it.
    They are true unless one passage of ``found`` has all of them, and null outside the text.
    """
    centre = F.col("centre")
    spans = found.groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def is_open(begin: Column, end: Column) -> Column:
        explained = F.exists("spans", lambda s: (s["first"] <= begin) & (end <= s["last"]))
        return F.when((begin >= 0) & (end < F.col("size")), ~F.coalesce(explained, F.lit(False)))

    rows = windows.drop("open").join(spans, "id", "left").withColumns(
        {"before": is_open(centre - reach, centre), "after": is_open(centre, centre + reach)}).drop("spans", "size")
    rows = saved(rows.where("before IS NOT NULL OR after IS NOT NULL"), "sides")
    asked = rows.where("id > lowest AND (before OR after)").select("key").distinct()
    left = rows.join(asked, "key", "left_semi").drop("lowest")
    left = saved(left, "unsettled")
    discard(rows)
    return left


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                      least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document (smaller id) has as well.

    Two passages are the same if their shingles of ``width`` words have a Jaccard
    similarity of at least ``similarity``. Returns the id, ``first_word`` and
    ``last_word`` (from 0), ``source_id`` and ``similarity``; a document may have several
    rows, and they may overlap. Null, empty and short texts have none. Ids must be
    distinct integers; other columns are ignored.
    """
    least = least_words - width + 1
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).cast("string").alias("text"))
    stored = saved(_windows(texts, width, least), "windows")
    windows = saved(_held_by_several(stored).withColumn("open", F.lit(True)), "windows")
    discard(stored)
    owners = saved(windows.where("id = lowest").groupBy("key").agg(_place()), "owners")
    found = _confirmed(texts, _agreeing(_shared(windows, owners), least), width, least, similarity)
    unsettled = _unsettled(windows, found, least // 2 - 1)
    discard(windows, owners)
    used = [unsettled]
    windows = _surrounded(texts, unsettled, width, least // 2)
    for bits in (32, 64, None):
        if bits:
            windows = windows.withColumn("key", F.xxhash64("key", F.shiftrightunsigned("around", 64 - bits)))
        else:
            windows = _whole_stretches(texts, windows, width, least)
        windows = saved(windows, "windows")
        discard(*used)
        owners = _first_holders(windows)
        used = [windows, owners]
        if owners.isEmpty():
            break
        fresh = _confirmed(texts, _shared(windows, owners), width, least, similarity)
        more = _explained(fresh, found, "first", "last").where("NOT explained").select(*found.columns)
        earlier, found = found, saved(found.union(more), "found")
        discard(fresh, earlier)
        if bits:
            # All later holders have been compared with the first one, so another one comes first next time.
            windows = _still_open(windows, owners, found).where("id > o.id").drop("o")
    discard(*used)
    return (found.select(F.col("id").alias(id_column), F.col("first").alias("first_word"),
                                    (F.col("last") + width - 1).alias("last_word"), F.col("source").alias("source_id"), "similarity"))


def without_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the given word ranges cut out of the text; other columns stay as they are."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), ranges.to_pylist()):
            data = (text or "").encode()
            _, starts, ends, _ = words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
            kept, at = [], 0
            for span in sorted(spans or [], key=lambda s: s["first_word"]):
                begin, end = int(starts[span["first_word"]]), int(ends[span["last_word"]])
                if begin > at:
                    kept.append(data[at:begin])
                at = max(at, end)
            out.append(b"".join([*kept, data[at:]]).decode())
        return pa.array(out, pa.string())

    spans = passages.groupBy(F.col(id_column).alias("_id")).agg(F.collect_list(F.struct("first_word", "last_word")).alias("_spans"))
    both = docs.join(spans, F.col(id_column) == F.col("_id"), "left")
    text = F.when(F.col("_spans").isNotNull(), cut(text_column, "_spans")).otherwise(F.col(text_column))
    return both.withColumn(text_column, text).select(*docs.columns)
