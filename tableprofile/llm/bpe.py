"""Byte-level BPE encoding and decoding of whole texts.

A first pass over all texts counts their words; the most frequent ones are
compiled, with their token ids, into a minimal acyclic transducer
(:mod:`tableprofile.llm.lexicon`) that workers memory-map. Encoding then looks up every word
in the automaton and merges only the unseen ones, by the vocabulary's merge
ranks. The lexicon affects speed, never the ids.

The vocabulary is a ``tokenizers`` JSON file with a byte-level pre-tokenizer.
Special tokens written in a text become their ids, as that library does by
default. A null text counts as empty and gives no ids.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.arrays import build_table, look_up, mix, ragged, slices
from tableprofile.llm.lexicon import compile_words, word_numbers
from tableprofile.llm.storage import map_arrays, share_arrays

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
NONE = np.int64(0x7FFFFFFFFFFFFFFF)
LONG_WORD = 128           # longer words are merged one at a time with a heap
RARE = 2e-6               # words with a smaller share of a partition are not offered to the lexicon


def character_classes() -> np.ndarray:
    """Letter, number, other or white space for every code point, as the pre-tokenizer splits them.

    Neighbouring code points of one class form one piece, so that only the first
    of each piece is tested: it is of the class whose representative it stays
    together with. Planes 4 to 16 hold neither letters, numbers nor white space.
    """
    from tokenizers import pre_tokenizers
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    points = np.array([p for p in range(0x40000) if p != 0x20 and not 0xD800 <= p < 0xE000])
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[0x20] = SPACE
    for at in range(0, len(points), 1 << 12):      # all at once would take 100 MB
        some = points[at:at + (1 << 12)]
        for _, (a, b) in split("".join(map(chr, some))):
            mates = [kind for kind, mate in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "."))
                     if len(split(mate + chr(some[a]))) == 1]
            classes[some[a:b]] = mates[0] if mates else SPACE
    return classes


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict[str, np.ndarray]:
    """Merge table, token bytes and special tokens of a byte-level ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids, symbols = spec["model"]["vocab"], byte_symbols()
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in ids.items():
        pieces[i] = bytes(symbols[c] for c in token)
    for token, i in special.items():
        pieces[i] = token.encode()
    pairs = np.array([(ids[a], ids[b]) for a, b in merges], np.uint64).reshape(-1, 2)
    table = build_table(pairs[:, 0] << np.uint64(32) | pairs[:, 1], np.arange(len(merges)))
    first = np.zeros(256, np.int64)
    for symbol, byte in symbols.items():
        first[byte] = ids[symbol]
    sizes = np.array([len(p) for p in pieces])
    return {"merge_keys": table[0], "merge_ranks": table[1], "merged": np.array([ids[a + b] for a, b in merges]),
            "byte_ids": first, "piece_bytes": np.frombuffer(b"".join(pieces), np.uint8),
            "piece_ends": np.cumsum(sizes), "special_ids": np.array(list(special.values()), np.int64),
            "classes": character_classes()}


def split_words(text: str, segments: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into words: English contractions, letters, numbers or other signs with one leading blank, white space.

    ``text`` holds all segments in a row and ``segments`` where each begins, in
    characters; words never span two. Returns the UTF-8 bytes, the byte offset
    of each word and the index of its first character.
    """
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = classes[code]
    new = np.zeros(len(code) + 1, bool)
    new[segments[segments < len(code)]] = new[-1] = True
    starts = new.copy()
    starts[1:-1] |= kind[1:] != kind[:-1]
    runs = starts.copy()
    space = kind == SPACE
    # The last white space before a word stands alone, or joins the word if it is a blank.
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~new[1:-1])
    starts[before_word] = True
    starts[before_word[code[before_word] == 0x20] + 1] = False
    # 's 't 'm 'd 're 've 'll after anything but a blank.
    quotes = np.flatnonzero((code[:-1] == 0x27) & starts[:-2] & runs[:-2] & runs[1:-1] & ~new[1:-1] & (kind[1:] == LETTER))
    if len(quotes):
        after = np.append(code, [0, 0])
        one, two = after[quotes + 1], np.where(new[quotes + 2], 0, after[quotes + 2])
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b))] = 2
        quotes, size = quotes[size > 0], size[size > 0]
        starts[quotes + 1] = False
        ends = quotes + 1 + size
        ends = ends[ends < len(code)]
        starts[ends[kind[ends] == LETTER]] = True
    first = np.flatnonzero(starts[:-1])
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) == len(code):
        return data, first, first
    width = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
    return data, (np.cumsum(width) - width)[first], first


def merge_words(v: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray,
                lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each word by exact merging: its lowest-ranked pair first, leftmost on ties.

    Returns all ids in a row and the number of ids per word. Words advance
    together, one merge each per step.
    """
    table, merged = (v["merge_keys"], v["merge_ranks"]), v["merged"]

    def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = look_up(table, left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))
        return np.where(found < 0, NONE, found)

    done_words, done_ids, done_sizes = [], [], []
    for w in np.flatnonzero(lengths > LONG_WORD):
        ids = merge_long(v["byte_ids"][data[starts[w]:starts[w] + lengths[w]]], ranks, merged)
        done_words.append([w])
        done_ids.append(ids)
        done_sizes.append([len(ids)])
    words = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    size = lengths[words]
    ids = v["byte_ids"][data[ragged(starts[words], size)]]
    rank = np.full(len(ids), NONE)
    rank[:-1] = ranks(ids[:-1], ids[1:]) if len(ids) else 0
    rank[np.cumsum(size) - 1] = NONE
    while len(words):
        begin = np.cumsum(size) - size
        best = np.minimum.reduceat(rank, begin)
        over = best == NONE
        if over.any():
            gone = np.repeat(over, size)
            done_words.append(words[over])
            done_sizes.append(size[over])
            done_ids.append(ids[gone])
            words, size, best = words[~over], size[~over], best[~over]
            ids, rank = ids[~gone], rank[~gone]
            if not len(words):
                break
        at = np.flatnonzero(rank == np.repeat(best, size))
        owner = np.searchsorted(np.cumsum(size), at, "right")
        at = at[np.flatnonzero(np.diff(owner, prepend=-1))]     # one pair for each word, the leftmost
        ids[at] = merged[best]
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        ids, rank = ids[keep], rank[keep]
        at, size = at - np.arange(len(at)), size - 1
        ends = np.cumsum(size)
        inner = at + 1 < ends
        rank[at] = NONE
        rank[at[inner]] = ranks(ids[at[inner]], ids[at[inner] + 1])
        inner = at > ends - size
        rank[at[inner] - 1] = ranks(ids[at[inner] - 1], ids[at[inner]])
    if not done_words:
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    done, sizes, ids = map(np.concatenate, (done_words, done_sizes, done_ids))
    order = np.argsort(done)
    out = np.zeros(len(starts), np.int64)
    out[done] = sizes
    return ids[ragged((np.cumsum(sizes) - sizes)[order], sizes[order])], out


def merge_long(ids: np.ndarray, ranks, merged: np.ndarray) -> np.ndarray:
    """Merge one long word; a heap of its pairs keeps the time near its length."""
    size = len(ids)
    ids, after, before = ids.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
    first = ranks(np.array(ids[:-1]), np.array(ids[1:]))
    heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NONE]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j >= size or ids[j] != right:
            continue                                             # one of the two has been merged meanwhile
        ids[i], ids[j] = int(merged[rank]), -1
        after[i] = after[j]
        if after[j] < size:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size:
                pair = ids[a], ids[b]
                if pair not in known:
                    known[pair] = int(ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
                if known[pair] != NONE:
                    heapq.heappush(heap, (known[pair], a, *pair))
    return np.array([i for i in ids if i >= 0], np.int64)


def segments_of(texts: list[str], specials: dict[str, int]) -> tuple[list[str], list[int], list[int]]:
    """Texts cut at special tokens: the segments, the text each belongs to, and the special id it stands for or -1."""
    segments, owner, special = [], [], []
    for i, text in enumerate(texts):
        rest = [(text, -1)]
        for token, number in specials.items():
            if token in text:
                cut = []
                for part, kind in rest:
                    pieces = part.split(token) if kind < 0 else [part]
                    cut += [(pieces[0], kind), *(x for p in pieces[1:] for x in ((token, number), (p, -1)))]
                rest = cut
        for part, kind in rest:
            segments.append(part)
            owner.append(i)
            special.append(kind)
    return segments, owner, special


@lru_cache(maxsize=2)
def _tables(name: str) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    v = map_arrays(SparkFiles.get(name))
    return v, {decode_ids(v, np.array([i])).decode(): int(i) for i in v["special_ids"]}


def decode_ids(v: dict[str, np.ndarray], ids: np.ndarray) -> bytes:
    """The bytes that the ids stand for; ids outside the vocabulary stand for nothing."""
    ids = ids[(ids >= 0) & (ids < len(v["piece_ends"]))]
    ends = v["piece_ends"][ids]
    begins = np.where(ids > 0, v["piece_ends"][ids - 1], 0)
    return v["piece_bytes"][ragged(begins, ends - begins)].tobytes()


def encode_texts(v: dict[str, np.ndarray], specials: dict[str, int], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of ids of each text."""
    segments, owner, special = segments_of(texts, specials)
    text = "".join(segments)
    counts = np.zeros(len(texts), np.int64)
    if not text:
        return np.zeros(0, np.int64), counts
    sizes = np.array([len(s) for s in segments])
    begin = np.cumsum(sizes) - sizes
    data, starts, chars = split_words(text, begin, v["classes"])
    lengths = np.diff(starts, append=len(data))
    segment = np.searchsorted(begin + sizes, chars, "right")     # empty segments own no word
    number = word_numbers(v, data, starts, lengths) if "lexicon_steps" in v else np.full(len(starts), -1)
    known = number >= 0
    per_word = np.zeros(len(starts), np.int64)
    if known.any():
        per_word[known] = v["word_ends"][number[known]] - v["word_begins"][number[known]]
    new = np.flatnonzero(~known)
    new_ids, per_word[new] = merge_words(v, data, starts[new], lengths[new])
    marks = np.array(special)[segment]
    ends = np.cumsum(per_word)
    ids = np.empty(int(ends[-1]), np.int64)
    ids[ragged((ends - per_word)[new], per_word[new])] = new_ids
    if known.any():
        where = np.flatnonzero(known)
        ids[ragged((ends - per_word)[where], per_word[where])] = \
            v["word_ids"][ragged(v["word_begins"][number[where]], per_word[where])]
    if (marks >= 0).any():                                       # words of a special token give its one id
        first = (marks >= 0) & (np.diff(segment, prepend=-1) != 0)
        keep = np.repeat(marks < 0, per_word)
        keep[(ends - per_word)[first]] = True
        ids[(ends - per_word)[first]] = marks[first]
        per_word = np.where(marks < 0, per_word, first.astype(np.int64))
        ids = ids[keep]
    np.add.at(counts, np.array(owner)[segment], per_word)
    return ids, counts


def count_words(texts: DataFrame, column: str, name: str) -> DataFrame:
    """How often each word occurs over all texts, without words that are rare in their partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = map_arrays(SparkFiles.get(name))["classes"]
        seen, total = Counter(), 0
        for batch in batches:
            for some in slices(batch.column(0)):
                parts = some.fill_null("").to_pylist()
                text = "".join(parts)
                if not text:
                    continue
                sizes = np.array([len(p) for p in parts])
                data, starts, _ = split_words(text, np.cumsum(sizes) - sizes, classes)
                lengths = np.diff(starts, append=len(data))
                short = np.flatnonzero(lengths <= 16)            # longer words are rarely frequent
                starts, lengths = starts[short], lengths[short]
                weight = np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                place = ragged(np.zeros(len(starts), np.int64), lengths)
                with np.errstate(over="ignore"):
                    cells = mix(data[ragged(starts, lengths)].astype(np.uint64) + weight[place])
                    keys = np.add.reduceat(cells, np.cumsum(lengths) - lengths) if len(starts) else cells[:0]
                _, first, times = np.unique(keys, return_index=True, return_counts=True)
                total += len(starts)
                often = times > 1
                for a, n, k in zip(starts[first[often]].tolist(), lengths[first[often]].tolist(), times[often].tolist()):
                    seen[data[a:a + n].tobytes()] += k
        kept = [(w, k) for w, k in seen.items() if k > RARE * total]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in kept], pa.binary()),
                                          "n": pa.array([k for _, k in kept], pa.int64())})

    return (texts.select(F.col(column).cast("string")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def prepare(texts: DataFrame, vocabulary: str, column: str = "text", lexicon_size: int = 1 << 16) -> str:
    """Compile the vocabulary and the ``lexicon_size`` most frequent words for :func:`encode`; returns the file's name."""
    spark = texts.sparkSession
    v = read_vocabulary(vocabulary)
    classes = share_arrays(spark, {"classes": v["classes"]}, "classes")
    top = count_words(texts, column, classes).orderBy(F.desc("n"), "word").limit(lexicon_size)
    words = sorted(bytes(r.word) for r in top.select("word").toLocalIterator())
    if words:
        lengths = np.array([len(w) for w in words])
        ids, sizes = merge_words(v, np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
        ends = np.cumsum(sizes)
        v |= compile_words(words) | {"word_ids": ids, "word_begins": ends - sizes, "word_ends": ends}
    return share_arrays(spark, v, "vocabulary")


def encode(column: str, name: str) -> Column:
    """Token ids (array of int) of a text column, with tables from :func:`prepare`."""

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v, specials = _tables(name)
        for texts in batches:
            out = [pa.array([], pa.list_(pa.int32()))]
            for some in slices(texts):
                ids, counts = encode_texts(v, specials, some.fill_null("").to_pylist())
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                out.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
            yield pa.concat_arrays(out)

    return bpe_encode(F.col(column).cast("string"))


def decode(column: str, name: str) -> Column:
    """Text of a column of token ids; special tokens are written out, null ids give an empty text."""

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v, _ = _tables(name)
        for lists in batches:
            out = []
            for at in range(0, len(lists), 256):
                some = lists.slice(at, 256)
                ids = some.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                for a, b in pairwise([0, *ends.tolist()]):
                    out.append(decode_ids(v, ids[a:b]).decode("utf-8", "replace"))
            yield pa.array(out, pa.string())

    return bpe_decode(F.col(column))
