"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled
text. A new text is cut into the longest phrases that occur there; the language
whose text needs the fewest phrases, each weighed by what it costs to point at
one, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.llm.arrays import slices, utf8
from tableprofile.llm.storage import map_arrays, share_arrays

UNKNOWN = "und"
SEGMENT = 128            # bytes that are parsed on their own, so that all parts of a batch advance together
NOT_LETTERS = [b for b in range(128) if not chr(b).isalpha()]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text`` from state 0."""
    edges, link, longest, last = [{}], [-1], [0], 0
    for byte in text:
        new = len(edges)
        edges.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in edges[at]:
            edges[at][byte] = new
            at = link[at]
        if at >= 0:
            follower = edges[at][byte]
            if longest[follower] == longest[at] + 1:
                link[new] = follower
            else:
                copy = len(edges)
                edges.append(dict(edges[follower]))
                longest.append(longest[at] + 1)
                link.append(link[follower])
                link[follower] = link[new] = copy
                while at >= 0 and edges[at].get(byte) == follower:
                    edges[at][byte] = copy
                    at = link[at]
        last = new
    return edges


def parse_tables(samples: dict[str, bytes]) -> dict[str, np.ndarray]:
    """One step table per language: the next state, or the bits of the state that a new phrase starts in."""
    symbol = np.zeros(256, np.uint8)
    used = sorted(set(b"".join(samples.values())))
    symbol[used] = np.arange(1, len(used) + 1)
    out = {"symbol": symbol, "languages": np.frombuffer("\n".join(samples).encode(), np.uint8),
           "weights": np.array([np.log2(len(s) + 2) for s in samples.values()])}
    for n, sample in enumerate(samples.values()):
        edges = suffix_automaton(sample)
        table = np.full((len(edges), len(used) + 1), -1, np.int32)
        for state, steps in enumerate(edges):
            for byte, target in steps.items():
                table[state, symbol[byte]] = target
        fresh = np.where(table[0] < 0, 0, table[0])
        out[f"steps{n}"] = np.where(table < 0, ~fresh, table)
    return out


def count_phrases(tables: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of phrases of each text (rows) for each language (columns)."""
    symbols = tables["symbol"][data]
    sizes = np.diff(offsets)
    pieces = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[owner] + nth * SEGMENT
    lengths = np.minimum(SEGMENT, offsets[owner + 1] - starts)
    order = np.argsort(-lengths, kind="stable")          # those that end first are dropped from the back
    owner, starts, lengths = owner[order], starts[order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(SEGMENT), "left")
    out = np.zeros((len(sizes), len(tables["weights"])))
    for n in range(out.shape[1]):
        steps, width = tables[f"steps{n}"].ravel(), tables[f"steps{n}"].shape[1]
        state, phrases = np.zeros(len(starts), np.int32), np.ones(len(starts), np.int32)
        for i in range(SEGMENT):
            k = live[i]
            if not k:
                break
            found = steps[state[:k] * width + symbols[starts[:k] + i]]
            ended = found >> 31
            phrases[:k] -= ended
            state[:k] = found ^ ended
        out[:, n] = np.bincount(owner, phrases, len(sizes))
    return out


def learn(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          sample_bytes: int = 1 << 15, sample_texts: int = 128) -> str:
    """Build the automata and hand them to all executors; returns their name for :func:`identify`.

    The sample is bounded: for each language ``sample_texts`` texts, picked by the
    hash of their key, give an equal share of ``sample_bytes`` characters each. The
    share begins at a place that the hash picks, so that a common opening does not
    stand for the language. Rows without text or language teach nothing.
    """
    share = sample_bytes // sample_texts
    rows = (labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
            .select(F.col(language).alias("lang"), F.xxhash64(key).alias("h"), F.lower(text).alias("t")))
    begin = F.pmod(F.xxhash64("h"), F.greatest(F.length("t") - share, F.lit(0)) + 1) + 1
    rows = rows.withColumn("t", F.substring("t", begin.cast("int"), F.lit(share)))
    # First within parts of a language, then over what is left of each, so that no task sorts a whole language.
    for parts in (["lang", F.pmod("h", F.lit(256))], ["lang"]):
        rows = (rows.withColumn("n", F.row_number().over(Window.partitionBy(*parts).orderBy("h", "t")))
                .where(F.col("n") <= sample_texts).drop("n"))
    samples: dict[str, list[str]] = {}
    for r in rows.orderBy("lang", "h", "t").collect():
        samples.setdefault(r.lang, []).append(r.t)
    blank = bytes(32 if b in NOT_LETTERS else b for b in range(256))
    texts = {k: " ".join(v).encode().translate(blank) for k, v in samples.items()}
    return share_arrays(labelled.sparkSession, parse_tables(texts), "languages")


@lru_cache(maxsize=2)
def _tables(name: str) -> tuple[dict[str, np.ndarray], list[str]]:
    tables = dict(map_arrays(SparkFiles.get(name)))
    symbol = np.array(tables["symbol"])
    symbol[NOT_LETTERS] = symbol[32]
    return tables | {"symbol": symbol}, tables["languages"].tobytes().decode().split("\n")


def identify(text: str, name: str) -> Column:
    """``lang_pred`` and ``score`` of a text column.

    The score is 0.5 for a tie between the best two languages and rises towards 1.
    Texts that are null or have no letter, and all texts if nothing was learned,
    are ``und`` with score 0. Ties go to the first language by name.
    """

    @F.arrow_udf("lang_pred string, score double")
    def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, languages = _tables(name)
        for texts in batches:
            best, score = [], []
            for some in slices(texts, 1 << 22):
                if not len(tables["weights"]):
                    best += [UNKNOWN] * len(some)
                    score += [0.0] * len(some)
                    continue
                cost = count_phrases(tables, *utf8(some)) * tables["weights"]
                first = cost.argmin(1)
                low = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), 1)[:, :2]
                share = np.where(np.isinf(low[:, 1]), 1.0, 1 / (1 + low[:, 0] / np.maximum(low[:, 1], 1)))
                best += [languages[i] for i in first]
                score += share.tolist()
            yield pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                             ["lang_pred", "score"])

    found = cross_parse(F.lower(F.coalesce(F.col(text), F.lit(""))))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)
