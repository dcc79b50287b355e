"""A minimal acyclic transducer: a set of words as an automaton that yields each word's number.

Words that share endings share states, so a large lexicon stays small enough to
be memory-mapped. Every transition carries how many words sort before the ones
it leads to; summing these along a path gives the word's rank in the sorted list.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """Build the automaton from sorted, distinct, non-empty words.

    States are merged from the end of each word as soon as no later word can
    change them: two states are the same if they accept alike and have the same
    transitions.
    """
    edges: list[dict[int, int]] = [{}]
    final, merged = [False], {}
    path = [0]                      # states along the latest word

    def settle(depth: int, word: bytes) -> None:
        for at in range(len(path) - 1, depth, -1):
            state = path.pop()
            same = merged.setdefault((final[state], tuple(edges[state].items())), state)
            edges[path[-1]][word[at - 1]] = same

    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        settle(shared, last)
        for byte in word[shared:]:
            edges.append({})
            final.append(False)
            edges[path[-1]][byte] = len(edges) - 1
            path.append(len(edges) - 1)
        final[path[-1]] = True
        last = word
    settle(0, last)

    counts: dict[int, int] = {}     # words accepted from a state on
    stack = [0]
    while stack:
        todo = [t for t in edges[stack[-1]].values() if t not in counts]
        if todo:
            stack += todo
        else:
            state = stack.pop()
            counts[state] = final[state] + sum(counts[t] for t in edges[state].values())
    number = {state: i for i, state in enumerate(sorted(counts))}
    used = sorted({byte for state in number for byte in edges[state]})
    symbol = np.full(256, len(used), np.uint8)
    symbol[used] = np.arange(len(used))
    steps = np.full((len(number), len(used) + 1), -1, np.int64)
    for state, i in number.items():
        before = int(final[state])
        for byte, target in edges[state].items():
            steps[i, symbol[byte]] = number[target] << 32 | before
            before += counts[target]
    return {"lexicon_symbol": symbol, "lexicon_steps": steps, "lexicon_final": np.array([final[s] for s in number])}


def word_numbers(lexicon: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray,
                 lengths: np.ndarray) -> np.ndarray:
    """The rank of each word ``data[start:start + length]`` in the lexicon, -1 for unknown words.

    All words advance together, one byte at a time; a step gives the next state
    in its upper half and the words skipped in its lower half.
    """
    steps, final = lexicon["lexicon_steps"].ravel(), lexicon["lexicon_final"]
    width = lexicon["lexicon_steps"].shape[1]
    symbols = lexicon["lexicon_symbol"][data]
    out = np.full(len(starts), -1, np.int64)
    left = np.flatnonzero(lengths > 0)
    at, more, row, rank = starts[left], lengths[left], np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    while len(left):
        found = steps[row + symbols[at]]
        rank += found & 0xFFFFFFFF
        state, more = found >> 32, more - 1
        ended = (more == 0) & (found >= 0)
        known = np.flatnonzero(ended)
        known = known[final[state[known]]]
        out[left[known]] = rank[known]
        alive = np.flatnonzero((found >= 0) & ~ended)
        left, at, more, row, rank = left[alive], at[alive] + 1, more[alive], state[alive] * width, rank[alive]
    return out
