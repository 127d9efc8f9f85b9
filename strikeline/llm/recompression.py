"""Recompression: rounds that name runs of equal symbols, then pairs, the same way wherever a text stands.

A name is a hash of what it stands for, so tasks agree on names without
exchanging them, and equal texts get equal names but for a few at their ends.
The rounds of one text are its run-length grammar: each symbol of a level
stands for one or more neighbours on the level below.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from strikeline.llm.textbytes import BASE, spread

#: Stands behind the last symbol of a level and equals no name.
END = np.uint64(0x5DEECE66D1CE4E5B)


class Level(NamedTuple):
    """Symbols of one level.

    `first` holds the index below at which each symbol begins, then the number
    of symbols below, and that plus one; `above` is the symbol that each one
    below belongs to. `runs` tells whether symbols stand for runs or pairs.
    """

    names: np.ndarray
    first: np.ndarray
    above: np.ndarray
    runs: bool


def named_runs(names: np.ndarray, fixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names after joining neighbours that are equal, and where each begins; none joins across a fixed beginning."""
    new = fixed.copy()
    new[:1] = True
    new[1:] |= names[1:] != names[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(names))).astype(np.uint64)
    out = names[first]
    several = size > 1
    out[several] = spread(out[several] * np.uint64(BASE) + size[several])
    return out, first


def named_pairs(names: np.ndarray, fixed: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Names after joining each left symbol with a right one that follows; a bit of the name tells left from right."""
    salt = np.uint64((number + 1) * 0xA0761D6478BD642F % 2**64)
    left = (spread(names + salt) & np.uint64(1 << 40)) == 0
    joined = np.zeros(len(names), dtype=bool)
    joined[1:] = left[:-1] & ~left[1:] & ~fixed[1:]
    first = np.flatnonzero(~joined)
    out = names[first]
    two = np.diff(np.append(first, len(names))) == 2
    out[two] = spread(out[two] * np.uint64(BASE) + spread(names[first[two] + 1]))
    return out, first


def _level(names: np.ndarray, first: np.ndarray, below: int, runs: bool) -> Level:
    ends = np.concatenate([first, [below, below + 1]])
    return Level(np.append(names, END), ends, np.repeat(np.arange(len(names) + 1), np.diff(ends)), runs)


def grammar(words: np.ndarray, firsts: np.ndarray) -> list[Level]:
    """All levels of some texts, up to about one symbol a text; `firsts` holds where each text's words begin."""
    fixed = np.zeros(len(words), dtype=bool)
    fixed[firsts[firsts < len(words)]] = True
    texts = int(fixed.sum())
    levels = [_level(words, np.arange(len(words)), len(words), True)]
    names, number = words, 0
    while len(names) > texts + texts // 4 + 32 and number < 200:
        below = len(names)
        names, first = named_pairs(names, fixed, number) if number % 2 else named_runs(names, fixed)
        fixed = fixed[first]
        levels.append(_level(names, first, below, not number % 2))
        number += 1
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    out = []
    for level in levels:
        below = int(level.first[-2])
        out.append(_level(level.names[-2::-1], below - level.first[-2:0:-1], below, level.runs))
    return out


def equal_words(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from each index in `a` on equal those from the index in `b` on; a and b differ.

    Climbs while both sides match, one symbol or run a level, and from the
    first difference goes down to the words, so a query takes steps in
    proportion to the number of levels, however long the match is.
    """
    start, a, b = a, a.copy(), b.copy()
    stopped = np.full(len(a), len(levels) - 1)
    live = np.arange(len(a))
    for k, up in enumerate(levels[1:]):
        x, y = a[live], b[live]
        to_x, to_y = up.first[up.above[x] + 1] - x, up.first[up.above[y] + 1] - y
        inside = (up.first[up.above[x]] != x) | (up.first[up.above[y]] != y)
        same = levels[k].names[x] == levels[k].names[y]
        step = np.where(inside & same, np.minimum(to_x, to_y), 0)
        x, y = x + step, y + step
        goes_on = ~inside | (same & (to_x == to_y))
        rest = ~goes_on
        a[live[rest]], b[live[rest]], stopped[live[rest]] = x[rest], y[rest], k
        live = live[goes_on]
        a[live], b[live] = up.above[x[goes_on]], up.above[y[goes_on]]
    top = levels[-1].names
    while len(live):
        live = live[top[a[live]] == top[b[live]]]
        a[live] += 1
        b[live] += 1
        live = live[np.maximum(a[live], b[live]) < len(top)]
    for k in range(len(levels) - 1, 0, -1):
        at = np.flatnonzero(stopped >= k)
        level, below = levels[k], levels[k - 1].names
        x, y = level.first[a[at]], level.first[b[at]]
        step = np.minimum(level.first[a[at] + 1] - x, level.first[b[at] + 1] - y) if level.runs else 1
        step = np.where(below[x] == below[y], step, 0)
        a[at], b[at] = x + step, y + step
    return a - start
