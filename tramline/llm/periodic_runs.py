"""Stretches of text that repeat the same words with a fixed period.

Boilerplate, broken exports and looping generators leave such runs behind.
They are found with a dictionary of basic factors: for every power of two,
each stretch of so many words gets a name, equal for equal stretches and made
from the names of its halves. Where a stretch comes again within twice its
length, the distance is a possible period. Occurrences that lie close together
form arithmetic progressions, of which only the ends can begin a run, so the
number of tests stays in proportion to the text however long a loop goes on.
The names also tell how far two places agree, which gives each run's end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.llm.per_text import map_texts
from tramline.llm.text_arrays import SPACED_WORDS, Words, mix, words_of

LEAST_WORDS = 12


class Factors:
    """Names of all stretches of 1, 2, 4, ... words that occur more than once.

    ``names[k][i]`` is above zero if the ``2**k`` values from ``i`` on stand
    elsewhere too, and equal for equal stretches. ``places[k]`` lists those
    positions by name and place, ``groups[k]`` their names.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.names: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.groups: list[np.ndarray] = []
        at, keys = np.arange(self.size), values
        while len(at):
            order = np.argsort(keys, kind="stable")
            at, keys = at[order], keys[order]
            new = np.append(True, keys[1:] != keys[:-1])
            again = ~(new & np.append(new[1:], True))
            if not again.any():
                break
            at, group = at[again], np.cumsum(new)[again]
            names = np.zeros(self.size + 1, dtype=np.int32)
            names[at] = group
            self.names.append(names)
            self.places.append(at)
            self.groups.append(group)
            half = 1 << (len(self.names) - 1)
            at = np.flatnonzero(names[:-half] * (names[half:] > 0))
            keys = names[at].astype(np.int64) * (self.size + 1) + names[at + half]

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the values at ``a`` and ``b`` are equal; a place before the first equals nothing."""
        return (a >= 0) & (b >= 0) & (self.names[0][a] > 0) & (self.names[0][a] == self.names[0][b])

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values from ``a`` on equal those from ``b`` on, for different places."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.names))):
            x = self.names[k][np.minimum(a + length, self.size)]
            length += ((x > 0) & (x == self.names[k][np.minimum(b + length, self.size)])).astype(np.int64) << k
        return length

    def proposals(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places whose distance, from ``2**k`` to twice that, may be the period of a run from the first on."""
        size, at, group = 1 << k, self.places[k], self.groups[k]
        line = group * (self.size + 4 * size) + at
        gap = np.diff(line)
        step = np.minimum(np.append(gap, 4 * size), np.append(4 * size, gap))
        # Inside a progression, the value before a place is the one a step later; between two such places it is the same.
        inside = (2 * step <= size) & self.same(at - 1, at - 1 + np.where(2 * step <= size, step, 0))
        ends = np.flatnonzero(~inside)

        def within(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            begin, end = np.searchsorted(line, low), np.searchsorted(line, high)
            count = end - begin
            return (np.repeat(ends, count),
                    np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count))

        first, second = within(line[ends] + size, line[ends] + 2 * size)
        later, before = within(line[ends] - 2 * size + 1, line[ends] - size + 1)
        later, before = later[inside[before]], before[inside[before]]
        a, b = at[np.concatenate([first, before])], at[np.concatenate([second, later])]
        starts = ~self.same(a - 1, b - 1)
        return a[starts], b[starts]


def runs(values: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every longest stretch that holds its period twice, by start and period.

    Stretches of fewer than ``least`` values are left out.
    """
    factors = Factors(values)
    found = [factors.proposals(k) for k in range(len(factors.names))]
    start = np.concatenate([a for a, _ in found] or [np.zeros(0, dtype=np.int64)])
    period = np.concatenate([b for _, b in found] or [start]) - start
    length = period + factors.agreement(start, start + period)
    holds = length >= np.maximum(2 * period, least)
    start, length, period = start[holds], length[holds], period[holds]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A multiple of the period gives the same stretch again.
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(words: Words, gone: np.ndarray) -> list[bytes]:
    """The words of each text that are not ``gone``, joined by spaces."""
    kept = np.flatnonzero(~gone)
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[words.starts[kept]] = 1
    data = words.data.copy()
    data[words.ends] = 0x20
    edges[words.ends[kept] + 1] -= 1
    text = data[np.cumsum(edges[:-1], dtype=np.int8) > 0].tobytes()
    size = np.append(0, np.cumsum(np.where(gone, 0, words.ends - words.starts + 1)))[words.first]
    return [text[a:max(a, b - 1)] for a, b in zip(size[:-1].tolist(), size[1:].tolist())]


def _found(raw: list[bytes], least: int) -> dict:
    """The runs of each text, and the text without repetitions."""
    words = words_of(raw, SPACED_WORDS, lower=False)
    # Words of different texts count as different, so no run goes beyond a text.
    start, length, period = runs(words.hashes ^ mix(words.text_of_word().astype(np.uint64)), least)
    depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    cuts = np.searchsorted(start, words.first)
    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    shift = np.repeat(words.first[:-1], np.diff(cuts))
    return {"start": [(start - shift)[a:b] for a, b in spans], "length": [length[a:b] for a, b in spans],
            "period": [period[a:b] for a, b in spans],
            "collapsed": [t.decode("utf-8", "replace") for t in _collapsed(words, np.cumsum(depth[:-1]) > 0)]}


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the stretches of every text in which words repeat periodically, and take the repetitions out.

    ``docs`` has doc_id and text; other columns are ignored. Words lie between
    ASCII white space and count from 0. A run is a stretch of at least
    ``least`` words that holds its smallest period at least twice and cannot be
    made longer. Returns doc_id, runs (start, length and period of each, by
    start and period) and collapsed: the words that are in no run beyond its
    first period, joined by single spaces. Null and empty texts have no runs
    and collapse to empty text; every row gives one row, also if ids repeat or
    are null.
    """
    found = map_texts(docs.select("doc_id", "text"), lambda raw: _found(raw, least), {
        "start": "array<bigint>", "length": "array<bigint>", "period": "array<bigint>", "collapsed": "string"})
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")
