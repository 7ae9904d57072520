"""Periodic runs: stretches of a text that repeat the same few words over and over.

How far two places of a text agree is answered by an index over few suffixes.
Of any two places, a difference cover of the positions holds a pair a few words
further on. Only covered suffixes are sorted; a table of range minima over
neighbours in that order gives their agreement, and the few words before are
compared one by one. For each period, places on a grid are compared with the
places one period later, which finds every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import Words, range_hashes, slices

# Each number below 31 is a difference of two of these positions, modulo 31.
PERIOD, COVER = 31, np.array([1, 5, 11, 24, 25, 27])
_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
# Steps from places i and j until both are covered, by i % PERIOD and (j - i) % PERIOD.
_STEPS = np.array([[next(s for s in range(PERIOD) if _IN_COVER[(i + s) % PERIOD] and _IN_COVER[(i + d + s) % PERIOD])
                    for d in range(PERIOD)] for i in range(PERIOD)])
GRID_ROWS = 1 << 20  # places compared at once


class Agreement:
    """How many words two places of a text have in common from there on."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, np.zeros(2 * PERIOD, np.uint64)])
        self.table: np.ndarray | None = None

    def compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from places ``i`` and ``j`` on, found one by one; at most ``most``."""
        equal, at = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(PERIOD):
            at = at[(most[at] > step) & (self.words[i[at] + step] == self.words[j[at] + step])]
            if not len(at):
                break
            equal[at] += 1
        return equal

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from places ``i`` and ``j`` on, where ``i < j``."""
        steps = _STEPS[i % PERIOD, (j - i) % PERIOD]
        equal = self.compare(i, j, steps)
        far = np.flatnonzero((equal == steps) & (j + steps < self.size))
        if len(far):
            equal[far] += self._covered(i[far] + steps[far], j[far] + steps[far])
            far = far[j[far] + equal[far] < self.size]
            equal[far] += self.compare(i[far] + equal[far], j[far] + equal[far], np.full(len(far), PERIOD))
        return equal

    def _covered(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words in equal blocks of PERIOD words from the covered places ``i`` and ``j`` on."""
        if self.table is None:
            self._sort()
        a, b = self.place[self.sample[i]], self.place[self.sample[j]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1  # the largest power of two in the range
        return np.minimum(self.table[level, low], self.table[level, high - (1 << level)])

    def _sort(self) -> None:
        """Sort the covered suffixes by doubling, then tabulate range minima of their common lengths."""
        places = np.flatnonzero(_IN_COVER[np.arange(self.size) % PERIOD])
        count = len(places)
        self.sample = np.full(self.size, count)
        self.sample[places] = np.arange(count)
        ranks = [np.unique(range_hashes(self.words, places, places + PERIOD), return_inverse=True)[1] + 1]
        while ranks[-1].max() < count:
            ahead = np.append(ranks[-1], 0)[self._ahead(places, len(ranks) - 1)]
            ranks.append(np.unique(ranks[-1] * (count + 1) + ahead, return_inverse=True)[1] + 1)
        order = np.argsort(ranks[-1])
        self.place = ranks[-1] - 1
        # Equal blocks of neighbours. Blocks are in the order of their hashes, so single words come later.
        one, other = places[order[:-1]], places[order[1:]]
        start = one.copy()
        for level in reversed(range(len(ranks))):
            known = np.append(ranks[level], 0)
            inside = np.maximum(one, other) < self.size
            a, b = (known[self.sample[np.minimum(x, self.size - 1)]] for x in (one, other))
            jump = np.where(inside & (a == b), PERIOD << level, 0)
            one, other = one + jump, other + jump
        minima, width = [one - start], 1
        while 2 * width < count:
            minima.append(np.append(np.minimum(minima[-1][:-width], minima[-1][width:]), minima[-1][-width:]))
            width *= 2
        self.table = np.stack(minima)

    def _ahead(self, places: np.ndarray, level: int) -> np.ndarray:
        """The sample ``2 ** level`` blocks after each sample; the number of samples where the text ends before."""
        later = places + (PERIOD << level)
        return np.where(later < self.size, self.sample[np.minimum(later, self.size - 1)], len(places))


def runs_of(words: np.ndarray, least_times: int = 4, least_words: int = 6) -> np.ndarray:
    """Start, length and smallest period of each run of ``words`` (hashes), by start and period.

    A run repeats its first words ``least_times`` times or more (at least 2),
    has ``least_words`` words or more, and no neighbouring word extends it.
    """
    n, stretch = len(words), least_times - 1
    onwards, backwards = Agreement(words), Agreement(words[::-1])
    found = [np.zeros((0, 3), np.int64)]
    periods = np.arange(1, n // least_times + 1)
    counts = (n - periods - 1) // (stretch * periods) + 1
    total = np.cumsum(counts)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(total, total[first] - counts[first] + GRID_ROWS, "right")))
        times = counts[first:last]
        q = np.repeat(periods[first:last], times)
        i = (np.arange(len(q)) - np.repeat(np.cumsum(times) - times, times)) * stretch * q
        first = last
        # Words one period apart are equal in a run, over ``stretch`` periods or more: one is on the grid.
        equal = np.flatnonzero(words[i] == words[i + q])
        i, q = i[equal], q[equal]
        if not len(i):
            continue
        ahead = onwards(i, i + q)
        before = np.zeros(len(i), np.int64)
        inner = np.flatnonzero(i > 0)
        before[inner] = backwards(n - i[inner] - q[inner], n - i[inner])
        lengths = before + ahead + q
        long = lengths >= np.maximum(least_times * q, least_words)
        found.append(np.stack([i - before, lengths, q], axis=1)[long])
    runs = np.concatenate(found)
    if not len(runs):
        return runs
    # The same stretch is also found with multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def strongest(runs: np.ndarray) -> list[int]:
    """The run with the most repeats; of equal ones the first, then that of the smallest period."""
    return min(runs.tolist(), key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))


def collapse_runs(docs: DataFrame, least_times: int = 4, least_words: int = 6) -> DataFrame:
    """Find periodic runs in every row of ``docs`` (doc_id, text) and keep one period of each.

    Returns doc_id, runs (start and length in words, period), strongest (the
    run with the most repeats, null without runs) and collapsed_text: the words
    joined by one space, without those that a run holds after its first period.
    Texts are read whole. A null text has no words. Rows are judged one by one,
    so repeated rows give equal results.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                all_runs, best, texts = [], [], []
                for text, a, b in zip(part.column("text"), words.first[:-1], words.first[1:]):
                    kept = (text.as_py() or "").encode().split()
                    runs = runs_of(words.hashes[a:b], least_times, least_words)
                    if len(runs):
                        change = np.zeros(b - a + 1, np.int64)
                        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                        kept = [kept[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    named = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
                    all_runs.append(named)
                    best.append(dict(zip(("start", "length", "period"), strongest(runs))) if named else None)
                    texts.append(b" ".join(kept).decode())
                yield pa.record_batch([part.column("doc_id").cast(pa.int64()), pa.array(all_runs, pa.list_(run)),
                                       pa.array(best, run), pa.array(texts, pa.string())],
                                      ["doc_id", "runs", "strongest", "collapsed_text"])

    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id long, runs array<{run}>, strongest {run}, collapsed_text string")
