"""Finds passages that repeat themselves back to back, and cuts each to its first repetition.

A run is a stretch of words with smallest period ``q`` that no neighbouring word extends. It is long
enough to count if it holds its period ``TIMES`` times. The words of many texts stand in one array, each
text closed by a mark of its own:

1. For each period q, every ``(TIMES - 1) * q``-th word is compared with the one q places later. Each
   counted run holds such a pair. The grids of all periods have O(n log n) points.
2. From each pair that agrees, the longest common extension in both directions gives the whole run.
   An extension compares a few words, up to two places that a difference cover samples together. From
   there the sampled suffixes, sorted once, and a sparse table of the minima of what neighbours in
   this order share answer at once; the last few words are compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.words import mix, parts

TIMES, SHORTEST = 4, 6
# Every difference modulo CYCLE lies between two members of COVER.
CYCLE, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
POINTS = 1 << 21  # grid points that a task compares at a time
_BASE = np.uint64(0xD1342543DE82EF95)
_SAMPLED = {(b - a) % CYCLE: a for a in COVER for b in COVER}
_FIRST = np.array([_SAMPLED[d] for d in range(CYCLE)])
_INDEX = np.full(CYCLE, -1)
_INDEX[list(COVER)] = np.arange(len(COVER))


class Extensions:
    """Longest common extensions between two places of an array of words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        cycles = -(-len(words) // CYCLE)
        at = (np.arange(cycles)[:, None] * CYCLE + np.array(COVER)).ravel()
        padded = mix(np.append(words, np.arange(2 * CYCLE) - 2 ** 62).view(np.uint64))
        names = np.zeros(len(at), np.uint64)
        for i in range(CYCLE):
            names = names * _BASE + padded[at + i]
        rank = np.unique(names, return_inverse=True)[1]
        # A sampled suffix's next block starts len(COVER) samples later; doubling sorts by more blocks.
        ranks, step = [rank], len(COVER)
        while step < len(at) and rank.max() < len(at) - 1:
            after = np.append(rank[step:], np.full(step, -1))
            rank = np.unique(rank * (len(at) + 1) + after + 1, return_inverse=True)[1]
            ranks.append(rank)
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.rank = np.empty(len(at), np.int64)
        self.rank[order] = np.arange(len(at))
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for k in reversed(range(len(ranks))):
            step = len(COVER) << k
            inside = np.flatnonzero((a < len(at)) & (b < len(at)))
            same = inside[ranks[k][a[inside]] == ranks[k][b[inside]]]
            a[same] += step
            b[same] += step
            shared[same] += 1 << k
        self.least = [shared]
        while 2 << (len(self.least) - 1) <= len(shared):
            width = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-width], self.least[-1][width:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from i and j on agree one by one, up to ``most``."""
        found, left, n = np.zeros(len(i), np.int64), np.arange(len(i)), 0
        while len(left := left[most[left] > n]):
            left = left[self.words[i[left] + n] == self.words[j[left] + n]]
            n += 1
            found[left] = n
        return found

    def _shared_blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many whole blocks agree from two sampled places on."""
        x, y = (self.rank[p // CYCLE * len(COVER) + _INDEX[p % CYCLE]] for p in (i, j))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(i), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out

    def between(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from i and from j > i on."""
        ahead = (_FIRST[(j - i) % CYCLE] - i) % CYCLE
        found = self._compare(i, j, ahead)
        far = np.flatnonzero(found == ahead)
        found[far] += CYCLE * self._shared_blocks(i[far] + ahead[far], j[far] + ahead[far])
        found[far] += self._compare(i[far] + found[far], j[far] + found[far], np.full(len(far), CYCLE))
        return found


def _agreeing(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of the pairs on the grids whose words agree."""
    periods = sizes // TIMES
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (TIMES - 1) * period
    points = -(-(sizes[text] - period) // step)
    ends, low = np.cumsum(points), 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + POINTS, "right")))
        n = points[low:high]
        which = np.repeat(np.arange(low, high), n)
        i = starts[text[which]] + step[which] * (np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n))
        same = words[i] == words[i + period[which]]
        yield i[same], period[which[same]]
        low = high


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every counted run, by text, start and period. Words are given as
    numbers that are not negative."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes  # a mark stands before each text and after the last
    words = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    words[np.append(starts - 1, len(words) - 1)] = -1 - np.arange(len(texts) + 1)
    for start, text in zip(starts.tolist(), texts):
        words[start:start + len(text)] = text
    ahead, back, last = Extensions(words), Extensions(words[::-1].copy()), len(words) - 1
    found = [np.zeros((3, 0), np.int64)]
    for i, period in _agreeing(words, starts, sizes):
        begin = i - back.between(last - i - period + 1, last - i + 1)
        end = i + period + ahead.between(i, i + period)
        runs = np.array([begin, end, period])[:, end - begin >= np.maximum(SHORTEST, TIMES * period)]
        found.append(np.unique(runs, axis=1))
    begin, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # A stretch also has the multiples of its smallest period.
    first = np.append(True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1]))[:len(begin)]
    begin, end, period = begin[first], end[first], period[first]
    text = np.searchsorted(starts, begin, "right") - 1
    order = np.lexsort((period, begin))
    return text[order], (begin - starts[text])[order], (end - begin)[order], period[order]


def _numbers(words: list[bytes]) -> np.ndarray:
    number = dict(zip(words, range(len(words))))
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in parts(batches, 1):
        texts = [(t or "").encode().split() for t in b.column(1).to_pylist()]
        text, start, length, period = find_runs([_numbers(t) for t in texts])
        at = np.searchsorted(text, np.arange(len(texts) + 1))
        for t in np.unique(text).tolist():
            words, runs = texts[t], slice(at[t], at[t + 1])
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start[runs] + period[runs], 1)
            np.add.at(change, start[runs] + length[runs], -1)
            texts[t] = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(_RUN))
        yield pa.RecordBatch.from_arrays(
            [b.column(0), pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs),
             pa.array([b" ".join(words) for words in texts], pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, its ``runs`` (start, length and period in words, by start and
    period), and its text without the words that a run only repeats, joined by single spaces.

    Words are runs of bytes other than space and the ASCII controls 9 to 13, compared as they are. A text
    that is null, empty or blank has no words. Repeated rows and rows without an id are treated like all
    others, and other columns are ignored. No rows are shuffled. A task holds 4 MB of texts at a time,
    or one longer text, with about 200 bytes for each of its words.
    """
    return docs.select(id_col, text_col).mapInArrow(
        _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
