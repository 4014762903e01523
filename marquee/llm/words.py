"""Words of whole texts as 64-bit hashes, computed with NumPy on Arrow string buffers.

A word is a run of bytes other than space and the ASCII controls 9 to 13; A-Z count as a-z.
Equal words have equal hashes in every task, so hashes can be joined and counted in Spark.
Memory is bounded by ``WINDOW`` bytes of text at a time (or by one longer word).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW = 1 << 20
PART = 1 << 22
NO_WORD = np.zeros(0, np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, so that their sums and low bits can serve as hashes."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64), 7)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BASE = 0xD1342543DE82EF95  # any odd number: it then has an inverse modulo 2**64
_VALUES = _byte_values()
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, grown when a longer window comes."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return cls.up[:n], cls.down[:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8), at - at[0]


def parts(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows with about ``PART`` bytes in the text column, or one row."""
    for b in batches:
        _, at = text_buffer(b.column(text))
        low = 0
        while low < b.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + PART, "right")) - 1)
            yield b.slice(low, high - low)
            low = high


def word_hashes(column: pa.Array, inside_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, row after row, and where each row's words start.

    ``inside_word`` tells for each byte value whether it belongs to words."""
    data, at = text_buffer(column)
    hashes, starts, low = [NO_WORD], [np.zeros(0, np.int64)], 0
    while low < len(data):
        high = min(len(data), low + WINDOW)
        while high < len(data):  # end the window where a word ends
            gaps = np.flatnonzero(~inside_word[data[low:high]])
            row = at[np.searchsorted(at, high, "right") - 1]
            cut = max(low + gaps[-1] + 1 if len(gaps) else low, row)
            if cut > low:
                high = cut
                break
            high = min(len(data), high + WINDOW)
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = inside_word[part]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        rows = at[np.searchsorted(at, low):np.searchsorted(at, high)] - low
        first[rows] |= inside[1:-1][rows]
        rows = rows[rows > 0] - 1
        last[rows] |= inside[1:-1][rows]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _Powers.get(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up, out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
        starts.append(first + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Per row the sorted, distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, at = word_hashes(column)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i:i + len(runs)]
    runs, out = mix(runs, size), []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for w in words[a:b]:
                whole = whole * np.uint64(_BASE) + w
            out.append(mix(whole, b - a))
        else:
            out.append(NO_WORD)
    return out
