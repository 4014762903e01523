"""Finds and removes passages of benchmark items in a corpus, with a generalised suffix automaton.

The automaton of the items' words has a state for each set of places where the same stretches end. A
document's words are fed to it one by one; it keeps the longest stretch of item words that ends at the
current word. Where this reaches ``window`` words, the last ``window`` of them stand in an item. An item
with fewer words counts where it occurs whole.

Items are dealt into blocks of about ``BLOCK`` bytes by a hash. The automaton of one block at a time is
built and broadcast, and a task holds one, however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import parts

BLOCK = 1 << 21
_INSIDE = rb"0-9a-zA-Z\x80-\xFF"
_WORD = re.compile(rb"[" + _INSIDE + rb"]+")
_TO_WORDS = bytes(b if _WORD.match(bytes([b])) else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """A text's runs of digits, letters and bytes beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Automaton:
    """All stretches of words of a set of items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        coded = [(name, [self.number.setdefault(w, len(self.number)) for w in words]) for name, words in items if words]
        self.width = len(self.number)
        self.next: dict[int, int] = {}  # state * width + word: state
        self.link, self.length = [-1], [0]
        self.moves: list[list[int]] | None = [[]]  # the words that lead on from each state
        for _, words in coded:
            state = 0
            for w in words:
                state = self._extend(state, w)
        self.moves = None
        self._name_items(coded)

    def _state(self, length: int, link: int) -> int:
        self.link.append(link)
        self.length.append(length)
        self.moves.append([])
        return len(self.link) - 1

    def _set(self, state: int, word: int, to: int) -> None:
        key = state * self.width + word
        if key not in self.next:
            self.moves[state].append(word)
        self.next[key] = to

    def _split(self, state: int, word: int, to: int) -> int:
        """A state for the stretches in ``to`` that are at most one word longer than ``state``'s."""
        if self.length[to] == self.length[state] + 1:
            return to
        short = self._state(self.length[state] + 1, self.link[to])
        for w in self.moves[to]:
            self._set(short, w, self.next[to * self.width + w])
        self.link[to] = short
        while state >= 0 and self.next.get(state * self.width + word) == to:
            self.next[state * self.width + word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: int) -> int:
        known = self.next.get(last * self.width + word)
        if known is not None:
            return self._split(last, word, known)
        new, state = self._state(self.length[last] + 1, 0), last
        while state >= 0 and state * self.width + word not in self.next:
            self._set(state, word, new)
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state * self.width + word])
        return new

    def _name_items(self, coded: list[tuple[str | None, list[int]]]) -> None:
        """Which items hold the windows, or are the short items, that end in a state."""
        link, length, window = self.link, self.length, self.window
        self.holder = [0] * len(link)  # the state of the last ``window`` words of a state's stretches
        for state in sorted(range(len(link)), key=length.__getitem__):
            if length[state] >= window:
                self.holder[state] = state if length[link[state]] < window else self.holder[link[state]]
        self.items: dict[int, set] = {}
        self.short: dict[int, dict[int, set]] = {}
        for name, words in coded:
            state = 0
            for i, w in enumerate(words):
                state = self.next[state * self.width + w]
                if i + 1 >= window:
                    self.items.setdefault(self.holder[state], set()).add(name)
            if len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(name)
        self.above = [-1] * len(link)  # the nearest state with short items, itself included
        for state in sorted(range(len(link)), key=length.__getitem__):
            self.above[state] = state if state in self.short else self.above[link[state]] if state else -1

    def spans(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """The stretches [first, end) of ``words`` that items cover, apart and in order, and these items."""
        follow, link, length, width, window = self.next.get, self.link, self.length, self.width, self.window
        above, found, items, state, matched = self.above, [], set(), 0, 0
        for i, w in enumerate(map(self.number.get, words)):
            if w is None:
                state = matched = 0
                continue
            to = follow(state * width + w)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = follow(state * width + w)
            state, matched = to, matched + 1
            covered = 0
            if matched >= window:
                covered = window
                items |= self.items[self.holder[state]]
            near = above[state]
            while near >= 0:
                for n, names in self.short[near].items():
                    if n <= matched:
                        covered = max(covered, n)
                        items |= names
                near = above[link[near]] if near else -1
            if covered:
                first = i + 1 - covered
                while found and found[-1][1] >= first:
                    first = min(first, found.pop()[0])
                found.append([first, i + 1])
        return found, items


def _scan(automaton, last: bool, max_share: float, with_text: bool):
    """Add what one block of items covers; after the last block also cut the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches, 1):
            spans, items, counts, texts = b.column(3).to_pylist(), b.column(4).to_pylist(), [], b.column(1).to_pylist()
            for i, text in enumerate(texts):
                words = words_of(text)
                counts.append(len(words))
                more, names = automaton.value.spans(words)
                if more:
                    spans[i] = _merged(spans[i], more)
                    items[i] = sorted({*items[i], *(n for n in names if n is not None)})
                if last:
                    texts[i] = _without(text, spans[i], counts[-1], max_share) if with_text else None
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(texts, pa.string()) if last else b.column(1), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"])
    return run


def _merged(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, end in sorted([*a, *b]):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def _without(text: str | None, spans: list[list[int]], n_words: int, max_share: float) -> str | None:
    """``text`` without the covered words and what stands between them; None if they exceed ``max_share``."""
    if not spans:
        return text
    if sum(end - first for first, end in spans) > max_share * n_words:
        return None
    data, at = text.encode(), 0
    places, out = [m.span() for m in _WORD.finditer(data)], []
    for first, end in spans:
        out.append(data[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*out, data[at:]]).decode()


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Automaton]:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK) or 1
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    for i in range(blocks):
        rows = benchmark.where(block == i).distinct().collect() if size else []
        yield Automaton([(name, words_of(text)) for name, text in sorted(rows, key=repr)], window)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5,
                          with_text: bool = True, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id") -> DataFrame:
    """One row per document: doc_id, text, n_words, spans (first word and end of each stretch that
    stands in an item), items (the ids of the items whose windows occur, sorted as text).

    ``text`` has lost these stretches, and is null where they make up more than ``max_share`` of its words;
    without ``with_text`` it is always null. Words are runs of digits, letters and characters beyond
    ASCII, in lower case. A null text has no words and stays null. Items without words match nothing, those
    without an id mark words but are not listed, and repeated items count once. Repeated documents are
    treated alike. Other columns are ignored. No rows are shuffled; a task holds 4 MB of texts at a time,
    or one longer text, with about 100 bytes for each of its words.
    """
    none = F.array().cast("array<array<long>>"), F.array().cast("array<string>")
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.lit(0).cast("long").alias("n_words"), none[0].alias("spans"), none[1].alias("items"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in _blocks(items, window)]
    for a in automata:
        found = found.mapInArrow(_scan(a, a is automata[-1], max_share, with_text), found.schema)
    return found
