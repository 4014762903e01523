"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized once into pieces of at most one sequence. Pieces are dealt by hash into
groups of bounded size, and each group is packed by bin completion, so the work spreads over the
cluster and each group wastes at most a part of its last sequence beyond the optimum.
"""

from __future__ import annotations

import json
import os
import zlib
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

GROUP = 20_000  # pieces packed together
DEPTH = 50  # lengths up to which all sets around a document are tried
TOKENIZED = 1 << 18  # characters tokenized at a time
# The published split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def encoding(path: str):
    """The byte-level BPE in a rank file, with the added tokens of the JSON file beside it."""
    import tiktoken

    with open(path.removesuffix(".tiktoken") + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(path, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str, path: str, end: int = 0) -> np.ndarray:
    """A text's token ids and the end id. Added tokens in the text get their own ids. A long text is
    cut before single spaces between words, where tokens never join, so that it is tokenized in
    bounded memory."""
    encode, parts, low = encoding(path).encode, [], 0
    while low < len(text):
        high = low + TOKENIZED
        while high < len(text) and not (text[high] == " " and not text[high - 1].isspace()
                                        and not text[high + 1:high + 2].isspace() and high + 1 < len(text)):
            high += 1
        parts.append(np.array(encode(text[low:high], allowed_special="all"), np.uint32))
        low = high
    return np.concatenate([*parts, np.array([end], np.uint32)])


def _pieces(path: str, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = token_ids(text.as_py() or "", path)
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for k, (a, z) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[a:z].astype("<u4")
                    rows.append((doc_id, k, a, z - a, zlib.crc32(part.tobytes()), part if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array([x.astype(np.int32) for x in columns[5]], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)
    return run


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 2048, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``size`` tokens: doc_id, piece, start, length, ids_crc32
    and, if asked for, the ids. Only longer documents are cut; their first piece may be shorter.
    A null text counts as empty and has only the end token; rows without an id are left out."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    return docs.mapInArrow(_pieces(path, size, with_ids), schema)


class _Lengths:
    """A multiset of lengths that finds its largest member up to a bound at once."""

    def __init__(self, lengths):
        self.count: dict[int, int] = {}
        self.bits = 0
        for x in lengths:
            self.add(x)

    def add(self, x: int) -> None:
        self.count[x] = self.count.get(x, 0) + 1
        self.bits |= 1 << x

    def take(self, x: int) -> None:
        self.count[x] -= 1
        if not self.count[x]:
            self.bits ^= 1 << x

    def largest(self, most: int) -> int:
        """0 if there is none."""
        return max(0, (self.bits & (2 << most) - 1).bit_length() - 1)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that has room for it."""
    rooms, by_room, full = 1 << size, {}, []
    for x in sorted(lengths, reverse=True):
        fitting = rooms >> x
        room = x + (fitting & -fitting).bit_length() - 1
        held = by_room.get(room)
        if held:
            chosen = held.pop()
            if not held and room != size:
                rooms ^= 1 << room
        else:
            chosen = []
            full.append(chosen)
        chosen.append(x)
        by_room.setdefault(room - x, []).append(chosen)
        rooms |= 1 << (room - x)
    return full


def _sets(left: _Lengths, room: int, most: int, way: list[int]) -> Iterator[tuple[int, list[int], bool]]:
    """Sets of lengths that fit in ``room``, larger lengths first, each with the room it leaves and
    whether it is dominated: another length still fits, or a longer one in place of one of its own."""
    x, more = left.largest(min(room, most)), []
    while x and len(way) >= DEPTH:  # many small lengths: only the longest-first set of the rest
        left.take(x)
        more.append(x)
        room -= x
        x = left.largest(min(room, x))
    if more:
        for y in more:
            left.add(y)
        yield room, way + more, False
        return
    if not x:
        yield room, list(way), bool(left.largest(room)) or any(left.largest(y + room) > y for y in way)
    while x:
        left.take(x)
        way.append(x)
        try:
            yield from _sets(left, room - x, x, way)
        finally:  # also when the caller stops early
            way.pop()
            left.add(x)
        x = left.largest(x - 1)


def _fillings(left: _Lengths, room: int, width: int) -> list[tuple[int, list[int]]]:
    """The undominated ways among the first ``width`` to fill ``room``, least waste first."""
    sets = _sets(left, room, room, [])
    found = [(free, way) for free, way, dominated in islice(sets, width) if not dominated]
    sets.close()
    return sorted(found, key=lambda w: w[0])


def complete_bins(lengths: list[int], size: int, width: int = 64, steps: int = 5) -> list[list[int]]:
    """Lengths grouped into as few sums of at most ``size`` as found.

    Depth-first search by bin completion: each step fills the sequence around the largest length
    left, tries its undominated fillings by waste, and turns back when the waste so far rules out
    an improvement on the best solution, which starts as the best-fit one. It ends at a proven
    optimum or after ``steps`` tries a sequence.
    """
    best = best_fit(lengths, size)
    total = sum(lengths)
    bound, tries = -(-total // size), steps * len(best)
    if len(best) <= bound:
        return best
    left, chosen, waste = _Lengths(lengths), [], 0
    stack: list[list] = []
    down = True
    while tries and len(best) > bound:
        allowed = (len(best) - 1) * size - total
        if down:
            tries -= 1
            head = left.largest(size)
            if not head:
                best, down = [list(c) for c in chosen], False
                continue
            left.take(head)
            stack.append([head, _fillings(left, size - head, width)[::-1], None])
        head, ways, now = stack[-1]
        if now is not None:
            for x in chosen.pop()[1:]:
                left.add(x)
            waste -= now
            stack[-1][2] = None
        if ways and waste + ways[-1][0] <= allowed:
            free, way = ways.pop()
            for x in way:
                left.take(x)
            chosen.append([head, *way])
            waste += free
            stack[-1][2] = free
            down = True
        else:
            left.add(head)
            stack.pop()
            down = False
            if not stack:
                break
    return best


def _pack_group(size: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        places: dict[int, list[tuple[int, int]]] = {}
        for number, bin_ in enumerate(complete_bins(lengths, size)):
            at = 0
            for x in bin_:
                places.setdefault(x, []).append((number, at))
                at += x
        spots = [places[x].pop() for x in lengths]
        group = table["pack"].to_pylist()
        return table.drop_columns(["pack"]).append_column(
            "sequence_id", pa.array([(g << 24) + s[0] for g, s in zip(group, spots)], pa.int64())).append_column(
            "offset", pa.array([s[1] for s in spots], pa.int64()))
    return run


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces (columns doc_id, piece, start, length, ids_crc32).

    A piece that fills a sequence has it to itself. The others are packed in groups of about
    ``GROUP`` pieces. An empty table gives no rows."""
    pieces = materialize(pieces, "pieces").select(
        "doc_id", "piece", "start", "length", "ids_crc32")
    open_ = pieces.where(F.col("length") < size)
    groups = -(-open_.count() // GROUP) or 1
    key = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("pack")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    packed = open_.select("*", key).groupBy("pack").applyInArrow(_pack_group(size), schema)
    whole = pieces.where(F.col("length") == size).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.union(whole)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 2048) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most ``size`` tokens: one row per
    piece with its sequence and its place there. See ``token_pieces`` for nulls and odd rows."""
    return pack_pieces(token_pieces(docs, tokenizer_dir, size), size)
