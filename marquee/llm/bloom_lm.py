"""Language-model scoring with a log-frequency Bloom filter of n-gram counts.

The filter holds quantised counts (Talbot and Osborne, 2007): a count of level q is stored as the
q keys (n-gram, 1) to (n-gram, q), and read back by probing level after level until one is missing.
Every word pair of the training texts is stored. The filter is cut by key hash into as many blocks
of bounded size as the texts need. Texts are tokenized once, in chunks: a chunk sends its distinct
words and pairs to their blocks, and each block sends back their counts over all chunks. So the
work grows with the texts, and no task or broadcast holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mix, parts, word_hashes
from marquee.session import materialize

STEP = 1.25  # ratio of neighbouring count levels
PROBES, BITS = 6, 10  # hash functions, and bits per stored key
END = np.uint64(0x5EEDED)  # the token after a text's last word
_PAIR = np.uint64(0xA24BAED4963EE407)
PRIOR = 100.0  # weight of single-word probabilities, in occurrences of the word before
CHUNK = 1 << 21  # tokens that a task looks up together, or one text
BLOCK = 1 << 23  # bytes of text for each block of the filter


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each row's words, and where each row starts."""
    words, at = word_hashes(column)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Even hashes, so that the lowest bit is free for a mark."""
    return mix(first * _PAIR + second, 3) & ~np.uint64(1)


class CountFilter:
    """Quantised counts (1 or more) of 64-bit keys in one bit array, without the keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)
        self.top = int(levels.max(initial=0))
        self.size = max(64, int(levels.sum()) * BITS)
        self.bits = np.zeros(self.size // 8 + 1, np.uint8)
        for level in range(1, self.top + 1):
            keep = levels >= level
            keys, levels = keys[keep], levels[keep]
            for place in self._places(keys, level):
                np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        a = mix(keys, 100 + level)
        b = mix(a, 99) | np.uint64(1)
        for i in range(PROBES):
            yield (a + np.uint64(i) * b) % np.uint64(self.size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Each key's count level; 0 for a key that is not stored."""
        levels, live = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for level in range(1, self.top + 1):
            found = np.ones(len(live), bool)
            for place in self._places(keys[live], level):
                found &= self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
            live = live[found]
            if not len(live):
                break
            levels[live] = level
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return level_counts(self.levels(keys))


def level_counts(levels: np.ndarray) -> np.ndarray:
    """The least count of each level, so that the counts of a word's successors never exceed its own; 0 for level 0."""
    return np.where(levels > 0, STEP**(levels - 1.0), 0.0)


def _before(ids: np.ndarray, at: np.ndarray, start=END) -> np.ndarray:
    """Each token's predecessor; a text starts after an END."""
    out = np.append(ids[:1], ids[:-1])
    out[at[:-1]] = start
    return out


def _cuts(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Where each block's part of the sorted keys starts, and the end."""
    bounds = [(b << 64) // blocks for b in range(1, blocks)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(bounds, np.uint64)), [len(keys)]])


def _pack(ids: np.ndarray) -> bytes:
    """Small numbers as compressed byte planes."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


_ASKED = "block long, chunk long, words binary, word_n binary, pairs binary, pair_n binary, texts binary, ids binary, ranks binary"
_ANSWERED = "chunk long, block long, words binary, word_n binary, levels binary, texts binary, ids binary, ranks binary, " \
    "total long, distinct long"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table({name: pa.array(c, pa.int64() if kind == "long" else pa.binary())
                     for (name, kind), c in zip(fields, columns)})


def _asked(blocks: int):
    """Per chunk of texts and block: the distinct words and pairs with their counts in training
    texts. One block of each chunk also carries its texts' ids and tokens."""
    def chunk(number: int, held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> pa.Table:
        texts = pa.Table.from_batches([b for b, _, _ in held]).combine_chunks()
        ids, sizes = np.concatenate([x for _, x, _ in held]), np.concatenate([np.diff(at) for _, _, at in held])
        texts = texts.append_column("n_tokens", pa.array(sizes))
        train = np.repeat(~texts["held_out"].to_numpy(), sizes)
        pairs = pair_keys(_before(ids, np.append(0, np.cumsum(sizes))), ids) | train
        pairs.sort()
        start = np.flatnonzero(np.append(True, pairs[1:] >> np.uint64(1) != pairs[:-1] >> np.uint64(1)))
        pair_n = np.add.reduceat(pairs & np.uint64(1), start).astype(np.uint32)
        pairs = pairs[start] & ~np.uint64(1)
        words, place = np.unique(ids, return_inverse=True)
        word_n = np.bincount(place[train], minlength=len(words)).astype(np.uint32)
        order = np.argsort(-np.bincount(place), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, texts.schema) as out:
            out.write_table(texts)
        own, w, p = int(mix(np.array([number], np.uint64))[0]) % blocks, _cuts(words, blocks), _cuts(pairs, blocks)
        short = (pairs >> np.uint64(1)).astype(np.uint32)  # tells pairs of one block apart
        return _table([(b, number, words[w[b]:w[b + 1]].tobytes(), word_n[w[b]:w[b + 1]].tobytes(),
                        short[p[b]:p[b + 1]].tobytes(), _pack(pair_n[p[b]:p[b + 1]]),
                        *((sink.getvalue().to_pybytes(), _pack(rank[place]), rank.tobytes()) if b == own else (None,) * 3))
                       for b in range(blocks) if b == own or w[b] < w[b + 1] or p[b] < p[b + 1]], _ASKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, seen = TaskContext.get().partitionId() << 32, [], 0
        for b in parts(batches, 2):
            ids, at = tokens(b.column(2))
            held.append((b.select([0, 1]), ids, at))
            seen += len(ids)
            if seen >= CHUNK:
                yield from chunk(number, held).to_batches()
                number, held, seen = number + 1, [], 0
        if held:
            yield from chunk(number, held).to_batches()
    return run


def _answered(table: pa.Table) -> pa.Table:
    """One block: its exact word counts and its part of the filter, read for every chunk."""
    rows = table.to_pylist()
    words = [np.frombuffer(r["words"], np.uint64) for r in rows]
    pairs = [np.frombuffer(r["pairs"], np.uint32) for r in rows]
    distinct, place = np.unique(np.concatenate(words), return_inverse=True)
    n = np.bincount(place, np.concatenate([np.frombuffer(r["word_n"], np.uint32) for r in rows]),
                    len(distinct)).astype(np.int64)
    word_n = np.split(n[place], np.cumsum([len(x) for x in words])[:-1])
    keys, place = np.unique(np.concatenate(pairs), return_inverse=True)
    pair_n = np.bincount(place, np.concatenate([_unpack(r["pair_n"], len(x)) for r, x in zip(rows, pairs)]), len(keys))
    keys = keys.astype(np.uint64)
    levels = CountFilter(keys[pair_n > 0], pair_n[pair_n > 0]).levels(keys)
    levels = np.split(levels[place], np.cumsum([len(x) for x in pairs])[:-1])
    return _table([(r["chunk"], r["block"], r["words"], c.tobytes(), q.tobytes(), r["texts"], r["ids"], r["ranks"],
                    0 if i else int(n.sum()), 0 if i else int((n > 0).sum()))
                   for i, (r, c, q) in enumerate(zip(rows, word_n, levels))], _ANSWERED)


def _scored(total: int, distinct: int):
    """Scores of one chunk's texts, from the answers of all blocks."""
    mass = total + distinct + 1

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        words, count, levels = (np.frombuffer(b"".join(r[c] for r in rows), kind) for c, kind in (
            ("words", np.uint64), ("word_n", np.int64), ("levels", np.uint8)))
        own = next(r for r in rows if r["texts"] is not None)
        texts = pa.ipc.open_stream(own["texts"]).read_all()
        sizes = texts["n_tokens"].to_numpy()
        at = np.append(0, np.cumsum(sizes))
        place = np.argsort(np.frombuffer(own["ranks"], np.uint32))[_unpack(own["ids"], at[-1])]
        ids = words[place]
        before = _before(ids, at)
        pair = level_counts(levels)[np.unique(pair_keys(before, ids), return_inverse=True)[1]]
        single = (count[place] + 1) / mass
        first = _before(count[place], at, count[np.searchsorted(words, END)])
        score = np.log10(np.minimum((pair + PRIOR * single) / (first + PRIOR), 1.0))
        known, base, score = (np.add.reduceat(x, at[:-1]) for x in (
            (count[place] > 0).astype(np.int64), np.log10(single), score))
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": sizes, "n_known": known,
                         "train_tokens": np.full(len(sizes), total), "base_score": base, "score": score})
    return run


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where the SQL condition ``held_out`` is false. Tokens are the
    words (see ``words``) and one end per text. ``base_score`` is the log10 probability under exact
    add-one word frequencies, ``score`` that under a bigram model: the filter's pair counts,
    smoothed with those frequencies by a Dirichlet prior. ``n_known`` counts tokens seen in
    training. A null text has only its end. A null condition counts as held out. Repeated rows are
    repeated in the result. Without training texts every token is unknown.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"),
                       F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = docs.mapInArrow(_asked(-(-size // BLOCK) or 1), _ASKED)
    answers = materialize(asked.groupBy("block").applyInArrow(_answered, _ANSWERED), "ngram_counts")
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    return answers.groupBy("chunk").applyInArrow(
        _scored(total, distinct), "doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", held_out boolean, "
        "n_tokens long, n_known long, train_tokens long, base_score double, score double")
