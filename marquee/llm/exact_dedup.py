"""Exact duplicate removal with a cuckoo-filter index of live text digests.

Each task keeps an index of the digests it has seen, so a group of copies leaves it as one row;
the survivors are dealt out by digest and indexed again. A group of any size thus costs each
second task at most one row per first task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

FLUSH = 500_000  # live digests a first-pass task holds before it hands them on


class DigestIndex:
    """Maps live digests to values: a cuckoo filter in front of the stored keys.

    The filter has buckets of four 16-bit fingerprints; a digest's fingerprint is in one of two
    buckets. A fingerprint that matches is verified against the full digest stored for its slot.
    When an insertion finds no room, the filter doubles and is refilled from the stored digests.
    """

    SLOTS, KICKS = 4, 200

    def __init__(self, buckets: int = 1024):
        self.buckets = 1 << max(0, buckets - 1).bit_length()
        self.digests: list[bytes | None] = []
        self.values: list = []
        self.free: list[int] = []
        self._clear()

    def __len__(self) -> int:
        return len(self.digests) - len(self.free)

    def _clear(self) -> None:
        self.marks = array("H", bytes(2 * self.SLOTS * self.buckets))
        self.entries = array("q", bytes(8 * self.SLOTS * self.buckets))

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.buckets - 1)

    def _place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:8], "little") & self.buckets - 1, int.from_bytes(digest[8:10], "little") or 1

    def _slot(self, digest: bytes) -> int:
        bucket, mark = self._place(digest)
        for b in (bucket, self._other(bucket, mark)):
            for s in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if self.marks[s] == mark and self.digests[self.entries[s]] == digest:
                    return s
        return -1

    def get(self, digest: bytes, default=None):
        s = self._slot(digest)
        return default if s < 0 else self.values[self.entries[s]]

    def delete(self, digest: bytes) -> bool:
        s = self._slot(digest)
        if s < 0:
            return False
        self.marks[s], entry = 0, self.entries[s]
        self.digests[entry] = self.values[entry] = None
        self.free.append(entry)
        return True

    def insert(self, digest: bytes, value) -> None:
        """Store a digest that is not live yet."""
        entry = self.free.pop() if self.free else len(self.digests)
        if entry == len(self.digests):
            self.digests.append(digest)
            self.values.append(value)
        else:
            self.digests[entry], self.values[entry] = digest, value
        if not self._settle(entry):
            self._grow()

    def _settle(self, entry: int) -> bool:
        bucket, mark = self._place(self.digests[entry])
        for b in (bucket, self._other(bucket, mark)):
            for s in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if not self.marks[s]:
                    self.marks[s], self.entries[s] = mark, entry
                    return True
        for kick in range(self.KICKS):
            s = bucket * self.SLOTS + kick % self.SLOTS
            mark, self.marks[s] = self.marks[s], mark
            entry, self.entries[s] = self.entries[s], entry
            bucket = self._other(bucket, mark)
            for s in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if not self.marks[s]:
                    self.marks[s], self.entries[s] = mark, entry
                    return True
        return False

    def _grow(self) -> None:
        while True:
            self.buckets *= 2
            self._clear()
            if all(self._settle(e) for e, d in enumerate(self.digests) if d is not None):
                return

    def items(self) -> Iterator[tuple[bytes, object]]:
        return ((d, v) for d, v in zip(self.digests, self.values) if d is not None)


def _keep_largest(index: DigestIndex, digest: bytes, doc_id: int, copies: int) -> None:
    """Let the larger id of two copies live on under their digest."""
    live = index.get(digest)
    if live is None:
        index.insert(digest, (doc_id, copies))
        return
    index.delete(digest)
    index.insert(digest, (max(doc_id, live[0]), copies + live[1]))


def _live(flush: int | None):
    def rows(index: DigestIndex) -> Iterator[pa.RecordBatch]:
        found = list(index.items())
        for i in range(0, len(found), 50_000):
            part = found[i:i + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in part], pa.binary()), pa.array([v[0] for _, v in part], pa.int64()),
                 pa.array([v[1] for _, v in part], pa.int64())], ["digest", "keep_id", "group_size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                _keep_largest(index, *row)
            if flush and len(index) >= flush:
                yield from rows(index)
                index = DigestIndex()
        yield from rows(index)
    return run


def normalised(text: Column) -> Column:
    """Text as it is compared: null is empty, and A-Z are in lower case."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of equal
    texts the row with the largest id is kept; repeated rows of that id are all marked as kept.
    Rows without an id are left out. Other columns are ignored; an empty table gives no rows.
    """
    digests = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest"))
    digests = materialize(digests, "digests")
    schema = "digest binary, keep_id long, group_size long"
    first = digests.select("digest", "doc_id", F.lit(1).cast("long").alias("copies")).mapInArrow(_live(FLUSH), schema)
    # A task's index holds about FLUSH digests, however many there are.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-digests.count() // FLUSH))
    live = first.repartition(tasks, "digest").mapInArrow(_live(None), schema)
    return digests.join(live, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
