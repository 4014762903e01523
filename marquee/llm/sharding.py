"""Placement of rows on named shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. Shards take
turns, each claiming its next free slot, until the table is full. A key hashes to a slot, so
placement is one lookup, shares are even within one slot, and a change of the shard list moves
few keys besides those of the shards that left.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def _number(name: str, salt: bytes) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8, person=salt).digest(), "big")


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position in ``shards`` of its owner. ``slots`` must be prime, so that any
    step visits every slot, and should be at least 100 times the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and distinct")
    if len(shards) > slots or slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime of at least the number of shards")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = [_number(s, b"offset") % slots for s in shards]
    step = [_number(s, b"step") % (slots - 1) + 1 for s in shards]
    owner, left = [-1] * slots, slots
    while True:
        for i in turns:
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            left -= 1
            if not left:
                return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table (slot, shard): always ``slots`` rows."""
    rows = [(slot, shards[i]) for slot, i in enumerate(fill_slots(shards, slots))]
    return spark.createDataFrame(rows, "slot long, shard string")


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS,
                  slot_col: str = "slot", shard_col: str = "shard") -> DataFrame:
    """Add each row's slot and shard by its key columns; existing columns of those names are replaced.

    Equal keys always share a shard; a null key is a key like any other. The table is broadcast,
    which is safe as its size is ``slots`` whatever the data, so no row is shuffled.
    """
    rows, table = df.alias("rows"), slot_table(df.sparkSession, shards, slots).alias("table")
    key_slot = F.pmod(F.xxhash64(*[F.col(f"rows.`{k}`") for k in keys]), F.lit(slots))
    keep = [F.col(f"rows.`{c}`") for c in df.columns if c not in (slot_col, shard_col)]
    return rows.join(F.broadcast(table), key_slot == F.col("table.slot")).select(
        *keep, F.col("table.slot").alias(slot_col), F.col("table.shard").alias(shard_col))


def write_shards(df: DataFrame, path: str, keys: list[str], shards: list[str], slots: int = SLOTS) -> None:
    """Write a new folder of Parquet files, one subfolder per shard."""
    assign_shards(df, keys, shards, slots).write.partitionBy("shard").parquet(path)
