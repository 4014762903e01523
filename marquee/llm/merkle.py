"""A Merkle manifest of a table: every row's digest, a tree over each group's rows, and proofs.

Rows of a group ascend by key. Every ``FAN`` consecutive nodes, the last run perhaps fewer, become
the digest of their hex digests, until one node is left. The groups' roots, in the order of the
groups, form a last tree in the same way.

The trees are stored as aligned blocks of ``FAN ** DEPTH`` nodes and their ancestors, one table row
each, in van Emde Boas order: a block is split at half its height, the top part stored first and then
each part below it, all split again in the same way. Wherever a path goes, most of its steps stay
close together, whatever the size of a cache or page. ``address`` finds a node by arithmetic, for
construction as for the siblings of a proof. The blocks' roots are the nodes of the next layer of
blocks, so a tree of any size takes a few layers, and no task holds more than a block.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import with_range_bucket
from marquee.session import materialize

FAN, DEPTH, HEX = 8, 4, 64
_NODE = f"S{HEX}"


def _nodes(height: int) -> int:
    """Nodes of a full tree with ``height`` levels."""
    return (FAN ** height - 1) // (FAN - 1)


def address(height: int, level: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of ``level`` (0: the root) of a tree with ``height`` levels are stored."""
    if height == 1:
        return np.zeros_like(index)
    top = height // 2
    if level < top:
        return address(top, level, index)
    below = FAN ** (level - top)
    return _nodes(top) + index // below * _nodes(height - top) + address(height - top, level - top, index % below)


def _levels(count: int, whole: bool) -> int:
    """Levels of a block with ``count`` nodes; ``whole`` if no other block belongs to its tree."""
    if not whole:
        return DEPTH + 1
    height = 1
    while FAN ** (height - 1) < count:
        height += 1
    return height


def _digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


def store_block(leaves: list[bytes], whole: bool) -> np.ndarray:
    """All nodes of one block in van Emde Boas order, as hex digests; the root comes first."""
    height = _levels(len(leaves), whole)
    block = np.zeros(_nodes(height), _NODE)
    level = np.array(leaves, _NODE)
    for depth in range(height - 1, 0, -1):
        block[address(height, depth, np.arange(len(level)))] = level
        runs, step = level.tobytes(), FAN * HEX
        level = np.array([_digest(runs[i:i + step]) for i in range(0, len(runs), step)], _NODE)
    block[0] = level[0]
    return block


def paths(block: np.ndarray, count: int, whole: bool) -> list[list[tuple[int, bytes]]]:
    """For each of a block's ``count`` lowest nodes its place among its siblings and their digests,
    level by level up to the block's root."""
    height, found = _levels(count, whole), [[] for _ in range(count)]
    width = count
    for depth in range(height - 1, 0, -1):
        runs, step = block[address(height, depth, np.arange(width))].tobytes(), FAN * HEX
        steps = []
        for i in range(0, len(runs), HEX):
            run = runs[i - i % step:i - i % step + step]
            steps.append((i % step // HEX, run[:i % step] + run[i % step + HEX:]))
        below = FAN ** (height - 1 - depth)
        for i in range(count):
            found[i].append(steps[i // below])
        width = -(-width // FAN)
    return found


def fold(node: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that ``node`` leads to over its siblings."""
    for place, others in path:
        node = _digest(others[:place * HEX] + node + others[place * HEX:])
    return node


_BLOCKS = "tree string, block long, blocks long, nodes_below long, whole boolean, root string, nodes binary"
_PATHS = "tree string, position long, subroot string, path array<struct<place: int, others: binary>>"


def _store(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("position")
    size = rows["size"][0].as_py()
    whole = size <= FAN ** DEPTH
    block = store_block([d.encode() for d in rows["digest"].to_pylist()], whole)
    return pa.table({"tree": rows["tree"].slice(0, 1), "block": rows["block"].slice(0, 1),
                     "blocks": pa.array([-(-size // FAN ** DEPTH)]), "nodes_below": pa.array([rows.num_rows]),
                     "whole": pa.array([whole]), "root": pa.array([block[0].decode()]),
                     "nodes": pa.array([block.tobytes()], pa.binary())})


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {FAN ** DEPTH}"))


def store_trees(nodes: DataFrame) -> list[DataFrame]:
    """The layers of blocks over ``nodes`` (tree, position from 0, size of the tree, digest), lowest
    first. In the last layer each tree has one block, whose root is the tree's."""
    layers, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while not layers or largest > 1:
        nodes = _with_block(nodes.select("tree", "position", "size", "digest"))
        layers.append(materialize(nodes.groupBy("tree", "block").applyInArrow(_store, _BLOCKS), "merkle_blocks"))
        nodes = layers[-1].select("tree", F.col("block").alias("position"), F.col("blocks").alias("size"),
                                  F.col("root").alias("digest"))
        largest = -(-largest // FAN ** DEPTH)
    return layers


def _block_paths(block: dict) -> list[list[tuple[int, bytes]]]:
    """The paths of a block's lowest nodes up to the root of everything."""
    above = [(step["place"], step["others"]) for step in block["path"]]
    nodes = np.frombuffer(block["nodes"], _NODE)
    return [path + above for path in paths(nodes, block["nodes_below"], block["whole"])]


def _descend(rows: pa.Table) -> pa.Table:
    block = rows.to_pylist()[0]
    found = [[{"place": p, "others": o} for p, o in path] for path in _block_paths(block)]
    n, first = len(found), block["block"] * FAN ** DEPTH
    return pa.table({"tree": pa.array([block["tree"]] * n, pa.string()), "position": pa.array(range(first, first + n)),
                     "subroot": pa.array([block["subroot"]] * n, pa.string()),
                     "path": pa.array(found, pa.list_(pa.struct([("place", pa.int32()), ("others", pa.binary())])))})


def _below(layer: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks of a layer with the path and subroot above their roots."""
    return layer.join(above.withColumnRenamed("position", "block"), ["tree", "block"])


def _prove(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    leaves, block = leaves.sort_by("position"), blocks.to_pylist()[0]
    found = _block_paths(block)
    proofs = [sha256(b"".join(others for _, others in path)).hexdigest() for path in found]
    folded = [fold(digest.encode(), path).decode() for digest, path in zip(leaves["found"].to_pylist(), found)]
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"],
                     "subroot": pa.array([block["subroot"]] * len(found), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def row_digest(columns: list[str], found: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row as lowercase hex. Each value counts as its length in bytes, ':' and its text, a
    null as '-', so that no two different rows are hashed from the same bytes. ``found`` replaces values."""
    parts = []
    for name in columns:
        text = (found or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def audit(docs: DataFrame, columns: list[str], found: dict[str, Column], id_col: str = "doc_id",
          group_col: str = "lang") -> DataFrame:
    """Commit to all rows of ``docs``, then check each row as it is found later.

    ``found`` maps columns to the values that the later reader sees. One row per document: doc_id,
    leaf (its digest), subroot (of its group's tree), root (of everything), proof_sha256 (of its
    siblings' digests on the way to the root), folded_root (what the row found leads to over these
    siblings) and verified (whether that is the root).

    Groups are ordered by their name's bytes, a null first, in one task that reads a row per group;
    rows of a group ascend by id, a null last, and equal ids by digest. Repeated rows are leaves of
    their own. A null value has a digest, also in the group column; texts of any length are hashed
    in the JVM, and only digests are shuffled. Other columns are ignored. An empty table has no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).cast("long").alias("doc_id"), row_digest(columns).alias("digest"),
                         row_digest(columns, found).alias("found"))
    leaves = with_range_bucket(materialize(leaves, "leaves"), "doc_id")
    leaves = leaves.withColumn("part", F.coalesce("_range_bucket", F.lit(2 ** 31 - 1)))  # no id: the last part
    sizes = leaves.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    sizes = sizes.select("tree", "part", F.sum("rows").over(whole).alias("size"),
                         (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("doc_id", "digest"))
    leaves = leaves.withColumn("place", place).join(sizes, ["tree", "part"]).select(
        "tree", (F.col("before") + F.col("place") - 1).alias("position"), "size", "doc_id", "digest", "found")
    leaves = materialize(leaves, "placed_leaves")

    layers = store_trees(leaves)
    groups = layers[-1].select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long")
                               .alias("position"), F.count("*").over(Window.partitionBy()).alias("size"),
                               F.col("root").alias("digest"), F.col("tree").alias("group"))
    groups = materialize(groups, "subroots")
    top = store_trees(groups)
    found_root = top[-1].first()
    root = F.lit(found_root["root"] if found_root else None).cast("string")

    none = F.array().cast("array<struct<place: int, others: binary>>")
    above = top[-1].select("tree", F.col("block").alias("position"), F.lit(None).cast("string").alias("subroot"), none.alias("path"))
    for layer in reversed(top):
        above = _below(layer, above).groupBy("tree", "block").applyInArrow(_descend, _PATHS)
    above = groups.join(above.select("position", "path"), "position").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "path")
    for layer in reversed(layers[1:]):
        above = _below(layer, above).groupBy("tree", "block").applyInArrow(_descend, _PATHS)
    proofs = _with_block(leaves).groupBy("tree", "block").cogroup(_below(layers[0], above).groupBy("tree", "block")) \
        .applyInArrow(_prove, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proofs.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
