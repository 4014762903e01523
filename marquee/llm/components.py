"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def _to_minimum(pairs: DataFrame) -> DataFrame:
    """Add to each (node, other) the smallest id among the node and its others."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return pairs.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (columns a, b); a component is named by its
    smallest id.

    Each pass links every node's larger neighbours, then its smaller ones, to the smallest id
    it knows, so long chains halve and a hub costs one aggregated row. The links of a pass are
    written to the shared checkpoint folder; only their count and checksum reach the driver.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = materialize(edges.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other")).distinct()
        before = state
        both = edges.union(edges.select("other", "node"))
        large = _to_minimum(both).where("other > node").select(F.col("other").alias("node"),
                                                               F.col("least").alias("other")).distinct()
        near = _to_minimum(large)
        small = near.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            near.select("node", "least")).where("node != other").distinct()
        edges = materialize(small, "links")
