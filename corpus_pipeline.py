"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one before it kept. All but
the last return the columns of ``documents``. Rows without a doc_id are dropped by the first stage,
as later decisions name documents by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exact_dedup import exact_duplicates, normalised
from marquee.llm.ngram_join import similar_documents
from marquee.llm.packing import pack_documents
from marquee.llm.quality import score_quality
from marquee.llm.source_mix import mix_sources
from marquee.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(docs, labels, F.col("source"), F.col("lang"))
    return docs.join(scored.where("good").select("doc_id"), "doc_id", "left_semi")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest id of each exact text, and one row of a repeated row."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    marked = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    key = ["doc_id", "text_sha256"]
    return marked.join(kept, key, "left_semi").dropDuplicates(key).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the source mix takes it."""
    taken = mix_sources(docs).where("epochs > 0").groupBy("doc_id").agg(F.max("epochs").alias("epochs"))
    times = taken.select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "epochs"))).select("doc_id")
    return docs.join(times, "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("exact copies", keep_one_copy), ("near copies", keep_one_of_similar),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, writing the rows between them."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
