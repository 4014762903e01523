"""Corpus jobs: each reads ``<data_dir>/<table>.parquet`` whole and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.benchmark_spans import remove_benchmark_text
from marquee.llm.bloom_lm import score_texts
from marquee.llm.exact_dedup import exact_duplicates
from marquee.llm.impact_search import top_inner_products
from marquee.llm.line_templates import drop_template_lines
from marquee.llm.ngram_join import similar_documents
from marquee.llm.packing import pack_documents
from marquee.llm.periodic_runs import collapse_runs
from marquee.llm.quality import score_quality
from marquee.llm.sharding import assign_shards
from marquee.llm.source_mix import mix_sources
from marquee.llm.toxicity import score_toxicity

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    return assign_shards(_read(spark, data_dir, "documents"), ["doc_id"], SHARDS).select("doc_id", "slot", "shard")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return similar_documents(_read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every 50th embedding with all others."""
    return top_inner_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across texts."""
    return drop_template_lines(_read(spark, data_dir, "documents"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies is kept."""
    return exact_duplicates(_read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from its text, its source, and its language within the source."""
    return score_quality(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"),
                         F.col("source"), F.col("lang"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    return score_texts(_read(spark, data_dir, "documents"), "crc32(string(doc_id)) % 7 = 2")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, given how good its text is likely to be."""
    labels = _read(spark, data_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return score_toxicity(_read(spark, data_dir, "documents"), labels, ["low_quality", "toxic"])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a training mix with source weights 5, 2, 1 takes each document."""
    return mix_sources(_read(spark, data_dir, "documents"))


def leaked_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in ten-word passages of benchmark items, and in which items."""
    found = remove_benchmark_text(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), with_text=False)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of passages that repeat themselves, the most repetitive one, and digests
    of all of them and of the text without the repetitions."""
    more = "x.length * y.period > y.length * x.period"
    best = F.expr(f"aggregate(runs, runs[0], (y, x) -> if({more}, x, y))")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best)
                                       .alias("best"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
