"""Document quality by hierarchical empirical Bayes: each document's own evidence is combined
with how good its site and its section of the site are.

A logistic model on properties of the text gives the evidence. Mean probabilities per site are
shrunk towards the mean of the corpus, those per section towards their site, by pseudo-counts
that are estimated from the spread between sites. A site with few documents thus keeps close to
the global prior. Everything but the fit on a bounded sample is grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import parts, text_buffer, word_hashes
from marquee.session import materialize

SAMPLE = 20_000  # labelled documents the model is fitted on, at most
FEATURES = ["marks", "capitals", "digits", "bangs", "bars", "repeats", "fresh", "length", "short"]
_CLASSES = {"marks": b"#$%&*<>{}[]=_~^\\/@+", "capitals": bytes(range(65, 91)), "digits": b"0123456789",
            "bangs": b"!?", "bars": b"|", "lower": bytes(range(97, 123))}


def _properties(column: pa.Array) -> np.ndarray:
    data, at = text_buffer(column)
    size = np.maximum(np.diff(at), 1)

    def share(name: str) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(_CLASSES[name])] = True
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[at])
    counts = {name: share(name) for name in _CLASSES}
    words, rows = word_hashes(column)
    n = np.diff(rows)
    same = np.zeros(len(words) + 1, np.int64)
    same[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else 0
    repeats = same[rows[1:]] - same[np.minimum(rows[:-1] + 1, rows[1:])]
    fresh = np.array([len(np.unique(words[a:b])) for a, b in zip(rows[:-1], rows[1:])])
    many = np.maximum(n, 1)
    letters = np.maximum(counts["capitals"] + counts["lower"], 1)
    return np.stack([
        np.sqrt(counts["marks"] / size), counts["capitals"] / letters, np.sqrt(counts["digits"] / size),
        np.sqrt(counts["bangs"] / size), np.sqrt(counts["bars"] / size), np.sqrt(repeats / many),
        np.log1p(fresh) / np.log1p(many), np.log1p(size / many), 1 / (1 + n)], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in parts(batches, 3):
        x = np.nan_to_num(_properties(b.column(3)))
        yield pa.RecordBatch.from_arrays(
            [b.column(0), b.column(1), b.column(2),
             pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()), pa.array(x.ravel()))],
            ["doc_id", "site", "section", "features"])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic model, by Newton's method."""
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, ridge = np.zeros(z.shape[1]), np.append(np.full(x.shape[1], penalty), 1e-3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    slope = w[:-1] / scale
    return slope, float(w[-1] - slope @ mean)


def first_by_hash(rows: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows whose keys have the smallest hashes, or all if there are fewer.

    Rows beyond a bound that is known to leave enough are dropped where they are read, so hardly more
    than ``n`` are sorted and sent on, whatever the table's size."""
    share = (n + 10 * n ** 0.5 + 100) / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.xxhash64(key) <= F.lit(int(share * 2 ** 64) - 2 ** 63))
    return rows.orderBy(F.xxhash64(key), key).limit(n)


def _logit(p: Column) -> Column:
    p = F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), p))
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``posterior``: a group's mean, drawn towards its prior by a number of pseudo-documents.

    The number follows from the variance between groups beyond what their sizes explain."""
    noise = prior * (1 - prior)
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2)).alias("seen"), F.sum(noise).alias("chance"),
        F.sum("n").alias("n"), F.sum(F.col("n") * noise).alias("noise")).first()
    between = max((spread.seen or 0) - (spread.chance or 0), 0) / (spread.n or 1)
    strength = min(1e4, max(10.0, (spread.noise or 0) / (spread.n or 1) / between)) if between else 1e4
    return groups.withColumn("posterior", (F.col("good") + prior * strength) / (F.col("n") + strength))


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, evidence, site_quality, section_quality, quality, good.

    ``labels`` has doc_id and quality (1 good, 0 bad; other values are ignored). The model is fitted
    on at most ``SAMPLE`` labelled documents, chosen by a hash of their id. ``evidence`` is the log
    odds that the text itself adds to the corpus mean, ``quality`` the posterior probability, and
    ``good`` whether it reaches ``threshold``.

    A null or empty text is measured like any other; a null site or section is a group of its own.
    Without labels of both kinds the evidence is 0 and every document is good. Repeated rows are
    repeated in the result, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(site.cast("string"), F.lit("")).alias(
        "site"), F.coalesce(section.cast("string"), F.lit("")).alias("section"), F.col(text_col).alias("text"))
    rows = materialize(rows.mapInArrow(
        _measure, "doc_id long, site string, section string, features array<double>"), "text_properties")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    sample = first_by_hash(rows.join(known, "doc_id"), "doc_id", SAMPLE).select("features", "label").toPandas()
    if sample["label"].nunique() < 2:
        return rows.select("doc_id", *[F.lit(v).alias(c) for c, v in [
            ("evidence", 0.0), ("site_quality", 1.0), ("section_quality", 1.0), ("quality", 1.0), ("good", True)]])
    slope, base = fit_logistic(np.stack(sample["features"]), sample["label"].to_numpy(float))
    odds = sum((F.col("features")[i] * float(w) for i, w in enumerate(slope)), F.lit(base))
    rows = rows.select("doc_id", "site", "section", odds.alias("odds")).withColumn(
        "p", 1 / (1 + F.exp(-F.col("odds"))))

    sections = materialize(rows.groupBy("site", "section").agg(F.sum("p").alias("good"), F.count("*").alias("n")),
                           "sections")
    total = sections.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    if not total.n:
        return rows.select("doc_id", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("evidence", "double"), ("site_quality", "double"), ("section_quality", "double"), ("quality", "double"),
            ("good", "boolean")]])
    mean = total.good / total.n
    sites = _shrunk(sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), F.lit(mean))
    sites = sites.select("site", F.col("posterior").alias("site_quality"))
    places = _shrunk(sections.join(sites, "site"), F.col("site_quality")).select(
        "site", "section", "site_quality", F.col("posterior").alias("section_quality"))
    out = rows.join(places, ["site", "section"]).withColumn("evidence", F.col("odds") - _logit(F.lit(mean)))
    posterior = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("section_quality")))))
    return out.select("doc_id", "evidence", "site_quality", "section_quality", posterior.alias("quality"),
                      (posterior >= threshold).alias("good"))
