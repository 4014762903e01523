"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees which telling words a text
holds and the log odds of the categories before it. In training these come from models that were
fitted without the text's fold, so that later models learn how far to trust earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.quality import first_by_hash, fit_logistic
from marquee.llm.words import LETTERS, parts, word_hashes

SAMPLE = 10_000  # labelled documents the chain is fitted on, at most
WORDS, FOLDS, SEEN = 128, 5, 5  # words a model uses, folds, and texts a word must stand in


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in parts(batches, 1):
        words, at = word_hashes(b.column(1), LETTERS)
        sets = [np.unique(words[i:j]) for i, j in zip(at[:-1], at[1:])]
        cuts = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
        values = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
        yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(cuts, values)], ["doc_id", "words"])


def _presence(words: np.ndarray, at: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """0/1 matrix: which of the sorted ``chosen`` words each row holds."""
    out = np.zeros((len(at) - 1, len(chosen)))
    if len(chosen):
        place = np.minimum(np.searchsorted(chosen, words), len(chosen) - 1)
        hit = np.flatnonzero(chosen[place] == words)
        out[np.searchsorted(at, hit, "right") - 1, place[hit]] = 1
    return out


class Chain:
    """For each category its words, their weights, those of earlier log odds, and the intercept."""

    def __init__(self, models: list[tuple[np.ndarray, np.ndarray, float]]):
        self.models = models

    def odds(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        known = np.zeros((len(at) - 1, 0))
        for chosen, slope, base in self.models:
            x = np.column_stack([_presence(words, at, chosen), known])
            known = np.column_stack([known, np.clip(x @ slope + base, -15, 15)])
        return known


def _telling(row: np.ndarray, word: np.ndarray, names: np.ndarray, y: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Positions of the words whose presence departs most from independence of the label."""
    on = use[row]
    n = np.bincount(word[on], minlength=len(names))
    hits = np.bincount(word[on], y[row[on]], len(names))
    rate = y[use].mean()
    gap = np.where(n >= SEEN, (hits - n * rate)**2 / np.maximum(n * rate * (1 - rate), 1e-9), 0)
    best = np.argsort(-gap, kind="stable")[:WORDS]
    return np.sort(best[gap[best] > 0])


def fit_chain(words: np.ndarray, at: np.ndarray, labels: np.ndarray) -> Chain:
    """Fit on distinct words per row (``words`` cut at ``at``) and a 0/1 matrix of labels."""
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    names, word = np.unique(words, return_inverse=True)
    fold = np.arange(len(labels)) % FOLDS
    known, models = np.zeros((len(labels), 0)), []

    def fit(y: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        if len(np.unique(y[use])) < 2:  # one kind only: answer it always
            return names[:0], np.zeros(known.shape[1]), 15.0 if len(y[use]) and y[use][0] else -15.0
        chosen = names[_telling(row, word, names, y, use)]
        x = np.column_stack([_presence(words, at, chosen), known])[use]
        return chosen, *fit_logistic(x, y[use], steps=12)

    for y in labels.T.astype(float):
        outside = np.zeros(len(y))
        for f in range(FOLDS):
            chosen, slope, base = fit(y, fold != f)
            x = np.column_stack([_presence(words, at, chosen), known])[fold == f]
            outside[fold == f] = np.clip(x @ slope + base, -15, 15)
        models.append(fit(y, np.ones(len(y), bool)))
        known = np.column_stack([known, outside])
    return Chain(models)


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, p_<category> for each category in turn, and ``flagged``,
    whether the last category reaches ``threshold``.

    ``labels`` has doc_id and one 0/1 column per category, in the order of the chain; rows with
    another value are ignored. At most ``SAMPLE`` of them are used, chosen by a hash of the id.
    Words are runs of letters. Null and empty texts have no words and get the base rates; repeated
    rows are repeated in the result; without labels every probability is near 0.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    usable = labels.where(" and ".join(f"`{c}` in (0, 1)" for c in categories)).where("doc_id is not null")
    sample = first_by_hash(usable.select("doc_id", *categories).dropDuplicates(["doc_id"]), "doc_id", SAMPLE).toPandas()
    ids = docs.sparkSession.createDataFrame([(int(i),) for i in sample["doc_id"]], "doc_id long")
    table = docs.join(F.broadcast(ids), "doc_id").mapInArrow(_distinct_words, "doc_id long, words array<long>").toArrow()
    table = table.sort_by("doc_id")
    column = table["words"].combine_chunks()
    sample = sample.set_index("doc_id")
    y = sample.loc[table["doc_id"].to_pylist(), categories].to_numpy(int)
    words = column.flatten().to_numpy().view(np.uint64)
    chain = fit_chain(words, np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(int), y)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches, 1):
            p = 1 / (1 + np.exp(-chain.odds(*word_hashes(b.column(1), LETTERS))))
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, p.T), pa.array(p[:, -1] >= threshold)],
                                             ["doc_id", *(f"p_{c}" for c in categories), "flagged"])
    return docs.mapInArrow(score, "doc_id long, " + ", ".join(f"`p_{c}` double" for c in categories) + ", flagged boolean")
