"""Merkle proofs, repeated passages and benchmark passages against brute-force versions."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import benchmark_spans, merkle, periodic_runs
from tests.llm.test_operators import SCHEMA, WORDS, corpus, docs, empty

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def proofs(rows, change):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of each row, from whole trees in memory."""
    def digest(doc_id, text, lang, source, n_chars, *_):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))
    groups = {}
    for row in rows:
        found = digest(row[0], change(row[0], row[1]), *row[2:])
        groups.setdefault(row[2], []).append((row[0] is None, row[0], digest(*row), found))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([x[2] for x in sorted(groups[g])]) for g in order}
    top = tree([trees[g][-1][0] for g in order])
    for g in order:
        for i, (_, doc_id, leaf, found) in enumerate(sorted(groups[g])):
            siblings = ""
            for levels, k in ((trees[g], i), (top, order.index(g))):
                for level in levels[:-1]:
                    run, place = level[k // 8 * 8:k // 8 * 8 + 8], k % 8
                    siblings += "".join(run[:place] + run[place + 1:])
                    found = sha("".join([*run[:place], found, *run[place + 1:]]))
                    k //= 8
            yield doc_id, leaf, trees[g][-1][0], top[-1][0], sha(siblings), found, found == top[-1][0]


def test_proofs_match_whole_trees(spark, docs, empty):
    # Made-up rows: one language needs two blocks, nine have one row, and one row has no id.
    many = [(i, f"Text {i}", "a", None, i, None, None, None) for i in range(4200)]
    many += [(i, "Tt", f"l{i}", "s", 1, None, None, None) for i in range(9)]
    many += [many[7], (None, None, "a", None, None, None, None, None)]
    found = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "T", "t")).otherwise(F.col("text"))
    for table, rows in ((docs, corpus()), (spark.createDataFrame(many, SCHEMA).repartition(3), many)):
        got = merkle.audit(table, COLUMNS, {"text": found}).collect()
        want = proofs(rows, lambda i, t: t.replace("T", "t") if t and i is not None and i % 3 == 0 else t)
        assert Counter(map(tuple, got)) == Counter(want)
    assert merkle.audit(empty, COLUMNS, {}).count() == 0


def test_tree_addresses_keep_subtrees_together():
    for height in range(1, 6):
        places = [merkle.address(height, d, np.arange(8 ** d)) for d in range(height)]
        assert sorted(np.concatenate(places).tolist()) == list(range((8 ** height - 1) // 7))
    assert merkle.address(4, 2, np.arange(8)).tolist() == [9 * k + 9 for k in range(8)]  # roots of the lower half


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(6, 4 * q):
                found.setdefault((i, end - i + q), q)
            i = max(end, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_all_periods(spark, docs, empty):
    rng, rows = random.Random(3), [(i, t) for i, t, *_ in corpus()]
    for i in range(150):  # few different words give many runs; long periods reach the sampled suffixes
        words = rng.choices(WORDS[:rng.choice([1, 2, 3, 9])], k=rng.randrange(60))
        part = rng.choices(WORDS, k=rng.randrange(1, 90))
        words += (part * rng.randrange(1, 9))[:rng.randrange(900)] + words
        rows.append((1000 + i, "\t ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(df).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        assert list(map(tuple, got[i].runs)) == runs
        repeated = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert periodic_runs.collapse_runs(docs).count() == len(corpus())
    assert periodic_runs.collapse_runs(empty).count() == 0


def test_cover_samples_every_difference():
    assert set(periodic_runs._SAMPLED) == set(range(periodic_runs.CYCLE))


def test_benchmark_spans_match_all_windows(spark, docs, empty, monkeypatch):
    rng = random.Random(9)
    items = [(str(i), " ".join(rng.choices(WORDS, k=k))) for i, k in enumerate([0, 1, 2, 9, 10, 11, 30, 60])]
    items += [items[6], ("7b", items[7][1].upper()), (None, items[5][1]), ("x", None), ("y", " - ")]
    rows = []
    for i in range(60):
        words = rng.choices(WORDS[:40], k=40)
        part = items[rng.randrange(8)][1].split()
        first = rng.randrange(len(part) + 1)
        rows.append((i, ", ".join(words + part[first:first + rng.randrange(5, 40)] + words[:9]).title()))
    rows += [(100, None), (101, ""), (102, items[7][1]), (103, items[7][1]), (103, items[7][1])]

    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    marks = spark.createDataFrame(items, "item_id string, text string")
    for block in (benchmark_spans.BLOCK, 400):  # one automaton and several
        monkeypatch.setattr(benchmark_spans, "BLOCK", block)
        got = benchmark_spans.remove_benchmark_text(df, marks).collect()
        assert len(got) == len(rows)
        for r in got:
            words, hit, names = words_of(dict(rows)[r.doc_id]), set(), set()
            for name, text in items:
                item = words_of(text)
                n = min(10, len(item))
                windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if item else set()
                for k in range(len(words) - n + 1):
                    if tuple(words[k:k + n]) in windows:
                        hit |= set(range(k, k + n))
                        names |= {name} - {None}
            assert {k for a, b in r.spans for k in range(a, b)} == hit
            assert (r.n_words, r.items) == (len(words), sorted(names))
            left = None if len(hit) > len(words) / 2 else [w for k, w in enumerate(words) if k not in hit]
            assert r.text is None if left is None or r.doc_id == 100 else words_of(r.text) == left
    assert benchmark_spans.remove_benchmark_text(docs, marks.limit(0)).count() == len(corpus())
    assert benchmark_spans.remove_benchmark_text(empty, marks).count() == 0
