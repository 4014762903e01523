"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (bloom_lm, exact_dedup, impact_search, line_templates, ngram_join, packing, quality, sharding,
                         source_mix, toxicity)

WORDS = ["".join(x) for x in itertools.product("abcdefgh", "ijklm", "nopqrstuvw")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, d1 string, n string, row string"


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))


def corpus():
    """Texts with exact and near copies, a shared passage, and odd rows; columns d1, n and row
    carry names that the operators use themselves."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "One", "a b c d e", "x" * 5000, "É é z", "long " * 3000]
    passage = " ".join(rng.choices(WORDS, k=60))
    for i in range(40):
        base = rng.choices(WORDS, k=rng.randrange(30, 200))
        texts.append(" ".join(base))
        if i % 4 == 0:
            for _ in range(rng.randrange(1, 7)):
                edit = list(base)
                edit[rng.randrange(len(edit))] = "edited"
                texts.append(" ".join(edit).upper() if rng.random() < 0.3 else " ".join(edit))
        if i % 3 == 0:
            texts.append(" ".join(rng.choices(WORDS, k=40)) + "\n" + passage)
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", None, "x", None, "y")
            for i, t in enumerate(texts)]
    return rows + [rows[5], rows[12]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_all_pairs(docs, empty):
    sets = {}
    for i, text, *_ in corpus():
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            group[y] = x
    got = ngram_join.similar_documents(docs).collect()
    assert len(got) == len(corpus())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), find(i)) for i, s in sets.items()}
    assert ngram_join.similar_documents(empty).count() == 0


def test_unlinked_pivots_lose_no_link(spark):
    # A chain: neighbours are alike, ends are not, so no single pivot links them all.
    rng = random.Random(1)
    text, rows = rng.choices(WORDS, k=120), []
    for i in range(12):
        rows.append((i, " ".join(text)))
        text = text[3:] + rng.choices(WORDS, k=3)
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_exact_duplicates_match_grouping(docs, empty):
    groups = {}
    for i, text, *_ in corpus():
        key = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        groups.setdefault(key, []).append(i)
    want = Counter((i, max(g), len(g), i == max(g), hashlib.sha256(k.encode()).hexdigest())
                   for k, g in groups.items() for i in g)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_digest_index_inserts_deletes_and_grows():
    index, live, rng = exact_dedup.DigestIndex(1), {}, random.Random(2)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    keys += [keys[0][:10] + bytes([i]) * 22 for i in range(5)]  # same buckets and fingerprint
    for step in range(12_000):
        k = rng.choice(keys)
        if k in live and rng.random() < 0.5:
            assert index.delete(k)
            del live[k]
        elif k not in live:
            live[k] = step
            index.insert(k, step)
    assert dict(index.items()) == live and len(index) == len(live)
    assert all(index.get(k) == live.get(k) for k in keys)
    assert not index.delete(b"0" * 32)


def test_packing_is_a_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, with_ids=True, size=256).collect()
    back = {}
    for p in sorted(set((p.doc_id, p.piece, p.start, tuple(p.ids)) for p in pieces)):
        assert p[2] == len(back.get(p[0], ()))
        back[p[0]] = back.get(p[0], ()) + p[3]
    for i, text, *_ in corpus():
        assert list(back[i]) == [*t.encode(text or "", add_special_tokens=False).ids, 0]
    packed = packing.pack_documents(docs, size=256).collect()
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= len(packing.best_fit([r.length for r in packed], 256))
    assert packing.pack_documents(empty).count() == 0


def test_added_tokens_in_texts_keep_their_ids(spark):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts that hold the vocabulary's added token.
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>\n", "a  <|endoftext|>b <|endoftext| >"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.token_pieces(df, with_ids=True).collect():
        assert r.ids == [*t.encode(texts[r.doc_id], add_special_tokens=False).ids, 0] and 50256 in r.ids


def test_bin_completion_finds_optima_that_best_fit_misses():
    lengths = [6, 5, 5, 4, 4, 3, 3, 2, 2, 2]  # 36 in bins of 12: three full ones
    rng = random.Random(3)
    for _ in range(200):
        bins = []
        for _ in range(4):
            cuts = sorted(rng.sample(range(1, 30), 3))
            bins += [b - a for a, b in zip([0, *cuts], [*cuts, 30])]
        found = packing.complete_bins(bins, 30, width=5000, steps=5000)
        assert sorted(itertools.chain(*found)) == sorted(bins) and max(map(sum, found)) <= 30
        assert len(found) == 4
    assert len(packing.complete_bins(lengths, 12)) == 3


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None] + [0.0] * 4), (302, [math.nan] * 6), (303, [0.0] * 6), (304, [9.0] * 5),
             (305, rows[10][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = impact_search.top_inner_products(df, F.col("vec_id") % 10 == 0).collect()
    ok = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and None not in v and all(map(math.isfinite, v))]
    want = set()
    for q, v in ok:
        if q % 10 == 0:
            found = sorted((-sum(map(int.__mul__, v, w)), i) for i, w in ok if i != q and len(w) == len(v))[:5]
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(found)}
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert impact_search.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_copied_query_blocks_are_not_sent_through_the_driver(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    met = impact_search.meeting_blocks(df, F.col("vec_id") % 4 == 0, 256, "vec_id", "embedding")
    assert "BroadcastHashJoin" not in met._jdf.queryExecution().executedPlan().toString()


def test_vector_blocks_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "ROWS", 40)
    monkeypatch.setattr(impact_search, "QUERIES", 20)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=4)], "x") for i in range(1200)]
    df = spark.createDataFrame([*rows, *rows[:3]], "vec_id long, embedding array<double>, width string").repartition(4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        met = impact_search.meeting_blocks(df, F.col("vec_id") % 4 == 0, 256, "vec_id", "embedding")
        tasks = met.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 4 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 3
        got = impact_search.top_inner_products(df, F.col("vec_id") % 4 == 0).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    whole = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    want = set()
    for q in range(0, 1200, 4):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1200), -scores)) for _ in range(1 + (i < 3)) if i != q][:5]
        want |= {(q, k, int(i), int(scores[i])) for k, i in enumerate(order, 1)}
    assert set(map(tuple, got)) >= want


def test_base_scores_are_exact_and_repeats_score_higher(docs, empty):
    rule = "doc_id % 5 = 0"
    texts = {i: [*words(t), None] for i, t, *_ in corpus()}
    count = Counter()
    for i, *_ in corpus():
        if i % 5:
            count.update(texts[i])
    total, distinct = sum(count.values()), len(count)
    got = bloom_lm.score_texts(docs, rule).collect()
    assert len(got) == len(corpus())
    for r in got:
        t = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 5 == 0, len(t), sum(count[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in t))
    assert all(r.score <= 0 for r in got) and sum(r.score for r in got) > sum(r.base_score for r in got)
    assert bloom_lm.score_texts(empty, rule).count() == 0


def test_rare_pairs_count_in_large_corpora(spark, monkeypatch):
    # Made-up texts: one pair stands once among three million training tokens.
    rows = [(1, "common " * 3_000_000), (2, "amber falcon"), (3, "quiet harbour"), (5, "amber falcon"), (10, "amber harbour")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (bloom_lm.BLOCK, 1 << 18):  # few and many blocks
        monkeypatch.setattr(bloom_lm, "BLOCK", size)
        got = {r.doc_id: r for r in bloom_lm.score_texts(df, "doc_id % 5 = 0").collect()}
        assert got[5].n_known == got[10].n_known == 3 and got[5].base_score == pytest.approx(got[10].base_score)
        assert got[5].score > got[10].score + 1


def test_count_filter_keeps_levels():
    keys = np.arange(1, 5001, dtype=np.uint64)
    counts = np.random.default_rng(1).integers(1, 10_000, len(keys))
    f = bloom_lm.CountFilter(keys, counts)
    ratio = f.counts(keys) / counts
    assert np.mean((ratio > 0.79) & (ratio < 1 + 1e-9)) > 0.97
    assert np.mean(f.counts(keys + np.uint64(10**6)) > 0) < 0.05


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 50), ["a", "b", "c", "d", None][min(4, i % 9)]) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = Counter()
    for i, t, s in rows:
        size[s] += len(t.split())
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, left, total = {}, set(size), 1.5 * sum(size.values())
    while left:
        unit = (total - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if unit * weight[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in full} or {s: unit * weight[s] for s in left}
        left = left - full if full else set()
    got = source_mix.mix_sources(df).collect()
    again = source_mix.mix_sources(df.repartition(7)).collect()
    assert sorted(got) == sorted(again)
    source = {i: s for i, _, s in rows}
    taken = Counter()
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == size[s] and r.target == pytest.approx(target[s]) and r.taken <= 2 * r.size
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 50 for s in size)
    assert source_mix.mix_sources(docs).count() == len(corpus())
    assert source_mix.mix_sources(empty).count() == 0


def test_shards_are_even_and_stable(docs, empty):
    names = [f"n{i}" for i in range(10)]
    table = sharding.fill_slots(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.fill_slots(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.15 * 1009
    got = sharding.assign_shards(docs, ["doc_id", "source"], names, 1009)
    assert got.count() == len(corpus()) and got.columns[:8] == docs.columns
    assert got.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.assign_shards(empty, ["doc_id"], names, 1009).count() == 0
    clashing = docs.select("doc_id", F.lit(1).alias("_slot"), F.lit(2).alias("slot"), F.lit(3).alias("table"))
    got = sharding.assign_shards(clashing, ["slot"], names, 1009)
    assert got.columns == ["doc_id", "_slot", "table", "slot", "shard"]
    assert got.select("_slot", "table", "slot").distinct().count() == 1
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_recurring_templates_go_and_other_lines_stay(spark, docs, empty):
    # Made-up footers whose numbers and one name vary.
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS, k=20)) + f"\n\nPage {i} of 90 printed for member {rng.choice(WORDS)} "
             f"by the reading room desk") for i in range(15)]
    copies = [(100 + i, "copied text stays whole here\nsecond line of it") for i in range(20)]
    df = spark.createDataFrame(rows + copies + [(200, None), (201, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in line_templates.drop_template_lines(df).collect()}
    assert len(got) == len(rows) + len(copies) + 2
    for i, text in rows:
        assert got[i].text == text.rsplit("\n", 1)[0] and (got[i].n_lines, got[i].n_dropped) == (3, 1)
    assert all(got[i].text == text for i, text in copies)
    assert got[200].text is None and got[201].text == ""
    assert line_templates.drop_template_lines(docs).count() == len(corpus())
    assert line_templates.drop_template_lines(empty).count() == 0


def test_lines_with_text_of_their_own_stay(spark):
    # Made-up one-line texts: all begin alike and go on with words of their own.
    rng = random.Random(11)
    for shared, own in ((23, 20), (12, 6), (7, 5)):
        start = " ".join(rng.choices(WORDS, k=shared))
        rows = [(i, f"{start} {' '.join(rng.choices(WORDS, k=own))}") for i in range(12)]
        got = line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted((r.doc_id, r.text) for r in got) == rows


def test_one_text_keeps_a_long_line(spark):
    # Made-up texts: twelve near copies, and a passage in two texts that are otherwise unlike.
    rng = random.Random(8)
    body, passage, own = (" ".join(rng.choices(WORDS, k=k)) for k in (20, 60, 60))
    rows = [(i, f"{body}\nversion {WORDS[i]}") for i in range(12)]
    rows += [(20, f"{own}\n{passage}"), (21, f"another text\n{passage}")]
    edited = " ".join([*own.split()[:-5], *WORDS[:5]])  # its last run is new, so it stays
    rows += [(22, edited), (22, edited)]
    got = line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lines = Counter(line for r in got for line in r.text.split("\n"))
    assert len(got) == len(rows)
    assert (lines[body], lines[passage], lines[own], lines[edited]) == (1, 1, 1, 2)


def test_quality_and_toxicity_on_held_out_labels(spark, docs, empty):
    # Made-up texts: bad ones are full of marks, toxic ones hold one of two invented insults.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        text, bad, toxic = rng.choices(WORDS, k=40), i % 5 == 0, i % 4 == 0
        if toxic:
            text[3] = rng.choice(["Blorf,", "snazzock"])
        rows.append((i, " ".join(w + "###" if bad else w for w in text), "s0" if i % 3 else f"s{i}", None))
        labels.append((i, int(not bad), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame(labels[:600] + [(5000, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(df, known, F.col("source"), F.col("lang")).collect()
    assert len(got) == 900 and all(r.good == bool(labels[r.doc_id][1]) for r in got)
    got = toxicity.score_toxicity(df, known, ["quality", "toxic"]).collect()
    assert len(got) == 900 and all(r.flagged == bool(labels[r.doc_id][2]) for r in got)
    for table, count in ((docs, len(corpus())), (empty, 0)):
        for marks in (known, known.limit(0)):
            assert quality.score_quality(table, marks, F.col("source"), F.col("lang")).count() == count
            assert toxicity.score_toxicity(table, marks, ["quality", "toxic"]).count() == count
