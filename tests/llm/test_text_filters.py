"""Quality rules, shared lines, shards and near-duplicates against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from widetable.llm import line_dedup, quality, sharding, simhash
from widetable.llm.graph import component_roots


def _repeated(words):
    seen = Counter(zip(words, words[1:], words[2:]))
    return len({j for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in (i, i + 1, i + 2)})


def test_quality_counts(spark, odd_docs, no_docs):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcd#") for _ in range(rng.randrange(40))) for _ in range(200)]
    made = spark.createDataFrame([(i, t, "a", 0) for i, t in enumerate(texts)], odd_docs.schema)
    rows = quality.quality_measures(odd_docs.union(made).withColumn("raw", F.col("text")))
    for r in rows.collect():
        text = r.raw or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        q = r.quality
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert (q.n_repeat_words, q.n_dup_lines) == (_repeated(words), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 50 or 100 * q.n_repeat_words > 50 * len(words))
    assert quality.filter_quality(no_docs).count() == 0
    assert quality.filter_quality(odd_docs).columns == odd_docs.columns


def test_stop_words_judge_only_their_own_languages(spark):
    text = " ".join(f"słowo{i} drugie{i}" for i in range(40))  # invented text without a known stop word
    rows = [(1, text, "pl"), (2, text, "en"), (3, text, None), (4, text, "EN-gb"), (5, text, ""), (6, "za mało", "pl")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality.filter_quality(docs).collect()] == [1]


def test_lines_go_from_the_limit_on(spark, odd_docs, no_docs):
    rows = [(i * 100 + s, f"own line {i} {s}\nline on {i} sites\nend", f"site{s}", 0)
            for i in range(1, 15) for s in range(i)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    for r in line_dedup.drop_shared_lines(docs, min_sites=10).collect():
        sites = r.doc_id // 100
        assert (f"line on {sites} sites" in r.text) == (sites < 10)
        assert r.text.startswith("own line") and r.text.endswith("\nend")
    same = line_dedup.drop_shared_lines(odd_docs)
    assert Counter(map(tuple, same.collect())) == Counter(map(tuple, odd_docs.collect()))
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_shards_fit_and_only_full_ones_split(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"))
    rows = sharding.assign_shards(docs, max_bytes=1000).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 3000 and max(sizes.values()) <= 100
    assert all(r.shard_docs == sizes[r.shard] and r.shard_bytes == 10 * sizes[r.shard] for r in rows)
    assert sum(2.0 ** -len(s) for s in sizes) <= 1
    for shard in sizes:  # the shard it was split from was over the limit
        assert not shard or sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > 100
    assert sharding.assign_shards(odd_docs, max_bytes=50).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs).count() == 0


def test_masks_cover_every_difference():
    rng, masks = np.random.default_rng(1), simhash.covering_masks(4)
    for _ in range(3000):
        bits = rng.choice(64, 4, replace=False)
        difference = np.uint64(sum(1 << int(b) for b in bits))
        assert (masks & difference == 0).any()


def test_linked_fingerprints_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    values = np.unique(np.array(prints, np.uint64))
    parent = {int(v): int(v) for v in values.view(np.int64)}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x in values:
        for y in values[np.bitwise_count(values ^ x) <= 4]:
            a, b = sorted((root(int(x.view(np.int64))), root(int(y.view(np.int64)))))
            parent[b] = a
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(frame, 4)
    found = dict(component_roots(links).collect())
    assert {x: found.get(x, x) for x in parent} == {x: root(x) for x in parent}
    # Buckets too large to compare directly give the same groups through shared neighbours.
    members = spark.createDataFrame([(int(v),) for v in values.view(np.int64)[:150]], "a long")
    shared = defaultdict(set)
    for near, member in members.mapInArrow(simhash._neighbours(4), "near long, member long").toPandas().to_numpy():
        shared[near].add(member)
    pairs = {(a, b) for group in shared.values() if len(group) > 1 for a in group for b in group if a < b}
    few = values[:150]
    few = np.array([m[0] for m in members.collect()]).view(np.uint64)
    want = {tuple(sorted((int(x.view(np.int64)), int(y.view(np.int64))))) for x in few
            for y in few[np.bitwise_count(few ^ x) <= 4] if x != y}
    assert pairs == want


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 8 and groups[2] == 1 and groups[4] == 3 and groups[7] == 7
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    kept = [r.doc_id for r in simhash.drop_near_duplicates(odd_docs).collect()]
    assert Counter(kept) == Counter([1, 3, 5, None, 7])
    assert simhash.drop_near_duplicates(no_docs).columns == no_docs.columns


def test_texts_under_one_key_are_judged_apart(spark, odd_docs):
    rows = [(1, "a text about rivers"), (2, "a text about rivers"), (2, "some words on bread"),
            (None, "some words on bread"), (None, "notes from the harbour"), (None, "notes from the harbour")]
    docs = spark.createDataFrame([(k, t, "a", 0) for k, t in rows], odd_docs.schema)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert Counter(kept) == Counter([rows[0], rows[2], rows[4]])
