"""Repeated passages against a search through every string of 100 bytes."""

import random

import pytest
from pyspark.sql import functions as F

from widetable.llm import repeats


def _plain(texts):
    """What is left of each text, and the runs cut out."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                cut[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        edges = [i for i in range(len(data) + 1) if ([False] + cut + [False])[i] != ([False] + cut + [False])[i + 1]]
        out.append((bytes(b for b, c in zip(data, cut) if not c), list(zip(edges[::2], edges[1::2]))))
    return out


@pytest.mark.parametrize("share", [1 << 9, 32 << 20])
def test_repeats_go_wherever_tasks_begin(spark, odd_docs, monkeypatch, share):
    monkeypatch.setattr(repeats, "SHARE", share)
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcé 😀") for _ in range(rng.randrange(40, 260))) for _ in range(12)]
    texts = ["".join(rng.choice(passages) for _ in range(rng.randrange(5))) for _ in range(60)]
    texts += [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 400, texts[0]]
    docs = spark.createDataFrame([(i, t, "a", i) for i, t in enumerate(texts)], odd_docs.schema)
    docs = docs.withColumnRenamed("quality", "removed").withColumn("doc", F.lit("clash"))
    rows = sorted(repeats.remove_repeats(docs).collect())
    assert [(bytes(r.kept), [tuple(x) for x in r.removed]) for r in rows] == _plain(texts)
    assert {r.doc for r in rows} == {"clash"}


def test_odd_rows(spark, odd_docs, no_docs):
    rows = repeats.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    left = {r.doc_id: bytes(r.kept).decode() for r in rows}
    assert left[5] == ("word " * 30_000)[:5]
    assert left[7] == "Ünïcode ▁ text\twith  tabs 😀\n"
    assert repeats.remove_repeats(no_docs).count() == 0


def test_texts_with_one_id_are_apart(spark, odd_docs):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    docs = spark.createDataFrame([(1, text, "a", 0), (1, text, "b", 0), (1, text + "!", "a", 0)], odd_docs.schema)
    kept = sorted(len(r.kept) for r in repeats.remove_repeats(docs).collect())
    n = len(text)
    # Either the two equal rows or the longer text counts as the earlier document.
    assert kept in ([1, n, n], [0, 0, n + 1])
