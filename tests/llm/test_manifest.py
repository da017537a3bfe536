"""The manifest against a tree built one node at a time."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from widetable.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("span", [8, 512])
def test_roots_and_proofs(spark, odd_docs, monkeypatch, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    monkeypatch.setattr(manifest, "LEVELS", {8: 1, 512: 3}[span])
    rows = [(i, f"t{i}", None if i % 7 == 0 else "ab"[i % 2] if i < 190 else f"g{i}", i) for i in range(200)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text"), F.col("source")))
    found = manifest.add_proofs(leaves.withColumn("root", F.lit(1)), group="source").withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("siblings"))).collect()
    groups = defaultdict(list)
    for i, text, source, _ in rows:
        items = [str(i), text] + [source] * (source is not None)
        groups[source or ""].append(_hash("".join(f"{len(x)}:{x}" for x in items) + "-" * (source is None)))
    roots = {name: _root(nodes) for name, nodes in groups.items()}
    root = _root([roots[name] for name in sorted(roots)])
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, r.folded) == (roots[r.source or ""], root, root)


def test_odd_rows(spark, odd_docs, no_docs):
    def proofs(docs):
        return manifest.add_proofs(docs.withColumn("leaf", manifest.row_digest(F.col("text"))), group="source")

    rows = proofs(odd_docs).withColumn("folded", manifest.fold(F.col("leaf"), F.col("siblings"))).collect()
    assert len(rows) == odd_docs.count() and all(r.folded == r.root for r in rows)
    assert proofs(no_docs).count() == 0
    one = proofs(odd_docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.siblings == []
