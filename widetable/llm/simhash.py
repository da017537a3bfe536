"""Near-duplicate documents by 64-bit SimHash fingerprints and covering hash tables.

A pair of fingerprints within the radius is always found: the bit masks are built so that any
``radius`` differing bits lie outside at least one mask, where both fingerprints then agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetable.llm.graph import component_roots
from widetable.llm.tables import digest, saved

SEED = 42

# Buckets with more members are linked through shared neighbours instead of compared directly.
LARGE_BUCKET = 5000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``, lower-cased in A-Z.

    A bit is 1 if it is set in more than half of the shingles' XXH64 values; repeated shingles
    count each time. Fewer words than a shingle make one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], np.uint64
    )
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones).view(">i8")[0])


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = 4, name: str = "fingerprint"
) -> DataFrame:
    """``docs`` without its text column, with the fingerprint as a long column ``name``."""

    @F.pandas_udf("long")
    def fingerprints(texts):
        return texts.map(lambda t: fingerprint(t, shingle_words))

    kept = [docs[c] for c in docs.columns if c not in (text, name)]
    return docs.select(*kept, fingerprints(docs[text]).alias(name))


def covering_masks(radius: int, bits: int = 64) -> np.ndarray:
    """Masks of which at least one avoids any ``radius`` given bits.

    Bit ``i`` gets a non-zero vector of ``radius + 1`` binary digits; mask ``v`` holds the bits
    whose vector has an odd number of ones in common with ``v``. Any ``radius`` vectors leave a
    non-zero ``v`` that is orthogonal to all of them.
    """
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(bits)]
    return np.array(
        [
            sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))
        ],
        np.uint64,
    )


def _spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the members exactly as all pairs within the radius would."""
    links, left = [], members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= radius
            for y in left[near]:
                links.append((x, y))
                reached.append(y)
            left = left[~near]
    return links


def _bucket_links(radius: int):
    """Arrow function over rows sorted by table and key: links inside each bucket. Members of a
    large bucket come back with a null partner, to be linked through shared neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, key, large = [], None, False

        def flush():
            if large or sum(map(len, kept)) < 2:
                return []
            return _spanning_links(np.unique(np.concatenate(kept)), radius)

        def batch(links):
            a = np.array([x for x, _ in links], np.uint64).view(np.int64)
            b = np.array([y for _, y in links], np.uint64).view(np.int64)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        def alone(members):
            a = pa.array(members.view(np.int64))
            return pa.record_batch([a, pa.nulls(len(a), pa.int64())], names=["a", "b"])

        for rows in batches:
            if not rows.num_rows:
                continue
            table, part, member = (np.asarray(rows.column(i)) for i in range(3))
            member = member.view(np.uint64)
            change = np.flatnonzero((np.diff(table) != 0) | (np.diff(part) != 0)) + 1
            bounds, links = [0, *change.tolist(), len(member)], []
            for i, j in zip(bounds, bounds[1:]):
                here = (table[i], part[i])
                if here != key:
                    links += flush()
                    kept, key, large = [], here, False
                kept.append(member[i:j])
                if large or sum(map(len, kept)) > LARGE_BUCKET:
                    yield alone(np.concatenate(kept))
                    kept, large = [], True
            if links:
                yield batch(links)
        if links := flush():
            yield batch(links)

    return run


def _neighbours(radius: int):
    """Arrow function: every value within half the radius of each fingerprint. Two fingerprints
    that share such a value are within the radius, and any pair within it shares one."""
    flips = [0]
    for _ in range(radius // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(64)} | set(flips))
    flips = np.array(flips, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            members = np.asarray(rows.column(0)).view(np.uint64)
            for x in np.array_split(members, len(members) // 500 + 1):
                near = (x[:, None] ^ flips[None, :]).ravel()
                yield pa.record_batch(
                    [pa.array(near.view(np.int64)), pa.array(np.repeat(x, len(flips)).view(np.int64))],
                    names=["near", "member"],
                )

    return run


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of ``prints(fingerprint)`` that connect
    them exactly as linking every pair within ``radius`` (an even number) differing bits would.

    Each fingerprint enters one bucket per mask. Buckets hold distinct values only, so copies
    never crowd them, and emit a spanning set of links instead of all pairs.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    masks = covering_masks(radius).view(np.int64).tolist()
    tables = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks]))
    buckets = (
        prints.select(tables.alias("mask", "part"), "fingerprint")
        .repartition("mask", "part")
        .sortWithinPartitions("mask", "part")
    )
    found = buckets.mapInArrow(_bucket_links(radius), "a long, b long").distinct().checkpoint()
    near = found.filter("b is null").select("a").mapInArrow(_neighbours(radius), "near long, member long")
    shared = near.groupBy("near").agg(F.min("member").alias("a"), F.max("member").alias("top"))
    joined = near.join(shared.filter("a != top").select("near", "a"), "near")
    return found.filter("b is not null").union(joined.select("a", F.col("member").alias("b")))


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``(key, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest key that chains of links reach, the row's own included.
    Rows with a null text have fingerprint 0; rows with a null key take part, but never name a
    component unless it has no other key.
    """
    prints = add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                              "text", shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = component_roots(fingerprint_links(first.select("fingerprint"), radius))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = rooted.join(named, "root").filter(~F.col("component_id").eqNullSafe(F.col("first")))
    groups = first.join(linked.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest key, null keys last.

    Different texts under one key are judged apart. Of rows equal in key and text, one stays.
    """
    rows = docs.select(
        F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), digest(F.col(text)).alias("text"))
        .alias("id"),
        F.col(text).alias("text"),
        F.struct("*").alias("row"),
    )
    groups = saved(near_duplicate_groups(rows, "id", "text", shingle_words, radius), "document-groups")
    repeated = saved(groups.groupBy("id").count().filter("count > 1").select("id"), "repeated-documents")
    single = rows.join(repeated, "id", "left_anti").union(
        rows.join(repeated, "id", "left_semi").dropDuplicates(["id"])
    )
    kept = single.join(groups.filter("id != component_id").select("id"), "id", "left_anti")
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
