"""Detection of benchmark passages in training documents by winnowing.

Of every run of neighbouring word k-grams the one with the smallest hash is kept as a fingerprint.
Two texts that share a long enough passage share all of that passage's runs, and so at least one
fingerprint. Documents and benchmark meet in a join on fingerprints; the hits of that join are then
extended to whole runs of words, compared word by word, which leaves exact matches only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widetable.llm.tables import digest, saved

# A-Z to lower case; ASCII other than letters and digits to space; all other bytes unchanged.
_PLAIN = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text``: runs of letters, digits and non-ASCII characters, lower-cased in A-Z."""
    return (text or "").encode("utf-8").translate(_PLAIN).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words, from the hashes of the words."""
    out = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : len(out) + i]) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


def _gram_words(passage: int) -> int:
    return (passage + 1) // 2


def winnow(hashes: np.ndarray, passage: int) -> np.ndarray:
    """Fingerprints of a text from the hashes of its words: any ``passage`` neighbouring words contribute at least one, and
    it depends on those words alone."""
    size = _gram_words(passage)
    grams = _grams(hashes, size)
    run = passage - size + 1
    if len(grams) < run:
        return np.empty(0, np.uint64)
    low = grams[: len(grams) - run + 1]
    for i in range(1, run):
        low = np.minimum(low, grams[i : len(low) + i])
    return np.unique(low)


def _item_fingerprints(text: Column, window: int) -> Column:
    """An item's fingerprints, with the passage length they stand for: ``window`` words, or all
    words of a shorter item."""

    @F.pandas_udf("struct<passage:int,prints:array<long>>")
    def prints(texts: pd.Series) -> pd.DataFrame:
        words = texts.map(words_of)
        passage = words.map(lambda w: min(len(w), window))
        found = [winnow(_hashes(w), n).view(np.int64) if n else [] for w, n in zip(words, passage)]
        return pd.DataFrame({"passage": passage, "prints": found})

    return prints(text)


def _doc_fingerprints(text: Column, passages: list[int]) -> Column:
    """A document's distinct fingerprints for passages of all the given lengths."""

    def of_text(text: str | None) -> np.ndarray:
        hashes = _hashes(words_of(text))
        return np.unique(np.concatenate([winnow(hashes, n) for n in passages])).view(np.int64)

    @F.pandas_udf("array<long>")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(of_text)

    return prints(text)


class Item:
    """The runs of ``window`` words of an item, or all its words if it has fewer."""

    def __init__(self, text: str, window: int):
        words = words_of(text)
        self.size = min(window, len(words))
        self.grams = np.unique(_grams(_hashes(words), self.size))
        self.runs = {tuple(words[i : i + self.size]) for i in range(len(words) - self.size + 1)}


def matched_words(words: list[bytes], grams: np.ndarray, item: Item) -> np.ndarray:
    """Mask of the ``words`` inside any run of words that ``item`` has too. ``grams`` are the hashes
    of the text's runs of the item's size; runs with a common hash are compared word by word."""
    edges = np.zeros(len(words) + 1, int)
    for start in np.flatnonzero(np.isin(grams, item.grams)).tolist():
        if tuple(words[start : start + item.size]) in item.runs:
            edges[start] += 1
            edges[start + item.size] -= 1
    return np.cumsum(edges[:-1]) > 0


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = 13, words_per_hit: int = 20,
) -> DataFrame:
    """``docs`` with a struct column ``contamination``.

    It holds ``n_words``, ``n_hit`` (words inside a run of ``window`` words that a benchmark item
    has too; an item of fewer words counts as a whole), ``items`` (the sorted ids of those items as
    text) and ``contaminated`` (at least one word in ``words_per_hit`` is hit).
    Null texts have no words; items without words match nothing; a null item id is left out of
    ``items``.
    """
    items = saved(
        benchmark.groupBy(F.col(item_text).alias("item_text"))
        .agg(F.collect_set(F.col(item).cast("string")).alias("ids"))
        .withColumn("p", _item_fingerprints(F.col("item_text"), window))
        .withColumn("item", F.xxhash64("item_text", F.lit(0))),
        "benchmark-items",
    )
    item_prints = saved(
        items.select("item", "p.passage", F.explode("p.prints").alias("print")), "benchmark-prints"
    )
    passages = sorted(r[0] for r in item_prints.select("passage").distinct().collect())  # window at most
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), digest(F.col(text)).alias("document"))
    kind = "array<struct<item_text:string,ids:array<string>>>"
    if not passages:
        joined = rows.withColumn("candidates", F.lit(None).cast(kind))
    else:
        ours = docs.select(
            digest(F.col(text)).alias("document"),
            F.explode(_doc_fingerprints(F.col(text), passages)).alias("print"),
        )
        found = ours.join(item_prints.select("item", "print"), "print").select("document", "item").distinct()
        candidates = (
            found.join(items.select("item", "item_text", "ids"), "item")
            .groupBy("document").agg(F.collect_list(F.struct("item_text", "ids")).alias("candidates"))
        )
        joined = rows.join(saved(candidates, "benchmark-candidates"), "document", "left")

    @F.pandas_udf("struct<n_words:long,n_hit:long,items:array<string>>")
    def extend(texts: pd.Series, candidates: pd.Series) -> pd.DataFrame:
        out, items = [], {}
        for text, near in zip(texts, candidates):
            words = words_of(text)
            hit, ids, grams = np.zeros(len(words), bool), set(), {}
            hashes = _hashes(words) if near is not None else None
            for x in near if near is not None else []:
                name = x["item_text"]
                item = items[name] = items.get(name) or Item(name, window)
                if item.size not in grams:
                    grams[item.size] = _grams(hashes, item.size)
                own = matched_words(words, grams[item.size], item)
                if own.any():
                    hit |= own
                    ids.update(x["ids"])
            out.append((len(words), int(hit.sum()), sorted(ids)))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "items"])

    hits = joined.withColumn("hits", extend("text", "candidates"))
    n_hit, n_words = F.col("hits.n_hit"), F.col("hits.n_words")
    verdict = (n_hit > 0) & (n_hit * words_per_hit >= n_words)
    result = F.struct("hits.*", verdict.alias("contaminated"))
    return hits.select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "contamination"],
        result.alias("contamination"),
    )
