"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash. All start in one shard; a shard over the byte
limit is split on the next bit, and only such shards are, until each fits. The directory maps hash
prefixes to shards and is worked out from byte totals, so no document moves while shards split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetable.llm.tables import saved

# Bits that one round looks ahead: the directory of a round has at most 2**ROUND_BITS entries for
# each shard that the round before it left too large.
ROUND_BITS = 16
HASH_BITS = 64


def _prefix(bits) -> F.Column:
    """The first ``bits`` bits of the hash, as text of that length."""
    return F.substring("hash", F.lit(1), bits)


def assign_shards(
    docs: DataFrame, keys: tuple[str, ...] = ("doc_id", "text"), text: str = "text",
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """``docs`` with ``shard`` (the hash bits that its documents share), ``shard_bytes`` and
    ``shard_docs``.

    A shard holds at most ``max_bytes`` bytes of text. Rows equal in all ``keys`` stay together; a
    shard that exceeds the limit therefore holds one such group alone, and ``shard_bytes`` shows
    it. Null texts have no bytes; an empty table has no shards.
    """
    row = docs.select(F.struct("*").alias("row"))
    hashed = row.withColumns({
        "hash": F.lpad(F.bin(F.xxhash64(*[F.col(f"row.`{k}`") for k in keys])), HASH_BITS, "0"),
        "bytes": F.coalesce(F.octet_length(F.col(f"row.`{text}`")), F.lit(0)).cast("long"),
    })
    open_docs, directories = hashed.select("hash", "bytes"), []
    for depth in range(0, HASH_BITS, ROUND_BITS):
        last = depth + ROUND_BITS
        cells = saved(
            open_docs.groupBy(_prefix(F.lit(last)).alias("cell"))
            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs")),
            "shard-cells",
        )
        depths = F.explode(F.sequence(F.lit(depth if depth == 0 else depth + 1), F.lit(last)))
        totals = (
            cells.select("*", depths.alias("bits"))
            .groupBy(F.substring("cell", F.lit(1), F.col("bits")).alias("shard"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
        )
        fits = (F.col("shard_bytes") <= max_bytes) | F.lit(last == HASH_BITS) & (
            F.length("shard") == HASH_BITS
        )
        fitting = totals.filter(fits)
        placed = (
            cells.select("cell", depths.alias("bits"))
            .withColumn("shard", F.substring("cell", F.lit(1), F.col("bits")))
            .join(fitting, "shard")
            .groupBy("cell")
            .agg(F.min_by(F.struct("shard", "shard_bytes", "shard_docs"), "bits").alias("place"))
        )
        directory = saved(cells.select("cell").join(placed, "cell", "left"), "shard-directory")
        directories.append((last, directory))
        left = directory.filter("place is null").select("cell")
        if left.isEmpty():
            break
        open_docs = open_docs.join(left, _prefix(F.lit(last)) == left["cell"], "left_semi")

    out, place = hashed, []
    for i, (last, directory) in enumerate(directories):
        found = directory.filter("place is not null").select(
            F.col("cell").alias(f"cell{i}"), F.col("place").alias(f"place{i}")
        )
        out = out.join(found, _prefix(F.lit(last)) == found[f"cell{i}"], "left")
        place.append(F.col(f"place{i}"))
    names = {"shard", "shard_bytes", "shard_docs"}
    return out.withColumn("place", F.coalesce(*place)).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in names], "place.*"
    )
