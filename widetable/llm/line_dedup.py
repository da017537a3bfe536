"""Removal of boilerplate lines that many sites share.

How far a line spreads is estimated with one HyperLogLog sketch of its sites; partial sketches
merge in the aggregation, so a line found everywhere never gathers its rows in one task. Only
lines whose estimate is too close to the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetable.llm.columns import WHITE_SPACE
from widetable.llm.tables import digest, saved

# Relative error allowed for an estimate: over six standard errors of a sketch with 2**12 bins.
MARGIN = 0.1


def _lines(docs: DataFrame, text: str, site: str, min_words: int) -> DataFrame:
    """``(document, line, site)``, one row per line of at least ``min_words`` words. Documents and
    lines are hashes; rows without a site count together as one site."""
    enough = rf"^{WHITE_SPACE[:-1]}*(?:[^\x20\x09-\x0D]+(?:{WHITE_SPACE}|$)){{{min_words}}}"
    rows = docs.select(
        digest(F.col(text)).alias("document"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.split(F.col(text), "\n"))).alias("line"),
    )
    return rows.filter(F.col("line").rlike(enough)).select(
        "document", digest(F.col("line")).alias("line"), "site"
    )


def shared_lines(
    docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10, min_words: int = 3
) -> DataFrame:
    """Hashes ``line`` of the lines with ``min_words`` words or more on at least ``min_sites``
    different sites."""
    lines = _lines(docs, text, site, min_words).select("line", "site")
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(12)).alias("sketch"))
    estimate = F.hll_sketch_estimate("sketch")
    wide = saved(
        spread.select("line", estimate.alias("sites")).filter(
            F.col("sites") >= min_sites * (1 - MARGIN) - 1
        ),
        "line-spread",
    )
    sure = F.col("sites") > min_sites * (1 + MARGIN) + 1
    close = wide.filter(~sure).select("line")
    exact = (
        lines.join(close, "line").distinct().groupBy("line").count().filter(F.col("count") >= min_sites)
    )
    return wide.filter(sure).select("line").union(exact.select("line"))


def drop_shared_lines(
    docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 10, min_words: int = 3
) -> DataFrame:
    """``docs`` without the lines that ``shared_lines`` finds, and all else unchanged.

    Every occurrence goes, the first included. Rows keep their place in the table even if no line
    is left (an empty text); a null text stays null.
    """
    shared = saved(shared_lines(docs, text, site, min_sites, min_words), "shared-lines")
    hits = (
        _lines(docs, text, site, min_words)
        .join(shared, "line")
        .groupBy("document")
        .agg(F.collect_set("line").alias("hits"))
    )
    rows = docs.select(F.struct("*").alias("row"), digest(F.col(text)).alias("document"))
    kept = F.filter(
        F.split(F.col(f"row.`{text}`"), "\n"), lambda x: ~F.array_contains("hits", digest(x))
    )
    cleaned = F.when(F.col("hits").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join(kept, "\n"))
    return rows.join(hits, "document", "left").select(
        *[cleaned.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )
