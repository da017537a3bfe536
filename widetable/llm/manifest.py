"""Merkle manifest: one digest that vouches for a whole dataset, and a proof for each of its rows.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last tree. Eight
neighbours at a time are hashed into their parent. Positions come from a distributed sort, and 512
consecutive nodes form a block. A block holds each of its levels as one string of hex digests of
equal width, so parents are hashes of substrings, and a node's siblings are the substrings on either
side of it. The blocks' roots are the leaves of the next round, until one block per tree is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widetable.llm.tables import saved

ARITY = 8
LEVELS = 3  # levels that are hashed inside one block
SPAN = ARITY**LEVELS
WIDTH = 64  # hex digits of a digest


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value; null as -."""
    texts = [c.cast("string") for c in columns]
    items = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*items), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with the ``siblings`` of its proof."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``position`` in the order of their ``tree`` and the tree's ``total``.

    The sorted rows are saved with the task and the place that each got, so a tree may spread over
    many tasks. Only one row per task and tree is needed to turn places into positions.
    """
    placed = saved(
        rows.orderBy(F.col("tree").asc_nulls_first(), *order).select(
            "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")
        ),
        "manifest-rows",
    )
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("_tree"), F.col("task").alias("_task"), F.sum("n").over(tree).alias("total"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
    )
    same = (F.col("task") == F.col("_task")) & F.col("tree").eqNullSafe(F.col("_tree"))
    return placed.join(runs, same).select(
        "tree", "total", (F.col("place") + F.col("shift")).alias("position"), "digest", "row"
    )


def _parents(level: Column) -> Column:
    """The level above ``level``: the digests of its substrings of up to eight nodes."""
    run = ARITY * WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    hashes = F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256))
    return F.array_join(hashes, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block: its nodes, its levels as strings (null above the tree's root), its root."""
    node = F.struct("position", "digest", "row")
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("position") / SPAN).alias("block")).agg(
        F.array_sort(F.collect_list(node)).alias("nodes")
    )
    blocks = blocks.withColumn("level0", F.array_join("nodes.digest", "").cast("binary"))
    for i in range(LEVELS):
        higher = F.when(F.col("total") > ARITY**i, _parents(F.col(f"level{i}")))
        blocks = blocks.withColumn(f"level{i + 1}", higher)
    top = F.coalesce(*[F.col(f"level{i}") for i in reversed(range(LEVELS + 1))])
    return blocks.withColumn("top", top.cast("string")).drop(f"level{LEVELS}")


def _ascend(nodes: DataFrame) -> list[DataFrame]:
    """The saved blocks of every round, from the leaves up to one block per tree."""
    rounds = []
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        rounds.append(saved(_blocks(nodes), "manifest-blocks"))
        if largest <= SPAN:
            return rounds
        largest = -(-largest // SPAN)
        nodes = rounds[-1].select(
            "tree", F.ceil(F.col("total") / SPAN).alias("total"), F.col("block").alias("position"),
            F.col("top").alias("digest"), F.col("block").alias("row"),
        )


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, digest, row, subroot, root, siblings)`` for every leaf of ``rounds``, where
    ``above`` holds what is known of each tree's last block."""
    def siblings(i: int) -> Column:
        at = (F.col("node.position") % SPAN / ARITY**i).cast("int")
        run = at - at % ARITY
        level = F.col(f"level{i}")
        left = F.substring(level, run * WIDTH + 1, (at - run) * WIDTH)
        right = F.substring(level, (at + 1) * WIDTH + 1, (run + ARITY - 1 - at) * WIDTH)
        both = F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))
        return F.when(F.col("total") > ARITY**i, both)

    for blocks in reversed(rounds):
        known = above.select(
            F.col("tree").alias("_tree"), F.col("block").alias("_block"), "subroot", "root",
            F.col("siblings").alias("higher"),
        )
        same = (F.col("block") == F.col("_block")) & F.col("tree").eqNullSafe(F.col("_tree"))
        nodes = blocks.join(known, same).withColumn("node", F.explode("nodes"))
        inside = F.array_compact(F.array(*[siblings(i) for i in range(LEVELS)]))
        leaves = nodes.select(
            "tree", "node.digest", "node.row", "subroot", "root", F.concat(inside, "higher").alias("siblings")
        )
        above = leaves.withColumnRenamed("row", "block")
    return leaves


def add_proofs(leaves: DataFrame, leaf: str = "leaf", group: str = "lang", key: str = "doc_id") -> DataFrame:
    """``leaves`` with ``subroot`` (root of the row's group), ``root`` (of all rows) and ``siblings``.

    ``siblings`` lists, from the leaf up to the root, the digests to the ``left`` and ``right`` of the
    row's path; ``fold`` recomputes the root from them. Groups are ordered by name and rows by ``key``,
    nulls first; rows with equal keys are ordered by their digest. Null is a group of its own, and a
    repeated row is a leaf of its own. An empty table gives no rows. Existing columns with the names
    of the three new ones are replaced; all others are kept.
    """
    rows = leaves.select(F.col(group).alias("tree"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    rounds = _ascend(_numbered(rows, F.col(f"row.`{key}`").asc_nulls_first(), F.col("digest")))
    groups = rounds[-1].select(
        F.lit(0).alias("tree"), F.col("top").alias("digest"), F.struct(F.col("tree").alias("name")).alias("row")
    )
    group_rounds = _ascend(_numbered(groups, F.col("row.name").asc_nulls_first()))
    pair = "array<struct<left:string,right:string>>"
    whole = group_rounds[-1].select(
        "tree", "block", F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"),
        F.array().cast(pair).alias("siblings"),
    )
    subroots = _descend(group_rounds, whole).select(
        F.col("row.name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"),
        "root", "siblings",
    )
    kept = [F.col(f"row.`{c}`") for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    return _descend(rounds, subroots).select(*kept, "subroot", "root", "siblings")
