"""How airings and programmes share the audience: competition in a time slot, and common viewers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widetable.operators import relational, summarize, viewing
from widetable.session import stored
from widetable.sources import read_telecast_lines, read_tunings

# Blocks of time are 1, 2, 4, ... seconds long; the longest exceed every span of four-digit years.
BLOCK_SIZES = 40

# What one row of two groups of programmes holds of a few viewers, and how many of them.
BLOCK = pa.schema([("group_a", pa.int32()), ("group_b", pa.int32()), ("part", pa.int32())]
                  + [(c, pa.list_(pa.int32())) for c in ("viewer_a", "place_a", "viewer_b", "place_b")])
BLOCK_COLUMNS = ("group_a int, group_b int, part int, viewer_a array<int>, place_a array<int>, "
                 "viewer_b array<int>, place_b array<int>")
VIEWERS_AT_ONCE = 256
PAIRS_AT_ONCE = 4 << 20
LEAST_GROUPS = 12  # make 78 pairs of groups, one task each


def _blocks_of_span(first: Column, end: Column) -> Column:
    """The few blocks of time that fill the seconds from ``first`` to before ``end`` without overlap."""
    def of_size(size: Column) -> Column:
        shift = lambda x: F.call_function("shiftright", x, size)
        low, high = -shift(-first), shift(end)  # whole blocks of this size in the span
        odd = lambda x: (x.bitwiseAND(F.lit(1)) == 1) & (low < high)
        block = lambda number: F.struct(size.alias("size"), number.alias("number"))
        return F.array(F.when(odd(low), block(low)), F.when(odd(high), block(high - 1)))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)), of_size)))


def _blocks_around(second: Column) -> Column:
    """The block of each size that holds ``second``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BLOCK_SIZES - 1)),
        lambda size: F.struct(size.alias("size"), F.call_function("shiftright", second, size).alias("number")),
    )


def telecast_audience_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airing's share of the live audience of all airings that were on when it started.

    An airing is all telecasts of a programme with one start; its audience is its live minutes divided
    by its longest stated duration, and airings without a duration are left out. An airing adds its
    audience to the blocks of time that fill its span, and each start sums the blocks around it, so
    the work grows with the airings and not with how many are on at once.
    """
    telecasts = viewing.parse_telecasts(read_telecast_lines(spark, data_dir)).where("program_id IS NOT NULL")
    starts = viewing.telecast_starts(telecasts, "duration")
    airing = ["program_id", "start"]
    minutes = viewing.typed_tunings(read_tunings(spark, data_dir)).groupBy(*viewing.TELECAST_KEY).agg(
        F.sum("live_mins").alias("live_minutes"))
    viewed = starts.drop("duration").distinct().join(minutes, viewing.TELECAST_KEY).groupBy(*airing).agg(
        F.sum("live_minutes").alias("live_minutes"))
    live = F.coalesce("live_minutes", F.lit(0.0))
    second = F.unix_timestamp("start")
    length = F.ceil(F.round(F.least(F.col("duration") * 60, F.lit(2.0 ** (BLOCK_SIZES - 1))), 6))
    airings = stored(
        starts.groupBy(*airing).agg(F.max("duration").alias("duration")).where("duration > 0")
        .join(viewed, airing, "left")
        .select(*airing, "duration", live.alias("live_minutes"), (live / F.col("duration")).alias("average_audience"),
                second.alias("first"), (second + length).alias("end")),
        "airings")
    blocks = airings.select(F.explode(_blocks_of_span(F.col("first"), F.col("end"))).alias("block"), "average_audience")
    audiences = blocks.groupBy("block").agg(F.count("*").alias("n"), F.sum("average_audience").alias("audience"))
    slots = (
        airings.select("first").distinct().select("first", F.explode(_blocks_around(F.col("first"))).alias("block"))
        .join(audiences, "block").groupBy("first")
        .agg(F.sum("n").alias("airings_on"), F.sum("audience").alias("slot_audience"))
    )
    return airings.join(slots, "first").select(
        *airing, "duration", "live_minutes", "average_audience", "airings_on", "slot_audience",
        (F.col("average_audience") / F.nullif("slot_audience", F.lit(0.0))).alias("share"),
    )


def _cut_by_groups(batches: Iterator[pa.RecordBatch], groups: int, parts: int) -> Iterator[pa.RecordBatch]:
    """For each few viewers and every two groups of programmes, the viewers (numbered within the few) and
    places of both groups. A programme's group is its number modulo ``groups``, its place the quotient."""
    dealt = 0
    for batch in batches:
        for few in (batch.slice(at, VIEWERS_AT_ONCE) for at in range(0, batch.num_rows, VIEWERS_AT_ONCE)):
            programs = few.column("programs")
            viewer = np.repeat(np.arange(len(few), dtype=np.int32), pc.list_value_length(programs).to_numpy())
            number = programs.flatten().to_numpy()
            of_group = [(viewer[at], number[at] // groups)
                        for at in (np.flatnonzero(number % groups == g) for g in range(groups))]
            rows = [(a, b, dealt % parts, *of_group[a], *of_group[b]) for a in range(groups) for b in range(a, groups)
                    if len(of_group[a][0]) and len(of_group[b][0])]
            dealt += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), BLOCK.types)], BLOCK.names)


def _add_common(common: np.ndarray, viewer_a: np.ndarray, place_a: np.ndarray, viewer_b: np.ndarray,
                place_b: np.ndarray) -> None:
    """Count each viewer's pairs of places in ``common``, a few million at a time."""
    first = np.searchsorted(viewer_b, viewer_a)
    sizes = np.searchsorted(viewer_b, viewer_a, "right") - first
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        n = sizes[start:stop]
        shift = first[start:stop] - (ends[start:stop] - n - done)
        right = place_b[np.arange(n.sum()) + np.repeat(shift, n)]
        np.add.at(common.reshape(-1), np.repeat(place_a[start:stop].astype(np.int64), n) * len(common) + right, 1)
        start = stop


def _pairs(common: np.ndarray, a: int, b: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The counted pairs of programme numbers of the groups ``a`` and ``b``, the smaller number first."""
    step = max(1, PAIRS_AT_ONCE // 4 // len(common))
    for top in range(0, len(common), step):
        left, right = np.nonzero(common[top : top + step])
        count = common[top + left, right].astype(np.int64)
        left, right = (top + left) * groups + a, right * groups + b
        once = left < right if a == b else slice(None)
        columns = [np.minimum(left, right)[once], np.maximum(left, right)[once], count[once]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "common_viewers"])


def _count_blocks(batches: Iterator[pa.RecordBatch], groups: int, size: int) -> Iterator[pa.RecordBatch]:
    """Common viewers of every two programmes, from rows of ``_cut_by_groups`` sorted by groups and part."""
    current, common = None, None
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in BLOCK.names[:3]))
        for i, key in enumerate(keys):
            if key != current:
                if current is not None:
                    yield from _pairs(common, *current[:2], groups)
                current, common = key, np.zeros((size, size), np.int32)
            _add_common(common, *(batch.column(c)[i].values.to_numpy() for c in BLOCK.names[3:]))
    if current is not None:
        yield from _pairs(common, *current[:2], groups)


def program_audience_overlap(spark: SparkSession, data_dir: str, viewers_per_task: int = 4096,
                             programs_per_group: int = 4000) -> DataFrame:
    """Common viewers of every two programmes that have any, and how far they exceed chance (``lift``).

    Programmes are dealt into groups. A task takes two groups and counts all their pairs in one matrix,
    while the viewers pass by a few at a time: its memory is bounded, and each pair leaves it once. With
    few programmes the viewers are also dealt into parts, as long as the parts' counts stay fewer than
    the viewing records.
    """
    person = ["household_id", "person_id"]
    seen = stored(read_tunings(spark, data_dir).where("program_id IS NOT NULL AND person_id IS NOT NULL")
                  .select("program_id", *person).distinct(), "program_viewers")
    viewed = seen.groupBy("program_id").agg(F.count("*").alias("viewers"))
    numbered = summarize.ordered_rank(viewed, [F.col("program_id")], "number")
    sizes = relational.prepare_dimension(numbered.withColumn("number", (F.col("number") - 1).cast("int")))
    viewers = stored(seen.join(sizes, "program_id").groupBy(*person)
                     .agg(F.collect_list("number").alias("programs")).select("programs"), "viewer_programs")
    everybody, programs = viewers.count(), sizes.count()
    groups = max(LEAST_GROUPS, -(-programs // programs_per_group))
    parts = 1 + min(everybody // viewers_per_task, seen.count() // max(1, programs**2))
    key = BLOCK.names[:3]
    common = (
        viewers.mapInArrow(lambda rows: _cut_by_groups(rows, groups, parts), BLOCK_COLUMNS)
        .repartition(*key).sortWithinPartitions(*key)
        .mapInArrow(lambda rows: _count_blocks(rows, groups, -(-programs // groups)), "a long, b long, common_viewers long")
    )
    if parts > 1:
        common = common.groupBy("a", "b").agg(F.sum("common_viewers").alias("common_viewers"))
    of = lambda side: sizes.select(F.col("number").cast("long").alias(side), F.col("program_id").alias(f"program_{side}"),
                                   F.col("viewers").alias(f"viewers_{side}"))
    chance = F.col("viewers_a").cast("double") * F.col("viewers_b")
    return common.join(of("a"), "a").join(of("b"), "b").select(
        "program_a", "program_b", "viewers_a", "viewers_b", "common_viewers",
        (F.col("common_viewers") * F.lit(float(everybody)) / chance).alias("lift"),
    )
