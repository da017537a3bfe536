"""Removal of passages that occur earlier in the corpus, found by sorting suffixes.

A suffix is compared by its first 100 bytes, read as two tokens: fingerprints of 50 bytes each.
Sampled splitters deal the suffixes to tasks by their leading tokens, each task sorts its share by
multikey quicksort, and a suffix that equals its neighbour above is a repeat. The first suffix of a
task is compared with the last one of the task before.

Sorting every suffix would move a hundred times the corpus, so a first sort finds where repeats can
be. Each suffix has an anchor, the 50-byte string with the smallest fingerprint in its 100 bytes;
equal suffixes have equal anchors. Neighbouring suffixes that share their anchor form a piece of at
most 150 bytes. A piece that occurs earlier as a whole is a repeat. Only where an anchor stands in
different pieces do the suffixes in them have to be sorted one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetable.llm.tables import saved

TOKEN = 50
LENGTH = 2 * TOKEN  # bytes of a suffix that are compared
SPREAD = LENGTH - TOKEN + 1  # tokens that start in a suffix, and at most as many suffixes in a piece
SEGMENT = 1 << 16  # bytes that are fingerprinted at once
SHARE = 32 << 20  # bytes that a task sorts

# A place is one number: 19 bits of a hash of the text, 38 bits of offset, 6 bits of suffix count.
OFFSET, VERSION = 6, 44

_random = np.random.default_rng(20)
BYTES = _random.integers(0, 2**64, 256, dtype=np.uint64)
BASE = int(_random.integers(0, 2**62)) * 4 + 3
POWERS, INVERSE = (
    np.cumprod(np.full(SEGMENT + LENGTH, b, dtype=np.uint64)) for b in (BASE, pow(BASE, -1, 2**64))
)


def fingerprints(data: np.ndarray) -> np.ndarray:
    """Fingerprint of the token at each position of at most ``SEGMENT + LENGTH`` bytes."""
    if len(data) < TOKEN:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * POWERS[: len(data)])])
    found = (sums[TOKEN:] - sums[:-TOKEN]) * INVERSE[: len(data) - TOKEN + 1]
    return (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, fingerprint, first position and number of suffixes of each piece of the texts that lie
    side by side in ``data``, up to ``ends``."""
    parts = []
    starts = np.concatenate([[0], ends[:-1]])
    borders = np.unique(np.concatenate([starts, np.maximum(ends - LENGTH + 1, starts)]))
    for at in range(0, len(data) - LENGTH + 1, SEGMENT):
        tokens = fingerprints(data[at : at + SEGMENT + LENGTH - 1])
        place = np.uint64((1 << 17) - 1)
        least = tokens & ~place | np.arange(len(tokens), dtype=np.uint64)
        width = 1
        while width < SPREAD:  # the smallest of ever more neighbours; the leftmost of equal ones
            step = min(width, SPREAD - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        anchor = (least & place).astype(np.int64)
        inside = borders[np.searchsorted(borders, at) : np.searchsorted(borders, at + len(anchor))] - at
        first = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, inside]))
        count = np.diff(np.append(first, len(anchor)))
        text = np.searchsorted(ends, first + at, side="right")
        real = first + at + LENGTH <= ends[text]
        first, count = first[real], count[real]
        whole = tokens[first] * np.uint64(3) + tokens[first + TOKEN] * np.uint64(5)
        whole += tokens[first + count - 1 + TOKEN] * np.uint64(7) + count.astype(np.uint64)
        parts.append((tokens[anchor[first]], whole, first + at, count))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 4


def multikey_order(symbols: list[np.ndarray]) -> np.ndarray:
    """Order of rows by multikey quicksort: all by their first symbol, and those that tie by the next."""
    order = np.argsort(symbols[0], kind="stable")
    tied, run = np.arange(len(order)), np.zeros(len(order), np.int64)
    for depth, symbol in enumerate(symbols):
        values = symbol[order[tied]]
        if depth:
            by = np.lexsort((values, run))
            order[tied], values = order[tied][by], values[by]
        run = np.cumsum(_changes(run) | _changes(values)) - 1
        again = np.bincount(run)[run] > 1 if len(run) else run > 1
        tied, run = tied[again], run[again]
    return order


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column; the first one does."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def _sorted_share(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of a task's rows in sorted order."""
    none = [np.empty(0, np.int64)] * 4
    columns = [np.concatenate(c) for c in zip(none, *[[x.to_numpy() for x in b.columns] for b in batches])]
    order = multikey_order(columns)
    return [c[order] for c in columns]


def _repeated(new: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether each row stands elsewhere than the first of its group; groups begin where ``new``."""
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[first]) | (place != place[first])


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces that repeat as a whole, and those whose anchor stands in other pieces too. What a task
    cannot tell, as its first or last anchor may go on in the next task, counts as the latter."""
    anchor, piece, doc, place = _sorted_share(batches)
    if not len(anchor):
        return
    whole = _repeated(_changes(anchor, piece), doc, place)
    group = np.cumsum(_changes(anchor)) - 1
    open_ = np.bincount(group, weights=_changes(anchor, piece)) > 1
    open_[[0, -1]] = True
    keep = whole | open_[group]
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[keep]), pa.array(place[keep]), pa.array(whole[keep])], ["doc", "place", "whole"]
    )


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that repeat an earlier one, and the first and last suffix of the task (``edge``)."""
    columns = _sorted_share(batches)
    if not len(columns[0]):
        return
    repeated = _repeated(_changes(*columns[:2]), *columns[2:])
    names = ["first", "second", "doc", "place", "edge"]
    rows = np.concatenate([np.flatnonzero(repeated), [0, len(repeated) - 1]])
    edge = np.arange(len(rows)) >= len(rows) - 2
    yield pa.RecordBatch.from_arrays([*[pa.array(c[rows]) for c in columns], pa.array(edge)], names)


def _keyed(docs: DataFrame) -> DataFrame:
    """``(doc, version, text, row)``: what tells the texts apart, as numbers, and the whole row."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        F.pmod(F.xxhash64(text), F.lit(1 << 19)).alias("version"), text.cast("binary").alias("text"),
        F.struct("*").alias("row"),
    )


def _spans(places: DataFrame) -> DataFrame:
    """``(doc, version, spans)``: the places of each text in one array."""
    version = F.shiftright("place", VERSION).alias("version")
    return places.groupBy("doc", version).agg(F.collect_list("place").alias("spans"))


def _emit(keys: DataFrame, share: int, compare: Callable, schema: str) -> DataFrame:
    """Suffixes dealt to tasks by sampled splitters, and what ``compare`` finds in each share."""
    return keys.repartitionByRange(max(1, share), *keys.columns).mapInArrow(compare, schema)


def _all_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        ends = np.cumsum([len(t) for t in texts.to_pylist()])
        anchor, piece, first, count = _pieces(data, ends)
        text = np.searchsorted(ends, first, side="right")
        doc, version = (batch.column(c).to_numpy()[text] for c in ("doc", "version"))
        offset = first - np.concatenate([[0], ends])[text]
        place = version << VERSION | offset << OFFSET | count
        columns = anchor.view(np.int64), piece.view(np.int64), doc, place
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "second", "doc", "place"])


def _open_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each suffix of the pieces listed in ``spans``."""
    for batch in batches:
        found = []
        for doc, text, spans in zip(*[batch.column(c).to_pylist() for c in ("doc", "text", "spans")]):
            data = np.frombuffer(text, np.uint8)
            for place in set(spans):
                offset, count = _extent(place)
                tokens = fingerprints(data[offset : offset + count + LENGTH - 1])
                places = (place >> VERSION << VERSION | 1) + (np.arange(offset, offset + count) << OFFSET)
                found.append((tokens[:count], tokens[TOKEN : TOKEN + count], np.full(count, doc), places))
        if found:
            columns = [np.concatenate(c).view(np.int64) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first", "second", "doc", "place"])


def _extent(place):
    """Offset and number of suffixes of a place, or of an array of them."""
    return place >> OFFSET & (1 << VERSION - OFFSET) - 1, place & (1 << OFFSET) - 1


def repeated_places(docs: DataFrame) -> DataFrame:
    """``(doc, version, spans)`` of the texts in which suffixes repeat an earlier one."""
    keyed = _keyed(docs).drop("row")
    key = "first long, second long, doc long, place long"
    size = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = _emit(keyed.mapInArrow(_all_pieces, key), size // SHARE, _compare_pieces,
                   "doc long, place long, whole boolean")
    pieces = saved(pieces, "repeated-pieces")

    unsure = pieces.filter("not whole")
    suffixes = unsure.agg(F.sum(F.col("place").bitwiseAND((1 << OFFSET) - 1))).first()[0] or 0
    texts = keyed.join(_spans(unsure), ["doc", "version"]).select("doc", "text", "spans")
    found = _emit(texts.mapInArrow(_open_suffixes, key), suffixes * 32 // SHARE, _compare_suffixes,
                  f"{key}, edge boolean")
    found = saved(found, "repeated-suffixes")

    # Two rows per task. A task's first suffix repeats one of the task before if it equals its last.
    edges = sorted(found.filter("edge").drop("edge").distinct().collect())
    late = [(b.doc, b.place) for a, b in zip(edges, edges[1:]) if a[:2] == b[:2]]
    late = docs.sparkSession.createDataFrame(late, "doc long, place long")
    places = pieces.filter("whole").drop("whole").union(found.filter("not edge").select("doc", "place")).union(late)
    return _spans(places)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the bytes of its spans, and where those were."""
    kept, removed = [], []
    for text, places in zip(texts.to_pylist(), spans):
        runs = []
        if places.is_valid:
            offset, count = _extent(np.sort(places.values.to_numpy() & (1 << VERSION) - 1))
            end = np.maximum.accumulate(offset + count - 1 + LENGTH)
            new = np.concatenate([[True], offset[1:] > end[:-1]])
            runs = list(zip(offset[new].tolist(), end[np.append(new[1:], True)].tolist()))
        borders = [0, *[x for run in runs for x in run], len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
        removed.append([{"start": a, "end": b} for a, b in runs])
    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, runs)], ["kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes left of each ``text``, and ``removed``, the runs cut out.

    A byte goes if a string of 100 bytes around it also starts earlier: in a document with a smaller
    ``doc_id`` (a whole number), or further up in the same one. Strings are judged on the texts as
    given and never span two documents. Null texts are empty. Documents without an id come first;
    different texts with one id are different documents in a fixed order, and rows that agree in id
    and text are one document, none a repeat of the other. Existing columns ``kept`` and ``removed``
    are replaced.
    """
    cut = F.arrow_udf(_cut, "kept binary, removed array<struct<start:long,end:long>>")
    found = _keyed(docs).join(repeated_places(docs), ["doc", "version"], "left")
    rest = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("kept", "removed")]
    return found.select("row", cut("text", "spans").alias("cut")).select(*rest, "cut.*")
