"""Log-probabilities of texts under a word bigram model with Katz backoff.

The corpus is cut into blocks, each with the hashes of its distinct words. A block asks the word
table, and then the bigram table, for the totals of its own n-grams; both tables are spread over
buckets, and one grouped step adds up a bucket's counts over all blocks and answers each of them.
So a frequent n-gram costs one entry per block, and no task ever holds a whole table.

Counts up to ``GOOD_TURING`` are discounted; what that frees is shared among unseen followers in
proportion to the word model, by a backoff weight that makes each history's distribution sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetable.llm.tables import saved

GOOD_TURING = 5
BLOCK_TOKENS = 1_000_000
BUCKET_TOKENS = 2_000_000

END = 2  # the hash of the token after the last word
START = 1  # the history of the first word; word numbers begin above it


def _pack(values: np.ndarray) -> bytes:
    """Compressed array: all first bytes, then all second bytes and so on."""
    flat = np.ascontiguousarray(values).ravel()
    planes = flat.view(np.uint8).reshape(-1, flat.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(blob: pa.Scalar, kind=np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob.as_py()), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of (key, held_out, text) rows in blocks: ``words`` are the distinct hashes, ``codes``
    number them in text order, each text ended by ``END``."""
    keys, held, sizes, tokens, count = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
        name = int.from_bytes(np.random.default_rng().bytes(8), "little", signed=True)
        key = pa.concat_arrays(keys)
        packed = [np.array(held), np.array(sizes), words, codes.astype(np.int32)]
        return pa.record_batch(
            [pa.array([name]), pa.ListArray.from_arrays(pa.array([0, len(key)], pa.int32()), key),
             *[pa.array([_pack(x)]) for x in packed]],
            names=["block", "keys", "held_out", "sizes", "words", "codes"],
        )

    for batch in batches:
        for i, text in enumerate(batch.column(2)):
            words = (text.as_py() or "").encode("utf-8").lower().split()
            keys.append(batch.column(0).slice(i, 1))
            held.append(batch.column(1)[i].as_py())
            sizes.append(len(words) + 1)
            tokens.append(np.array([*map(xxhash.xxh3_64_intdigest, words), END], np.uint64))
            count += len(words) + 1
            if count >= BLOCK_TOKENS:
                yield block()
                keys, held, sizes, tokens, count = [], [], [], [], 0
    if keys:
        yield block()


def _bounds(bucket: np.ndarray, buckets: int) -> np.ndarray:
    return np.searchsorted(bucket, np.arange(buckets + 1))


def _requests(block: int, bucket: np.ndarray, buckets: int, columns: dict) -> pa.RecordBatch:
    """One row per bucket in use. ``bucket`` and the columns are sorted by bucket."""
    bounds = _bounds(bucket, buckets)
    used = np.flatnonzero(np.diff(bounds))
    return pa.record_batch(
        [pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int64()),
         *[pa.array([_pack(x[bounds[b] : bounds[b + 1]]) for b in used]) for x in columns.values()]],
        names=["bucket", "block", *columns],
    )


def _answers(row: dict, name: str, kinds: dict) -> list[np.ndarray]:
    """The answers of all buckets in bucket order, by column."""
    order = sorted(row[name].values, key=lambda x: x["bucket"].as_py())
    return [np.concatenate([_unpack(x[c], kind) for x in order]) for c, kind in kinds.items()]


def _mix(x: np.ndarray, y) -> np.ndarray:
    """A 64-bit hash of two 64-bit values."""
    z = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(31))) + np.asarray(y).astype(np.uint64)
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(29))


class _Block:
    """One block with what the word table says about its words."""

    def __init__(self, row: dict, share: int, buckets: int):
        self.name, self.keys = row["block"].as_py(), row["keys"].values
        self.held, self.sizes = _unpack(row["held_out"], np.bool_), _unpack(row["sizes"])
        codes = _unpack(row["codes"], np.int32).astype(np.int64)
        self.codes, self.training = codes, ~np.repeat(self.held, self.sizes)
        self.counts, self.numbers = _answers(row, "word_answers", {"totals": np.int64, "numbers": np.int64})
        # Distinct pairs of history and word, sorted by bucket, and each token's pair.
        n, starts = len(self.counts), np.cumsum(self.sizes) - self.sizes
        before = np.concatenate([[n], codes[:-1]])
        before[starts] = n
        pairs, token = np.unique(before * n + codes, return_inverse=True)
        names = np.append(self.numbers, START)
        followed = np.append(self.counts, self.counts[codes[self.sizes[0] - 1]])
        history, word = pairs // n, pairs % n
        spread = 1 + followed[history] // share
        salt = _mix(self.numbers[word], 1) % spread.astype(np.uint64)
        bucket = ((_mix(names[history], 2) + salt) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.starts, self.token, self.bucket = starts, place[token], bucket[order]
        self.word, self.spread = word[order], spread[order] > 1
        self.history, self.followed = names[history[order]], followed[history[order]]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def discounts(of_counts: list[int]) -> np.ndarray:
    """Factors for counts 0 .. ``GOOD_TURING`` from the numbers of n-grams seen once, twice, ...

    Where a sample is too odd for the Good-Turing formula (a factor outside 0 to 1), counts lose a
    half instead.
    """
    k, r = GOOD_TURING, np.arange(1, GOOD_TURING + 1)
    n = np.array(of_counts[: k + 1], float)
    with np.errstate(all="ignore"):
        common = (k + 1) * n[k] / n[0]
        d = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common)
    good = np.isfinite(d).all() and (d > 0).all() and (d < 1).all()
    return np.concatenate([[0.0], d if good else 1 - 0.5 / r])


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts > GOOD_TURING, 1.0, factors[np.minimum(counts, GOOD_TURING)])


class _WordModel:
    def __init__(self, of_counts: list[int], tokens: int, words: int):
        self.tokens, self.words, self.factors = tokens, words, discounts(of_counts)
        n = np.array(of_counts[:GOOD_TURING])
        r = np.arange(1, GOOD_TURING + 1)
        freed = (n * r * (1 - self.factors[1:])).sum()
        self.total = tokens + (0 if freed else 1)  # unseen words always keep some probability
        self.unseen = (freed or 1) / self.total

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.factors) / self.total, self.unseen)


def _of_counts(total: np.ndarray) -> np.ndarray:
    """Numbers of n-grams seen once, twice, ... up to one more than are discounted."""
    return np.bincount(np.minimum(total, GOOD_TURING + 2), minlength=GOOD_TURING + 3)[1:-1]


def _report(table: DataFrame) -> list[int]:
    """Sums over all buckets of the statistics that each bucket reports."""
    rows = table.select(F.posexplode("report")).groupBy("pos").agg(F.sum("col")).collect()
    return [int(x[1]) for x in sorted(rows)]


def _with_answers(blocks: DataFrame, table: DataFrame, name: str, *columns: str) -> DataFrame:
    answers = table.filter("block is not null").groupBy("block").agg(
        F.collect_list(F.struct("bucket", *columns)).alias(name)
    )
    return blocks.join(answers, "block")


def _answer_table(asked: pa.Table, columns: dict, sizes: list[int], report: list, **more) -> pa.Table:
    """A row of packed answers per asking block, and one row with the bucket's statistics."""
    ends = np.cumsum(sizes)[:-1]
    n, bucket = len(asked), asked["bucket"][0].as_py()
    return pa.table({
        "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
        "bucket": pa.array([bucket] * (n + 1), pa.int32()),
        "report": pa.array([None] * n + [report], pa.list_(pa.int64())),
        **{c: pa.array([*[_pack(x) for x in (np.split(v, ends) if isinstance(v, np.ndarray) else v)], None], pa.binary())
           for c, v in columns.items()},
        **{c: pa.array([None] * n + [_pack(v)], pa.binary()) for c, v in more.items()},
    })


def _count_words(buckets: int):
    def count(asked: pa.Table) -> pa.Table:
        parts = [_unpack(x, np.uint64) for x in asked["words"]]
        words, place = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(place, np.concatenate([_unpack(x) for x in asked["counts"]])).astype(np.int64)
        number = START + 1 + asked["bucket"][0].as_py() + buckets * np.arange(len(words))
        report = [int(total.sum()), int((total > 0).sum()), *_of_counts(total).tolist()]
        return _answer_table(
            asked, {"totals": total[place], "numbers": number[place]}, list(map(len, parts)), report)

    return count


def _count_pairs(asked: pa.Table) -> pa.Table:
    kinds = {"histories": np.int64, "words": np.int64, "counts": np.int32, "lower": np.float32, "spread": np.bool_}
    sizes = [len(_unpack(x, np.bool_)) for x in asked["spread"]]
    flat = {c: np.concatenate([_unpack(x, kind) for x in asked[c]]) for c, kind in kinds.items()}
    _, first, place = np.unique(
        _mix(flat["histories"], flat["words"]), return_index=True, return_inverse=True)
    total = np.bincount(place, flat["counts"]).astype(np.int64)
    names, of_pair = np.unique(flat["histories"][first], return_inverse=True)
    ranks = [np.bincount(of_pair, total == r) for r in range(1, GOOD_TURING + 1)]
    sums = np.stack([*ranks, np.bincount(of_pair, flat["lower"][first] * (total > 0))], axis=1)
    wide = np.unique(of_pair[flat["spread"][first]])
    own = [np.unique(of_pair[x]) for x in np.split(place, np.cumsum(sizes)[:-1])]
    return _answer_table(
        asked, {"totals": total[place], "sums": [sums[x].astype(np.float32) for x in own]}, sizes,
        _of_counts(total).tolist(), wide=names[wide], wide_sums=sums[wide])


def katz_scores(docs: DataFrame, key: str = "doc_id", text: str = "text", held_out: str = "held_out") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-0.1 word counts) and
    ``score`` (under the Katz model).

    The model learns from the rows whose ``held_out`` is false. Words are lower-cased in A-Z, and
    each text ends with one more token. An unseen word counts as the class of all unseen words. A
    null text has the end token only.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)), F.col(text))
    blocks = saved(rows.mapInArrow(_blocks, f"block long, keys array<{kind}>, held_out binary, "
                                            "sizes binary, words binary, codes binary"), "lm-blocks")
    buckets = 1 + blocks.count() * BLOCK_TOKENS // BUCKET_TOKENS

    def ask_words(batches):
        for row in _rows(batches):
            words, codes = _unpack(row["words"], np.uint64), _unpack(row["codes"], np.int32)
            training = ~np.repeat(_unpack(row["held_out"], np.bool_), _unpack(row["sizes"]))
            count = np.bincount(codes[training], minlength=len(words))
            bucket = (words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            yield _requests(row["block"].as_py(), bucket, buckets, {"words": words, "counts": count})

    asked = blocks.mapInArrow(ask_words, "bucket int, block long, words binary, counts binary")
    word_table = saved(asked.groupBy("bucket").applyInArrow(
        _count_words(buckets), "block long, bucket int, report array<long>, totals binary, numbers binary"),
        "lm-words")
    tokens, words, *seen = _report(word_table) or [0] * (GOOD_TURING + 3)
    model = _WordModel(seen, tokens, words)
    share = max(1, tokens // buckets)  # a history with more tokens is spread over several buckets
    known = _with_answers(blocks.drop("words"), word_table, "word_answers", "totals", "numbers")

    def ask_pairs(batches):
        for row in _rows(batches):
            x = _Block(row, share, buckets)
            yield _requests(x.name, x.bucket, buckets, {
                "histories": x.history, "words": x.numbers[x.word],
                "counts": np.bincount(x.token[x.training], minlength=len(x.word)).astype(np.int32),
                "lower": model.probability(x.counts)[x.word].astype(np.float32), "spread": x.spread,
            })

    asked = known.mapInArrow(ask_pairs, "bucket int, block long, histories binary, words binary, "
                                        "counts binary, lower binary, spread binary")
    pair_table = saved(asked.groupBy("bucket").applyInArrow(
        _count_pairs, "block long, bucket int, report array<long>, totals binary, sums binary, "
                      "wide binary, wide_sums binary"), "lm-pairs")
    factors = discounts(_report(pair_table) or [0] * (GOOD_TURING + 1))
    wide: dict[int, np.ndarray] = {}
    for r in pair_table.filter("block is null").select("wide", "wide_sums").toArrow().to_pylist():
        sums = _unpack(pa.scalar(r["wide_sums"]), np.float64).reshape(-1, GOOD_TURING + 1)
        for name, own in zip(_unpack(pa.scalar(r["wide"])).tolist(), sums):
            wide[name] = wide.get(name, 0) + own  # two entries per bucket at most, on average

    def score(batches):
        for row in _rows(batches):
            x = _Block(row, share, buckets)
            total, sums = _answers(row, "pair_answers", {"totals": np.int64, "sums": np.float32})
            # Within a bucket, the sums come once per history in the order of the histories' numbers.
            sums = sums.reshape(-1, GOOD_TURING + 1)[_numbered(x.bucket, x.history)].astype(np.float64)
            for name in np.unique(x.history[x.spread]).tolist():
                sums[x.history == name] = wide[name]
            lower = model.probability(x.counts)
            chance = backoff_probability(total, x.followed, lower[x.word], sums, factors)
            base = np.log10((x.counts + 0.1) / (tokens + 0.1 * (words + 1)))
            per_text = lambda v: pa.array(np.add.reduceat(v, x.starts))
            yield pa.record_batch([
                x.keys, pa.array(x.held), pa.array(x.sizes),
                per_text((x.counts > 0)[x.codes].astype(np.int64)),
                pa.array(np.full(len(x.starts), tokens, np.int64)),
                per_text(base[x.codes]), per_text(np.log10(chance)[x.token]),
            ], names=[key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _with_answers(known, pair_table, "pair_answers", "totals", "sums").mapInArrow(
        score, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def _numbered(bucket: np.ndarray, history: np.ndarray) -> np.ndarray:
    """The place of each pair among the distinct pairs, sorted by bucket and then by history."""
    order = np.lexsort((history, bucket))
    new = (np.diff(bucket[order]) != 0) | (np.diff(history[order]) != 0)
    out = np.zeros(len(order), np.int64)
    out[order[1:]] = np.cumsum(new)
    return out


def backoff_probability(
    total: np.ndarray, history: np.ndarray, lower: np.ndarray, sums: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Katz probability of bigrams from their counts, their histories' counts, the word model's
    probabilities, and per history the numbers of followers seen 1 .. ``GOOD_TURING`` times and the
    word model's probability of all seen followers.

    A history without a discounted follower counts one token more, which goes to unseen ones.
    """
    r = np.arange(1, GOOD_TURING + 1)
    freed = (sums[:, :-1] * r * (1 - factors[1:])).sum(axis=1)
    whole = np.maximum(history + (freed == 0), 1)
    left = np.where(history > 0, np.where(freed == 0, 1, freed) / whole, 1.0)
    rest = np.where(history > 0, np.maximum(1 - sums[:, -1], 1e-9), 1.0)
    return np.where(total > 0, _discounted(total, factors) / whole, left / rest * lower)
