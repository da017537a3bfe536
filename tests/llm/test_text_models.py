"""Personal data, tokens, the language model and contamination: round trips and brute force."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from widetable.llm import decontaminate, katz, pieces, pii


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_cover_the_text(odd_docs, no_docs, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for r in pieces.encode_documents(odd_docs, model_path).collect():
        assert r.ids == library.encode(r.text or "")
        size = len((r.text or "").encode())
        assert [0, *r.ends][:-1] == r.starts and (not r.ends or r.ends[-1] == size)
    assert pieces.encode_documents(no_docs, model_path).count() == 0


def test_digests_are_those_of_the_pieces(odd_docs, no_docs, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    docs = odd_docs.withColumn("pieces", F.col("text")).withColumn("row", F.lit(1))
    for r in pieces.piece_digests(docs, model_path).collect():
        ids = library.encode(r.pieces or "")
        assert (r.n_tokens, r.row) == (len(ids), 1)
        assert r.ids_sha256 == sha(",".join(map(str, ids)).encode())
        assert r.decoded_sha256 == sha(library.decode(ids).encode() if ids else b"")
        ends, at = [], 0  # the model maps no characters: pieces stand side by side in the text
        data = (r.pieces or "").encode()
        for n, i in enumerate(ids):
            start = at
            for c in "?" if library.is_byte(i) else library.id_to_piece(i)[n == 0 :]:
                at += 1 if data[at : at + 1] == b" " else len(c.encode())
            ends.append((start, at))
        assert at == len(data) and r.spans_sha256 == sha(np.array(ends, "<i4").tobytes())
    assert pieces.piece_digests(no_docs, model_path).count() == 0


def test_character_map_takes_the_longest_prefix():
    # A hand-made trie that maps "a" to "x": the root's children start at unit 1 ^ letter.
    units = [0] * 512
    units[0] = 256 << 10
    leaf = 256 ^ ord("a")
    units[leaf] = ord("a") | 1 << 8 | 4 << 10
    units[leaf ^ 4] = 0x80000000
    blob = np.array([len(units) * 4, *units], "<u4").tobytes() + b"x\0"
    mapping = pieces.CharacterMap(blob)
    assert mapping.longest(b"ba", 1) == (1, b"x") and mapping.longest(b"b", 0) is None


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_plain_personal_data_matches_its_patterns():
    # Invented addresses and numbers, none of them real.
    texts = ["a@b.com_x@y.org.", "a@@b.c", "@a.b x.@c.d", "a@b..c", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "999.1.1.1",
             "+1 (2) 3-", "+12345678+1 23 45 67 89", "4111 1111-11111111", "4111111111111112", "", "0" * 5000 + "1.2.3.4"]
    for text in texts:
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if pii.valid(k, m[0])]
        assert pii.plain_spans(text) == want


def test_all_data_in_one_tagged_stretch_is_found():
    class TagsAll:
        def predict(self, codes):
            return np.ones(codes.shape, int)

    # Test card numbers and an invented address, order number and phone number.
    one, two = "4111 1111 1111 1111", "5500 0000 0000 0004"
    for text, want in (
        (f"{one} {two}", [("card", one), ("card", two)]),
        (f"{one} {two} {one} {two} {one} {two} {one}", [("card", x) for x in (one, two) * 3 + (one,)]),
        ("4111111111111111 5500000000000004", [("card", "4111111111111111"), ("card", "5500000000000004")]),
        (f"order 58382889437 {one}, paid", [("card", one)]),
        (f"ann@mail.example.com {one} +49 170 555 0100", [("email", "ann@mail.example.com"), ("card", one), ("phone", "+49 170 555 0100")]),
    ):
        spans = sorted(pii.tagged_spans(TagsAll(), [text])[0], key=lambda x: x[1])
        assert [(k, text[a:b]) for k, a, b in spans] == want


def test_tagger_finds_what_the_patterns_miss(spark, odd_docs, no_docs):
    words = ["some plain words that hold nothing of note, only filler for the windows " * 5] * 3
    held_codes, held_tags = pii.labelled_windows(words, 300, seed=99)
    docs = spark.createDataFrame([(w,) for w in words], "text string")
    tagger = pii.train_tagger(docs)
    found = tagger.predict(held_codes)
    assert (found == held_tags)[held_tags > 0].mean() > 0.9
    assert (found > 0)[held_tags == 0].mean() < 0.02
    # Invented values in spellings that no fixed pattern finds, and numbers that are none of them.
    rng, hits, tries = random.Random(4), Counter(), 60
    for kind in pii.KINDS:
        for _ in range(tries):
            value = pii._unusual(rng, kind, "ann")
            text = f"{words[0][:90]} please write to {'' if kind == 'email' else 'ann '}{value} before noon"
            assert not any(k == kind for k, _, _ in pii.plain_spans(text))
            at = text.index(value)
            hits[kind] += (kind, at, at + len(value)) in pii.tagged_spans(tagger, [text])[0]
    print("caught of", tries, dict(hits))
    assert min(hits.values()) >= 0.8 * tries
    numbers = [f"it was {pii._other_number(rng)} and then {pii._other_number(rng)} in all" for _ in range(300)]
    assert sum(map(len, pii.tagged_spans(tagger, numbers))) <= 3
    text = "order 58382889437 4111111111111111 was paid"  # an invented order and a test card
    assert pii.plain_spans(text) == []
    assert ("card", 18, 34) in pii.tagged_spans(tagger, [text])[0]
    clash = odd_docs.withColumn("found", F.lit("own"))
    assert [r.found for r in pii.find_personal_data(clash, tagger).collect()] == ["own"] * 8
    assert pii.find_personal_data(no_docs, tagger).count() == 0


def test_contamination_equals_brute_force(spark, odd_docs, no_docs):
    item = " ".join(f"w{i}" for i in range(20))
    bench = spark.createDataFrame([(1, item), (2, "short item here"), (3, None), (4, item), (None, "!")], "item_id long, text string")
    docs = [("x " + " ".join(f"W{i}" for i in range(3, 16)) + " y", 13, ["1", "4"]), ("a short, ITEM here b", 3, ["2"]),
            (" ".join(f"w{i}" for i in range(3, 15)), 0, []), ("w1 " * 400 + item, 20, ["1", "4"])]
    frame = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(docs)], "doc_id long, text string")
    for r in decontaminate.find_contamination(frame, bench).collect():
        _, hit, items = docs[r.doc_id]
        assert (r.contamination.n_hit, r.contamination["items"]) == (hit, items)
        assert r.contamination.contaminated == (hit > 0 and 20 * hit >= r.contamination.n_words)
    assert decontaminate.find_contamination(odd_docs, bench).count() == 8
    assert decontaminate.find_contamination(no_docs, bench.limit(0)).count() == 0


def _runs_in(words, item, window):
    """Mask of the words inside any run of the item, by comparing every run of both."""
    size, hit = min(window, len(item)), [False] * len(words)
    for i in range(len(words) - size + 1):
        if size and any(words[i : i + size] == item[j : j + size] for j in range(len(item) - size + 1)):
            hit[i : i + size] = [True] * size
    return hit


def test_contamination_of_random_texts_equals_brute_force(spark):
    rng = random.Random(8)
    made = lambda most: " ".join(rng.choice(["ab", "Ab", "c", "d-e", "é"]) for _ in range(rng.randrange(most)))
    items = {f"i{n}": made(40 if n % 3 else 14) for n in range(60)}
    items |= {"none": "", "same": items["i1"]}
    texts = [made(90) for _ in range(150)] + [f"{made(9)} {items[f'i{n}']} {made(9)}" for n in range(60)] + ["", None]
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text2", F.lit(1))
    split = lambda t: re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", (t or "").lower())
    rows = decontaminate.find_contamination(docs, bench).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = split(texts[r.doc_id])
        masks = {i: _runs_in(words, split(t), 13) for i, t in items.items()}
        found = r.contamination
        assert (found.n_words, found.n_hit) == (len(words), sum(map(any, zip(*masks.values()))))
        assert found["items"] == sorted(i for i, m in masks.items() if any(m))


def test_repetitive_texts_are_compared_in_linear_time():
    words, item = [b"a"] * 200_000, decontaminate.Item("a " * 20_000, 13)
    start = time.process_time()
    grams = decontaminate._grams(decontaminate._hashes(words), item.size)
    assert decontaminate.matched_words(words, grams, item).all()
    assert time.process_time() - start < 10


def _katz(docs):
    """The model in plain Python: a function of history and word."""
    words = Counter(w for d in docs for w in d)
    pairs = Counter((a, b) for d in docs for a, b in zip([0, *d], d))
    factor = lambda counts: katz.discounts([list(counts).count(r) for r in range(1, 7)])
    du, dp, total = factor(words.values()), factor(pairs.values()), sum(words.values())
    cut = lambda c, d: c * (d[c] if c <= 5 else 1)
    freed = sum(c - cut(c, du) for c in words.values())
    one = lambda w: cut(words[w], du) / (total + (not freed)) if words[w] else (freed or 1) / (total + (not freed))
    after = defaultdict(dict)
    for (a, b), c in pairs.items():
        after[a][b] = c

    def chance(a, b):
        seen = after.get(a)
        if not seen:
            return one(b)
        free = sum(c - cut(c, dp) for c in seen.values())
        whole = sum(seen.values()) + (not free)
        return cut(seen[b], dp) / whole if b in seen else (free or 1) / whole / (1 - sum(map(one, seen))) * one(b)

    return chance, words


@pytest.mark.parametrize("bucket_tokens", [katz.BUCKET_TOKENS, 20_000])
def test_scores_equal_the_plain_model(spark, odd_docs, monkeypatch, bucket_tokens):
    monkeypatch.setattr(katz, "BUCKET_TOKENS", bucket_tokens)  # smaller: frequent histories are spread
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"w{n}" for n in rng.zipf(1.5, 30) if n < 400) or None, i % 5 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    split = {i: [*(t or "").split(), None] for i, t, _ in rows}
    chance, words = _katz([split[i] for i, _, held in rows if not held])
    vocabulary = [*words, "unseen"]
    assert all(abs(sum(chance(h, w) for w in vocabulary) - 1) < 1e-9 for h in [0, *list(words)[:50]])
    for r in katz.katz_scores(docs).collect():
        want = sum(math.log10(chance(a, b)) for a, b in zip([0, *split[r.doc_id]], split[r.doc_id]))
        assert abs(r.score - want) < 1e-4 and r.n_known == sum(w in words for w in split[r.doc_id])
