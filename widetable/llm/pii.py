"""Personal data in text: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find the plain forms. A character tagger finds what they miss: a card number that
stands right after other digits, or unusual spellings such as ``ann (at) example.org``, ``10[.]0[.]0[.]1``
and phone numbers without a country code. It is trained on texts in which such data has been placed,
reads overlapping windows and tells the kind; its spans must pass the same checks as the patterns'.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetable.llm.char_tagger import CharTagger, encode_chars

KINDS = ("email", "ip", "card", "phone")
WINDOW = 128
STRIDE = 64  # spans of up to this many characters lie whole in some window

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether ``text`` can be data of this kind beyond its looks."""
    if kind == "ip":
        parts = [x.lstrip("0") for x in text.split(".")]
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in parts)
    if kind == "card":
        digits = _digits(text)
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 8 <= len(_digits(text)) <= 15


def _emails(text: str) -> list[Span]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return out


def plain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: leftmost matches that do not overlap within a kind, without
    those that fail the kind's check."""
    if not _TRIGGER.search(text):
        return []
    found = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for m in pattern.finditer(text):
            if valid(kind, m[0]):
                found.append((kind, m.start(), m.end()))
    return found


def _made_up(rng: random.Random, kind: str, word: str) -> str:
    """An invented value of ``kind`` in one of its usual spellings."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    if kind == "email":
        name = re.sub("[^A-Za-z0-9]", "", word) or "name"
        return f"{name}{rng.choice(['.', '_', '', '+'])}{number(rng.randint(0, 3))}x@{rng.choice(['mail', 'post', 'web'])}{number(1)}.example.{rng.choice(['com', 'org', 'net'])}"
    if kind == "ip":
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        gap = rng.choice(["", "", " ", "-"])
        return gap.join(number(4) for _ in range(4))
    gap = rng.choice([" ", "-", "."])
    return f"+{rng.randint(1, 99)} " + rng.choice([f"({number(3)}) {number(3)}-{number(4)}", gap.join([number(3), number(3), number(3)]), number(9)])


def _unusual(rng: random.Random, kind: str, word: str) -> str:
    """An invented value of ``kind`` in a spelling that the fixed patterns miss."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    if kind == "email":
        name, gap = re.sub("[^A-Za-z0-9]", "", word) or "name", rng.choice(["", " "])
        left, right = rng.choice(["()", "[]"])
        dot = rng.choice([".", f"{gap}{left}dot{right}{gap}"])
        return f"{name}{gap}{left}at{right}{gap}{rng.choice(['mail', 'post', 'web'])}{number(1)}{dot}example"
    if kind == "ip":
        return "[.]".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        digits = number(15)
        digits += next(d for d in "0123456789" if _luhn(_digits(digits + d)))
        return rng.choice("._").join(digits[i : i + 4] for i in range(0, 16, 4))
    return rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"0{number(3)} {number(3)} {number(4)}", f"0{number(3)}/{number(7)}"])


def _other_number(rng: random.Random) -> str:
    """A number, amount, date or time: no personal data."""
    n = rng.randint
    return rng.choice([
        *[f"{n(0, 10 ** n(1, 12))}" + rng.choice(["", "", ".5", "%", ":30"]) for _ in range(3)],
        f"{n(1900, 2099)}-{n(1, 12):02}-{n(1, 28):02} {n(0, 23):02}:{n(0, 59):02}",
        f"{n(1, 999)} {n(0, 999):03} {n(0, 999):03}", f"{n(1, 28):02}/{n(1, 12):02}/{n(1900, 2099)}",
    ])


def labelled_windows(
    texts: list[str], count: int, seed: int = 7, unusual: float = 0.4
) -> tuple[np.ndarray, np.ndarray]:
    """``count`` windows cut from ``texts`` with invented values placed between their words, and the
    tag of every character. The share ``unusual`` of the values is spelled in ways that the fixed
    patterns miss. Some windows also get numbers that are no personal data."""
    rng, windows, tags = random.Random(seed), [], []
    plain = [t for t in texts if not _TRIGGER.search(t)] or ["some words without any numbers in them"]
    for _ in range(count):
        text = rng.choice(plain)
        start = rng.randrange(max(1, len(text) - WINDOW))
        words, out, tag = text[start : start + WINDOW].split(" "), "", []
        places = {rng.randrange(len(words)) for _ in range(rng.choice([0, 1, 1, 2]))}
        for i, word in enumerate(words):
            if i in places:
                kind = rng.choice([*KINDS, "none"])
                if kind == "none" or rng.random() < 0.4:
                    other = _other_number(rng)
                    out, tag = out + other + " ", tag + [0] * (len(other) + 1)
                if kind != "none":
                    value = (_unusual if rng.random() < unusual else _made_up)(rng, kind, word)
                    end = rng.choice([" ", " ", ". ", ", ", "\n"])
                    out, tag = out + value + end, tag + [KINDS.index(kind) + 1] * len(value) + [0] * len(end)
            out, tag = out + word + " ", tag + [0] * (len(word) + 1)
        windows.append(out[:WINDOW])
        tags.append((tag + [0] * WINDOW)[:WINDOW])
    return encode_chars(windows, WINDOW), np.array(tags)


def train_tagger(docs: DataFrame, text: str = "text", sample_texts: int = 400, windows: int = 2400) -> CharTagger:
    """A tagger trained on ``windows`` labelled windows. Their surroundings come from at most
    ``sample_texts`` different texts of ``docs``, those with the smallest hash, cut to 1,000
    characters."""
    part = docs.select(F.substring(text, 1, 1000).alias("text")).filter("text is not null")
    part = part.withColumn("hash", F.xxhash64("text"))
    last = part.select("hash").distinct().orderBy("hash").limit(sample_texts).agg(F.max("hash")).first()[0]
    rows = part.filter(F.col("hash") <= F.lit(last)).select("text").distinct().orderBy("text").collect()
    return CharTagger(len(KINDS) + 1).fit(*labelled_windows([r[0] for r in rows], windows))


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text and that pass their kind's check.

    Every stretch with a digit or an at sign is read in overlapping windows; no span can be without
    both. Of overlapping spans from different windows the one farther from its window's edge wins.
    """
    places = []
    for n, text in enumerate(texts):
        near = {p for m in _TRIGGER.finditer(text) for p in (m.start() // STRIDE, m.start() // STRIDE - 1)}
        places += [(n, max(0, p) * STRIDE) for p in sorted({max(0, p) for p in near})]
    found: list[list[tuple[int, Span]]] = [[] for _ in texts]
    for i in range(0, len(places), 2048):
        part = places[i : i + 2048]
        tags = tagger.predict(encode_chars([texts[n][s : s + WINDOW] for n, s in part], WINDOW))
        edges = np.diff(tags > 0, axis=1, prepend=False)
        for row in np.flatnonzero(tags.any(axis=1)):
            n, start = part[row]
            cuts = [*np.flatnonzero(edges[row]).tolist(), WINDOW]
            for a, b in zip(cuts[::2], cuts[1::2]):
                spans = _spans_within(texts[n], start + a, start + b)
                for tag in [] if spans else np.unique(tags[row, a:b]).tolist():
                    spans += _unusual_spans(KINDS[tag - 1], texts[n], start + a, start + b)
                for span in spans:
                    found[n].append((min(span[1] - start, start + WINDOW - span[2]), span))
    return [_without_overlaps(x) for x in found]


_SHAPES = {
    "email": re.compile(rf"[{re.escape(_LOCAL)}]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+){3}"), "card": _CARD, "phone": re.compile(r"[+(][0-9][ ().0-9-]+[0-9]"),
}


_UNUSUAL = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]+|\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[._][0-9]{4}){3}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+.,:/-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]+(?:[ -][0-9]+)*(?![0-9.,:/-]*[0-9])"),
}
SLACK = 8  # characters by which a tagged stretch may fall short of the data at either end


def _unusual_spans(kind: str, text: str, start: int, end: int) -> list[Span]:
    """Spans in unusual spellings of the tagged ``kind`` that touch the tagged stretch."""
    found = _UNUSUAL[kind].finditer(text, max(0, start - SLACK), min(len(text), end + SLACK))
    plain = lambda value: value.replace("[.]", ".")
    return [(kind, m.start(), m.end()) for m in found
            if m.start() < end and start < m.end() and valid(kind, plain(m[0]))]


def _spans_within(text: str, start: int, end: int) -> list[Span]:
    """Spans among the runs of neighbouring words of a tagged stretch that are data of some kind, do
    not overlap and together cover the most characters. In usual spellings the checks alone tell the
    kinds apart, also where the tagger runs neighbours of different kinds together."""
    words = [(start + m.start(), start + m.end()) for m in re.finditer(r"\S+", text[start:end])]
    sizes = [len(_digits(text[a:b])) for a, b in words]
    best: list[tuple[int, list[Span]]] = [(0, [])]  # for the first words, by their number
    for last, (_, stop) in enumerate(words):
        best.append(best[last])
        digits = 0
        for first in range(last, -1, -1):
            digits += sizes[first]
            if first < last and digits > 19:  # only cards and phone numbers have more than one word
                break
            run = text[words[first][0] : stop]
            a, b = stop - len(run.lstrip(".,;:)")), words[first][0] + len(run.rstrip(".,;:("))
            for kind in KINDS if first == last else ("card", "phone"):
                if a < b and (span := _checked(kind, text, a, b)):
                    covered = best[first][0] + span[2] - span[1]
                    if covered > best[-1][0]:
                        best[-1] = covered, [*best[first][1], span]
                    break
    return best[-1][1]


def _checked(kind: str, text: str, start: int, end: int) -> Span | None:
    """The span, widened to whole words, if it then looks like its kind and passes its check."""
    first, last = start - WINDOW, end + WINDOW
    while 0 < start > first and text[start - 1].isalnum():
        start -= 1
    while end < len(text) and end < last and text[end].isalnum():
        end += 1
    value = text[start:end]
    return (kind, start, end) if _SHAPES[kind].fullmatch(value) and valid(kind, value) else None


def _without_overlaps(found: list[tuple[int, Span]]) -> list[Span]:
    kept: list[Span] = []
    for _, (kind, a, b) in sorted(found, key=lambda x: (-x[0], x[1])):
        if all(b <= c or d <= a for _, c, d in kept):
            kept.append((kind, a, b))
    return kept


def find_personal_data(docs: DataFrame, tagger: CharTagger, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the array columns ``plain`` and ``spans`` of structs
    ``(kind, start, end)`` in code points, sorted by kind as in ``KINDS`` and by start.

    ``plain`` has the spans of the fixed patterns, ``spans`` also those of the tagger that overlap
    none of them. A null text counts as empty and has none.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"struct<plain:{kind},spans:{kind}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        order = lambda spans: sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))
        out = []
        for text, tagged in zip(texts, tagged_spans(model.value, texts)):
            plain = plain_spans(text)
            more = [x for x in tagged if all(x[2] <= a or b <= x[1] for _, a, b in plain)]
            out.append(([dict(zip(("kind", "start", "end"), x)) for x in order(plain)],
                        [dict(zip(("kind", "start", "end"), x)) for x in order(plain + more)]))
        return pd.DataFrame(out, columns=["plain", "spans"])

    kept = [docs[c] for c in docs.columns if c not in (text, "plain", "spans")]
    return docs.select(F.struct(*kept).alias("row"), find(docs[text]).alias("found")).select("row.*", "found.*")
