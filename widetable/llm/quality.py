"""Rule-based quality filter: a table of limits compiled into one Spark projection.

Every measure is a built-in column expression, so the whole filter runs inside one scan without
a shuffle or user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widetable.llm.columns import let, words_of

SYMBOLS = "#*$%&|<>"

WORD_WITHOUT_LETTER = r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"

# Frequent function words of the languages in STOP_WORD_LANGUAGES.
STOP_WORD_LANGUAGES = ("en", "fr", "es", "de")
STOP_WORDS = (
    "the of and to in a is that it for was on are with as at be this have from or by an "
    "de la le et les des en un du que est pour dans qui par pas au sur "
    "el y los se del las con una "
    "der die und den von zu das mit sich auf ist im dem nicht ein eine als"
).split()


class Limit(NamedTuple):
    """A document fails if ``measure`` lies below ``low`` or above ``high`` (None: no limit)."""

    measure: str
    low: float | None
    high: float | None


BASE_LIMITS = (
    Limit("n_words", 50, None),
    Limit("repeated_word_share", None, 0.5),
)

# Shares are per word, per character in words, or per line that has a word.
STYLE_LIMITS = (
    Limit("mean_word_length", 2.5, 12),
    Limit("symbols_per_word", None, 0.1),
    Limit("other_word_share", None, 0.2),
    Limit("stop_word_share", 0.06, None),
    Limit("capital_share", None, 0.4),
    Limit("duplicate_line_share", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash. A window's number (low bits) and hash (the other bits)
    are packed into one integer, so that a plain integer sort puts windows that may be equal side
    by side; those few are then compared by their whole hash. Each repeated window adds the words
    that the one before it did not cover.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    number = (1 << 28) - 1

    def candidates(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: F.shiftleft(h, 28).bitwiseOR(i))
        near = lambda x, y: F.coalesce(F.shiftright(x.bitwiseXOR(y), 28) == 0, F.lit(False))
        alike = let(
            F.sort_array(packed),
            lambda s: F.filter(s, lambda x, k: near(x, F.get(s, k - 1)) | near(x, F.get(s, k + 1))),
        )
        return F.transform(
            alike,
            lambda x: F.struct(
                F.get(hashes, x.bitwiseAND(number).cast("int")).alias("h"),
                x.bitwiseAND(number).cast("int").alias("i"),
            ),
        )

    def starts(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        repeated = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    first = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    step = lambda acc, i: F.struct(
        i.alias("last"), (acc["words"] + F.least(F.lit(3), i - acc["last"])).alias("words")
    )
    found = let(F.sort_array(let(windows, candidates)), starts)
    counted = F.aggregate(found, first, step, lambda acc: acc["words"])
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def _counts(text: Column) -> Column:
    """Struct of all counts of one text that the measures are made of."""
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            F.length(F.regexp_replace(joined, r"\P{Lu}+", "")).alias("n_capitals"),
        )

    of_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        let(words_of(text), of_words).alias("w"),
        of_lines.alias("l"),
        (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(WORD_WITHOUT_LETTER)).alias("n_other_words"),
    )


def quality_of(text: Column, language: Column | None = None) -> Column:
    """Struct of the counts of ``text`` and the verdicts on it.

    ``base_failed`` is true beyond ``BASE_LIMITS``; ``kept`` is true if no limit of either table
    fails. A null text counts as empty and fails for want of words. A text whose ``language`` (a code
    such as en or pt-BR) has no stop words here is not judged by them; one without a language is.
    """
    listed = F.lit(True)
    if language is not None:
        code = F.regexp_extract(F.lower(language.cast("string")), "^[a-z]*", 0)
        listed = F.coalesce(code.isin("", *STOP_WORD_LANGUAGES), F.lit(True))
    c = let(F.coalesce(text, F.lit("")), _counts)

    def judged(c: Column) -> Column:
        w, lines = c["w"], c["l"]
        per_word = lambda n: F.coalesce(n / F.nullif(w["n_words"], F.lit(0)), F.lit(0.0))
        measures = {
            "n_words": w["n_words"],
            "repeated_word_share": per_word(w["n_repeat_words"]),
            "mean_word_length": per_word(w["word_chars"]),
            "symbols_per_word": per_word(c["n_symbols"]),
            "other_word_share": per_word(c["n_other_words"]),
            "stop_word_share": F.when(listed, per_word(w["n_stop_words"])).otherwise(1.0),
            "capital_share": w["n_capitals"] / F.greatest(w["word_chars"], F.lit(1)),
            "duplicate_line_share": lines["n_dup_lines"] / F.greatest(lines["n_lines"], F.lit(1)),
        }

        def fails(limits: tuple[Limit, ...]) -> Column:
            out = F.lit(False)
            for x in limits:
                if x.low is not None:
                    out = out | (measures[x.measure] < x.low)
                if x.high is not None:
                    out = out | (measures[x.measure] > x.high)
            return out

        return F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            lines["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            fails(BASE_LIMITS).alias("base_failed"),
            (~fails(BASE_LIMITS + STYLE_LIMITS)).alias("kept"),
        )

    return let(c, judged)


def _judged(docs: DataFrame, text: str, language: str) -> Column:
    return quality_of(docs[text], docs[language] if language in docs.columns else None)


def quality_measures(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with the column ``quality`` of ``quality_of``, in place of any of that name."""
    return docs.withColumn("quality", _judged(docs, text, language))


def filter_quality(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass every limit, with their columns unchanged."""
    return docs.filter(_judged(docs, text, language)["kept"])
