"""Text parsing rules on small hand-made rows, including odd spellings."""

import math

from widetable.functions.parsing import digits_only, parse_decimal, parse_decimal_or_nan, split_tabs


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_decimal_accepts_plain_numbers(spark):
    got = _one(spark, ["12", " 12 ", "12.0", "0.5", ".5", "5.", "-1", "+3", "1e3", "2.5E-1"], parse_decimal)
    assert got == [12.0, 12.0, 12.0, 0.5, 0.5, 5.0, -1.0, 3.0, 1000.0, 0.25]


def test_decimal_rejects_other_text(spark):
    # Made-up malformed spellings, as delivered text might carry them.
    bad = ["", "   ", "NA", "U", "1,5", "1d", "2F", "Infinity", "NaN", "1 000", "12\n", "\t12", "1e", "x1"]
    assert _one(spark, bad, parse_decimal) == [None] * len(bad)
    assert _one(spark, [None], parse_decimal) == [None]


def test_nan_spelling_reads_as_nan(spark):
    got = _one(spark, ["NaN", "nan", " NAN ", "1,5", "7"], parse_decimal_or_nan)
    assert math.isnan(got[0]) and math.isnan(got[1]) and math.isnan(got[2])
    assert got[3] is None and got[4] == 7.0


def test_split_keeps_empty_and_trailing_fields(spark):
    got = _one(spark, ["a\tb", "a\t\tb", "a\t", "", "\t"], split_tabs)
    assert got == [["a", "b"], ["a", "", "b"], ["a", ""], [""], ["", ""]]


def test_digits_only(spark):
    got = _one(spark, ["123", "", "12a", " 1", "٣", None], digits_only)
    assert got == [True, False, False, False, False, False]
