"""Text-to-number parsing rules, written as JVM-side column expressions.

Spark's own string-to-double cast accepts forms the panel data must reject (``1d``, ``2F``,
``Infinity``), so every numeric field goes through an explicit decimal pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a leading point), optional
# exponent. Nothing else: no thousands separators, no comma decimals, no type suffixes. The
# pattern ends at \z, not $, which would also accept a trailing line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text trimmed of spaces read as a decimal number; anything else becomes null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_decimal_or_nan(c: Column | str) -> Column:
    """As :func:`parse_decimal`, but ``NaN`` in any case reads as NaN."""
    t = F.trim(_col(c))
    return (
        F.when(F.lower(t) == "nan", F.lit(float("nan")))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )


def split_tabs(c: Column | str) -> Column:
    """Cut a line at every tab, keeping empty and trailing fields (n tabs give n + 1 fields)."""
    return F.split(_col(c), "\t", -1)


def digits_only(c: Column | str) -> Column:
    """True for a non-empty string of ASCII digits 0-9."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))
