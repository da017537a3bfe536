"""Column expressions shared by the jobs: text parsing, field splitting and row hashing."""

from widetable.functions.parsing import (
    digits_only,
    parse_decimal,
    parse_decimal_or_nan,
    split_tabs,
)

__all__ = ["digits_only", "parse_decimal", "parse_decimal_or_nan", "split_tabs"]
