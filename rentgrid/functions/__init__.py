"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side, codegen)."""

from rentgrid.functions.text import fold_key, strip_code_prefix, title_case, upper_key
from rentgrid.functions.values import (
    DEC,
    blank_to_null,
    month_start,
    parse_ymd,
    round_decimal,
    round_half_up,
    to_decimal,
)

__all__ = [
    "DEC",
    "blank_to_null",
    "fold_key",
    "month_start",
    "parse_ymd",
    "round_decimal",
    "round_half_up",
    "strip_code_prefix",
    "title_case",
    "to_decimal",
    "upper_key",
]
