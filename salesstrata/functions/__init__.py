"""Column expressions shared by the cleansing, gold and analytic jobs."""

from salesstrata.functions.expressions import (
    concat_text,
    decode_code,
    idiv,
    iavg,
    match_key,
    month_diff,
    percent_text,
    strip_spaces,
    year_diff,
)

__all__ = [
    "concat_text",
    "decode_code",
    "idiv",
    "iavg",
    "match_key",
    "month_diff",
    "percent_text",
    "strip_spaces",
    "year_diff",
]
