"""Column expressions carrying the warehouse's arithmetic and text rules.

Every helper returns a plain Column, so it compiles into whole-stage codegen
with the rest of the plan; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", _col(a), F.nullif(_col(b), F.lit(0)))


def iavg(c: Column | str) -> Column:
    """Integer mean of the non-NULL values, truncated toward zero (an aggregate)."""
    return idiv(F.sum(_col(c)), F.count(_col(c)))


def year_diff(a: Column | str, b: Column | str) -> Column:
    """Calendar-year boundaries crossed from ``a`` to ``b``."""
    return (F.year(_col(b)) - F.year(_col(a))).cast("int")


def month_diff(a: Column | str, b: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``a`` to ``b``: 31 Jan to 1 Feb is 1."""
    return (
        F.lit(12) * (F.year(_col(b)) - F.year(_col(a))) + F.month(_col(b)) - F.month(_col(a))
    ).cast("int")


def strip_spaces(c: Column | str) -> Column:
    """Remove U+0020 at both ends; tabs, carriage returns and other white space stay."""
    return F.trim(_col(c))


def match_key(c: Column | str) -> Column:
    """Join form of a text key: case ignored, trailing spaces ignored."""
    return F.upper(F.rtrim(_col(c)))


def decode_code(c: Column | str, mapping: Mapping[str, str], default: str = "N/A") -> Column:
    """Map a code, compared after stripping spaces and ignoring case, to its label.

    ``mapping`` keys are upper-case codes.  Anything else, NULL and blank
    included, becomes ``default``.
    """
    code = F.upper(strip_spaces(c))
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def concat_text(*cols: Column | str) -> Column:
    """Concatenate text with NULL read as empty."""
    return F.concat_ws("", *[_col(c) for c in cols])


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up to two places, as text with ``%``.

    Trailing zeros and a trailing point are dropped (``50%``, ``33.33%``).
    The share is rounded in exact integer arithmetic on hundredths of a
    percent, so no binary-float rounding can creep in; halves round away from
    zero.  A NULL share (NULL part, or a whole of 0 or NULL) gives just ``%``.
    """
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    w = F.when(w != F.lit(0), w)
    hundredths = F.call_function(
        "div", F.abs(p) * F.lit(20000) + F.abs(w), F.abs(w) * F.lit(2)
    )
    whole_part = F.call_function("div", hundredths, F.lit(100)).cast("string")
    frac = hundredths % F.lit(100)
    frac_text = (
        F.when(frac == 0, F.lit(""))
        .when(frac % 10 == 0, F.concat(F.lit("."), (frac / 10).cast("int").cast("string")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 2, "0")))
    )
    sign = F.when((p * w < 0) & (hundredths > 0), F.lit("-")).otherwise(F.lit(""))
    return concat_text(F.concat(sign, whole_part, frac_text), F.lit("%"))
