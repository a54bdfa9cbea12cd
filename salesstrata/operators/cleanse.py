"""Cleansing steps: each takes a DataFrame and column names and returns a DataFrame.

The steps are narrow projections except ``dedup_latest`` (one aggregation on
the key) and ``derive_validity_end`` (a look-ahead over ranges of the raw key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.functions.expressions import idiv, strip_spaces

# Code-to-label maps of the cleansing rules (codes upper case).
GENDER_CODES: Mapping[str, str] = {"F": "Female", "M": "Male"}
MARITAL_CODES: Mapping[str, str] = {"S": "Single", "M": "Married"}
PRODUCT_LINE_CODES: Mapping[str, str] = {
    "M": "Mountain",
    "R": "ROAD",
    "S": "Othr Sales",
    "T": "Touring",
}
ERP_GENDER_CODES: Mapping[str, str] = {
    "F": "Female",
    "FEMALE": "Female",
    "M": "Male",
    "MALE": "Male",
}
# Country codes the location feed spells out, compared upper case after trimming.
COUNTRY_CODES: Mapping[str, str] = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
}
NOT_AVAILABLE = "N/A"


def as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def dedup_latest(df: DataFrame, key: str, order: str) -> DataFrame:
    """Drop rows with a NULL key, then keep the newest row per key.

    NULL ``order`` values rank below every value; between rows tied on the
    newest value one whole row is kept.  Written as a grouped ``max`` over a
    packed row, so each map task pre-aggregates its rows per key before the
    shuffle and a key with very many versions never lands in one task whole.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(
        F.col(order).isNotNull().alias("__has_order"),
        F.col(order).alias("__order"),
        *[F.col(c) for c in others],
    )
    latest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("__row"))
    )
    return latest.select(*[F.col(key) if c == key else F.col("__row")[c].alias(c) for c in df.columns])


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip spaces (U+0020 only) from both ends of the given text columns."""
    return df.select(*[strip_spaces(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def split_product_key(raw_key: Column | str) -> tuple[Column, Column]:
    """Category id (characters 1-5, ``-`` as ``_``) and product number (from character 7)."""
    k = F.col(raw_key) if isinstance(raw_key, str) else raw_key
    cat_id = F.translate(F.substring(k, 1, 5), "-", "_")
    product_number = F.substr(k, F.lit(7))
    return cat_id, product_number


def fill_missing_cost(c: Column | str) -> Column:
    """NULL cost becomes 0; negative costs are kept."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def derive_validity_end(
    df: DataFrame, raw_key: str, start: str, tiebreak: Sequence[str], out: str = "prd_end_dt"
) -> DataFrame:
    """Add ``out``: the next version's ``start`` minus one day, NULL for the last.

    Versions are the rows sharing the full ``raw_key`` (NULL keys form one
    group), ordered by ``start`` with NULL first, then by ``tiebreak``.  The
    look-ahead is ``windows.lead_by_key``, balanced even for a hot key.
    """
    from salesstrata.operators.windows import lead_by_key

    nxt = f"__next_{out}"
    ordered = lead_by_key(df, raw_key, [start, *tiebreak], start, nxt)
    return ordered.withColumn(out, F.date_sub(F.col(nxt), 1)).drop(nxt)


def parse_int_date(c: Column | str, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Zero, NULL, negatives, any length but 8 and impossible calendar dates
    (month 13, April 31, February 29 of a common year) give NULL.  The date
    is built arithmetically from year, month and day, which is several times
    faster than parsing text; the arguments of ``make_date`` are clamped to
    valid values, so no evaluation order can make it fail.  With ``strict``
    an impossible 8-digit date raises instead, as a bulk load would.
    """
    d = F.col(c) if isinstance(c, str) else c
    eight_digits = (d >= 10_000_000) & (d <= 99_999_999)
    if strict:
        return F.when(eight_digits, F.to_date(d.cast("string"), "yyyyMMdd"))
    year = F.call_function("div", d, F.lit(10_000))
    month = F.call_function("div", d, F.lit(100)) % 100
    day = d % 100
    safe_month = F.when(month.between(1, 12), month).otherwise(F.lit(1))
    first = F.make_date(F.when(eight_digits, year).otherwise(F.lit(2000)), safe_month, F.lit(1))
    last_day = F.dayofmonth(F.last_day(first))
    valid = eight_digits & month.between(1, 12) & (day >= 1) & (day <= last_day)
    safe_day = F.when(valid, day).otherwise(F.lit(1))
    return F.when(valid, F.make_date(F.year(first), safe_month, safe_day))


def repaired_sales(sales: str, quantity: str, price: str) -> Column:
    """Sales as quantity x |price| when raw sales is NULL, <= 0 or disagrees.

    A product too large for the column gives NULL: the amount is then unknown,
    and the line stays.
    """
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    return (
        F.when(s.isNull() | (s <= 0) | (s.cast("bigint") != expected), expected)
        .otherwise(s)
        .try_cast("int")
    )


def repaired_price(sales: str, quantity: str, price: str) -> Column:
    """Price as raw sales div quantity when raw price is NULL or <= 0."""
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    return F.when(p.isNull() | (p <= 0), idiv(s, q)).otherwise(p).try_cast("int")


def strip_id_prefix(c: str, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix``, matched in any case."""
    col = F.col(c)
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substr(col, F.lit(len(prefix) + 1)),
    ).otherwise(col)


def null_future_dates(c: str, as_of: str | dt.date) -> Column:
    """Dates after ``as_of`` become NULL; old dates stay."""
    return F.when(F.col(c) <= as_of_date(as_of), F.col(c))


def as_of_date(as_of: str | dt.date) -> Column:
    return as_date(as_of)


def strip_id_separator(c: str, separator: str = "-") -> Column:
    """Remove every ``separator`` from an id."""
    return F.replace(F.col(c), F.lit(separator), F.lit(""))


def normalize_country(c: str, codes: Mapping[str, str] = COUNTRY_CODES) -> Column:
    """Trim, spell out known codes (case ignored), blank or NULL as ``N/A``, else keep."""
    trimmed = strip_spaces(c)
    expr = F.when(trimmed.isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE))
    for code, name in codes.items():
        expr = expr.when(F.upper(trimmed) == F.lit(code), F.lit(name))
    return expr.otherwise(trimmed)


def filter_by_key(df: DataFrame, col: str, value) -> DataFrame:
    """Every row whose ``col`` equals ``value``; NULLs never match."""
    return df.filter(F.col(col) == F.lit(value))


def filter_by_pattern(df: DataFrame, col: str, fragment: str) -> DataFrame:
    """Rows whose ``col`` contains ``fragment``, ignoring case; NULL never matches."""
    return df.filter(F.lower(F.col(col)).contains(F.lower(F.lit(fragment))))
