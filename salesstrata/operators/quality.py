"""Data-quality checks: each returns the offending rows (or values for review).

An empty result means the check passed.  Checks run on any table: they take
DataFrames and column names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstrata import DEFAULT_AS_OF
from salesstrata.functions.expressions import match_key
from salesstrata.operators.cleanse import as_date, repaired_price, repaired_sales, split_product_key

# Plausible range of raw integer sales dates, inclusive.
INT_DATE_MIN = 19000101
INT_DATE_MAX = 20500101
# Birth dates before this are implausibly old.
OLDEST_BIRTHDATE = "1924-01-01"


def check_repeated_keys(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values on more than one row, plus the NULL key if present, with row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.filter((F.col(count_name) > 1) | F.col(key).isNull())


def check_leading_spaces(df: DataFrame, cols: Sequence[str], trailing: bool = False) -> DataFrame:
    """Rows where any of ``cols`` begins with a space.

    The check compares a value with its trimmed form while ignoring trailing
    spaces, so by default only leading spaces count; ``trailing=True`` reports
    padding at either end.  NULLs are never reported.
    """
    cond = None
    for c in cols:
        bad = (F.col(c) != F.trim(c)) if trailing else F.startswith(F.col(c), F.lit(" "))
        bad = F.coalesce(bad, F.lit(False))
        cond = bad if cond is None else (cond | bad)
    return df.filter(cond)


def check_value_domains(columns: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct values with row counts of code columns, for review.

    ``columns`` maps a table name to its DataFrame and the columns to review.
    Each table is scanned once; its columns are unpivoted before grouping.
    """
    out = None
    for table, (df, cols) in columns.items():
        stacked = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
            ).alias("kv")
        ).select(F.lit(table).alias("table_name"), "kv.column_name", "kv.value")
        counted = stacked.groupBy("table_name", "column_name", "value").agg(
            F.count(F.lit(1)).alias("row_count")
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def check_negative_cost(prod: DataFrame) -> DataFrame:
    return prod.filter((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select(
        "prd_id", "prd_key", "prd_nm", "prd_cost"
    )


def check_validity_order(prod: DataFrame) -> DataFrame:
    return prod.filter(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def check_int_dates(
    sales: DataFrame,
    cols: Sequence[str] = ("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
    low: int = INT_DATE_MIN,
    high: int = INT_DATE_MAX,
) -> DataFrame:
    """Raw integer dates that are <= 0, not 8 digits or out of range (one scan).

    NULL is not reported; 0 is shown as NULL.
    """
    stacked = sales.select(
        "sls_ord_num",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("kv"),
    ).select("kv.column_name", "sls_ord_num", "kv.v")
    v = F.col("v")
    bad = (v <= 0) | (F.length(v.cast("string")) != 8) | (v < low) | (v > high)
    return stacked.filter(bad).select(
        "column_name", "sls_ord_num", F.nullif(v, F.lit(0)).cast("int").alias("bad_value")
    )


def check_order_dates(sales: DataFrame) -> DataFrame:
    o = F.col("sls_order_dt")
    late = F.coalesce(o > F.col("sls_ship_dt"), F.lit(False)) | F.coalesce(o > F.col("sls_due_dt"), F.lit(False))
    return sales.filter(late).drop("dwh_create_date")


def _inconsistent(sales: str, quantity: str, price: str):
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    return F.coalesce(
        (s.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
        | s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0),
        F.lit(True),
    )


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) that break sales = quantity x price or are not positive."""
    return (
        sales.filter(_inconsistent("sls_sales", "sls_quantity", "sls_price"))
        .select("sls_sales", "sls_quantity", "sls_price")
        .distinct()
    )


def sales_repair_preview(raw_sales: DataFrame) -> DataFrame:
    """Distinct raw inconsistent values beside the values the silver repair gives."""
    return (
        raw_sales.filter(_inconsistent("sls_sales", "sls_quantity", "sls_price"))
        .select(
            F.col("sls_sales").alias("old_sales"),
            "sls_quantity",
            F.col("sls_price").alias("old_price"),
            repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
            repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        )
        .distinct()
    )


def check_birthdates(
    demo: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, oldest: str = OLDEST_BIRTHDATE
) -> DataFrame:
    b = F.col("bdate")
    return demo.filter((b < as_date(oldest)) | (b > as_date(as_of))).select("bdate").distinct()


def check_surrogate_keys(dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Surrogate key values that repeat or are NULL, per dimension."""
    out = None
    for table, (df, key) in dims.items():
        bad = check_repeated_keys(df.select(F.col(key).alias("key_value")), "key_value", "duplicate_count")
        bad = bad.select(F.lit(table).alias("table_name"), "key_value", "duplicate_count")
        out = bad if out is None else out.unionByName(bad)
    return out


def check_natural_key_fanout(cust: DataFrame, prod: DataFrame) -> DataFrame:
    """Natural keys on more than one dimension row; each would multiply fact rows."""
    c = (
        cust.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit("dim_customers").alias("table_name"),
            F.col("customer_id").cast("string").alias("natural_key"),
            "row_count",
        )
    )
    p = (
        prod.groupBy(match_key("product_number").alias("__k"))
        .agg(F.min("product_number").alias("natural_key"), F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit("dim_products").alias("table_name"), "natural_key", "row_count")
    )
    return c.unionByName(p)


def check_fact_orphans(fact: DataFrame, products_only: bool = False) -> DataFrame:
    """Fact lines missing either dimension (or only the product one), flagged per side."""
    mc = F.col("customer_key").isNull()
    mp = F.col("product_key").isNull()
    bad = mp if products_only else (mc | mp)
    return fact.filter(bad).select("*", mc.alias("missing_customer"), mp.alias("missing_product"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Position, type and NULL count of every column, one aggregate scan per table."""
    out = None
    for table, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            *[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)]
        )
        rows = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.lit(i + 1).alias("ordinal_position"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"c{i}").cast("bigint").alias("null_count"),
                        )
                        for i, f in enumerate(fields)
                    ]
                )
            ).alias("kv")
        ).select(F.lit(table).alias("table_name"), "kv.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def preview_rows(df: DataFrame, n: int = 1000) -> DataFrame:
    """Up to ``n`` rows of a table, unchanged, for a quick look."""
    return df.limit(n)


def overlapping_product_versions(prod: DataFrame) -> DataFrame:
    """Raw product versions that are valid on a day of another version of the product, with the number of those.

    A version overlaps all that start by its last day, except those that end
    before its first.  Both numbers are running totals over the days on
    which versions of the product start or end, a row for each at most.
    """
    first, last = F.col("prd_start_dt").cast("date"), F.coalesce(F.col("prd_end_dt").cast("date"), as_date("9999-12-31"))
    number = match_key(split_product_key("prd_key")[1])
    versions = prod.where(F.col("prd_start_dt").isNotNull() & (F.length("prd_key") >= 7)).distinct()
    versions = versions.select("*", number.alias("__number"), first.alias("__first"), last.alias("__last")).where("__first <= __last")
    days = versions.select("__number", F.inline(F.array(
        F.struct(F.col("__first").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("__last").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    ))).groupBy("__number", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    by_day = Window.partitionBy("__number").orderBy("day")
    begun = F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over = F.coalesce(F.sum("ends").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("__number", "day", begun.alias("begun"), over.alias("over"))
    counted = versions.join(days.select("__number", F.col("day").alias("__last"), "begun"), ["__number", "__last"]).join(
        days.select("__number", F.col("day").alias("__first"), "over"), ["__number", "__first"]
    )
    others = (F.col("begun") - F.col("over") - 1).cast("bigint").alias("overlaps")
    return counted.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt", others).where("overlaps > 0")
