"""The six silver tables: cleansed copies of the raw feeds.

Each function reads one bronze DataFrame and returns the silver DataFrame with
``dwh_create_date`` set to one load timestamp for the whole run.  Customers
shuffle once on ``cst_id`` and products once on the raw key; the other four
are narrow projections that never shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata import DEFAULT_AS_OF
from salesstrata.functions.expressions import decode_code, strip_spaces
from salesstrata.operators.cleanse import (
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    dedup_latest,
    derive_validity_end,
    fill_missing_cost,
    normalize_country,
    null_future_dates,
    parse_int_date,
    repaired_price,
    repaired_sales,
    split_product_key,
    strip_id_prefix,
    strip_id_separator,
)

SILVER_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
)


def load_stamp(loaded_at: dt.datetime | None = None) -> Column:
    """The run's load time as a ``timestamp_ntz`` literal (UTC wall clock by default)."""
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("dwh_create_date")


def silver_customers(cust: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One current row per customer id, names trimmed, codes decoded."""
    latest = dedup_latest(cust, "cst_id", "cst_create_date")
    return latest.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key"),
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_CODES).alias("cst_marital_status"),
        decode_code("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        F.col("cst_create_date"),
        load_stamp(loaded_at),
    )


def silver_products(prd: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Product versions with split key, filled cost, decoded line and derived validity.

    A version ends the day before the next version of the same raw key
    starts.  That look-ahead (``derive_validity_end``) stays balanced
    even when one raw key (or the NULL key) holds a large share of the rows.
    """
    ordered = derive_validity_end(
        _staged_products(prd), "__raw_key", PRODUCT_VERSION_ORDER[0], list(PRODUCT_VERSION_ORDER[1:]), "__end"
    )
    return ordered.select(
        "prd_id",
        "cat_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        "prd_start_dt",
        F.col("__end").alias("prd_end_dt"),
        load_stamp(loaded_at),
    )


# Order of the versions of one raw product key; the validity look-ahead and
# the choice of the current version both follow it.
PRODUCT_VERSION_ORDER = ("prd_start_dt", "prd_id", "prd_nm", "__raw_cost", "__raw_line", "__raw_end")


def _staged_products(prd: DataFrame) -> DataFrame:
    cat_id, product_number = split_product_key("prd_key")
    return prd.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        F.col("prd_key").alias("__raw_key"),
        cat_id.alias("cat_id"),
        product_number.alias("prd_key"),
        F.col("prd_nm"),
        fill_missing_cost("prd_cost").cast("int").alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        # Raw values that only break ties between versions starting the same day.
        F.col("prd_cost").alias("__raw_cost"),
        F.col("prd_line").alias("__raw_line"),
        F.col("prd_end_dt").alias("__raw_end"),
    )


def product_versions(prd: DataFrame) -> DataFrame:
    """The ``silver_products`` rows without their end dates, which need no look-ahead."""
    return _staged_products(prd).select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"
    )


def current_product_versions(prd: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The open-ended ``silver_products`` rows: those whose derived end date is NULL.

    Found without the look-ahead.  The last version of every raw key is a
    grouped ``max`` over a packed row, pre-aggregated on the map side.
    Versions without a start date come first, so all of a key's but their
    last are followed by another one without a date and are open-ended too.
    """
    staged = _staged_products(prd)
    payload = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line"]
    packed = F.struct(*[F.col(c) for c in PRODUCT_VERSION_ORDER], *[F.col(c).alias(f"__{c}") for c in payload])
    last = staged.groupBy("__raw_key").agg(F.max(packed).alias("__v"))

    undated = staged.filter(F.col("prd_start_dt").isNull()).select("__raw_key", packed.alias("__v"))
    copies = undated.groupBy("__raw_key", "__v").agg(F.count(F.lit(1)).cast("int").alias("__n"))
    tops = undated.groupBy(F.col("__raw_key").alias("__top_key")).agg(F.max("__v").alias("__top"))
    others = copies.join(tops, F.col("__raw_key").eqNullSafe(F.col("__top_key"))).select(
        "__v", F.explode(F.array_repeat(F.lit(1), F.col("__n") - F.col("__v").eqNullSafe(F.col("__top")).cast("int")))
    )
    return last.select("__v").unionByName(others.select("__v")).select(
        *[F.col(f"__v.__{c}").alias(c) for c in payload],
        F.col("__v.prd_start_dt").alias("prd_start_dt"),
        F.lit(None).cast("date").alias("prd_end_dt"),
        load_stamp(loaded_at),
    )


SALES_COLUMNS = (
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
)


def cleansed_sales_columns(strict_dates: bool = False) -> list[Column]:
    """The silver sales projection over raw sales columns (no load stamp)."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        parse_int_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(
    sales: DataFrame, loaded_at: dt.datetime | None = None, strict_dates: bool = False
) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts; no line is dropped."""
    return sales.select(*cleansed_sales_columns(strict_dates), load_stamp(loaded_at))


def silver_demographics(
    demo: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """ERP demographics: NAS prefix stripped, future birth dates nulled, gender decoded."""
    return demo.select(
        strip_id_prefix("cid").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        decode_code("gen", ERP_GENDER_CODES).alias("gen"),
        load_stamp(loaded_at),
    )


def silver_locations(loc: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP locations: dashes removed from ids, countries normalised."""
    return loc.select(
        strip_id_separator("cid").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        load_stamp(loaded_at),
    )


def silver_categories(cat: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category feed unchanged, plus the load time."""
    return cat.select("id", "cat", "subcat", "maintenance", load_stamp(loaded_at))


def build_silver(
    bronze: dict[str, DataFrame],
    as_of: str | dt.date = DEFAULT_AS_OF,
    loaded_at: dt.datetime | None = None,
    current_products_only: bool = False,
) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, sharing one load time.

    With ``current_products_only`` the product table holds only the current
    versions, which is all the gold layer reads.
    """
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    products = current_product_versions if current_products_only else silver_products
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], loaded_at),
        "crm_prd_info": products(bronze["crm_prd_info"], loaded_at),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], loaded_at),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], loaded_at),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, loaded_at),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], loaded_at),
    }
