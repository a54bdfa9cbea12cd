"""Returned order lines: totals by product and month, and returns without a matching sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.operators.cleanse import parse_int_date


def _code(column: str) -> Column:
    """A text key in upper case without trailing spaces."""
    return F.upper(F.rtrim(F.col(column)))


def _total(column: str) -> Column:
    """The sum of a column as a whole number, NULL values counting 0."""
    return F.sum(F.coalesce(F.col(column), F.lit(0)).cast("bigint"))


def returns_by_product(returns: DataFrame) -> DataFrame:
    """Lines, units and refunds per product number and month of return; undated lines are left out."""
    returned_on = parse_int_date("rtn_dt")
    return (
        returns.filter(returned_on.isNotNull())
        .groupBy(_code("rtn_prd_key").alias("product_number"), F.trunc(returned_on, "month").alias("return_month"))
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            _total("rtn_quantity").alias("returned_units"),
            _total("rtn_refund").alias("refunds"),
        )
    )


def check_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Order lines returned without a sale, or in more units than were sold.

    Both sides are summed per order and product before they are joined.
    """
    keys = ["order_number", "product_number"]
    returned = returns.groupBy(_code("rtn_ord_num").alias(keys[0]), _code("rtn_prd_key").alias(keys[1])).agg(
        _total("rtn_quantity").alias("returned_units"), _total("rtn_refund").alias("refunds")
    )
    sold = sales.groupBy(_code("sls_ord_num").alias(keys[0]), _code("sls_prd_key").alias(keys[1])).agg(
        _total("sls_quantity").alias("sold_units")
    )
    return (
        returned.join(sold, keys, "left")
        .filter(F.col("sold_units").isNull() | (F.col("returned_units") > F.col("sold_units")))
        .select(*keys, "returned_units", "sold_units", "refunds")
    )
