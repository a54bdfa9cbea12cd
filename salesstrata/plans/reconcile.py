"""Follow each month's sales through the stored warehouse and explain every difference."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.functions.expressions import match_key
from salesstrata.operators.cleanse import parse_int_date
from salesstrata.operators.gold import broadcast_if_small
from salesstrata.plans import warehouse as W

AMOUNTS = ("bronze_sales", "silver_sales", "product_repeats", "customer_repeats", "gold_sales", "silver_lines", "gold_lines")


def _repeats(dimension: DataFrame, key: Column, name: str) -> DataFrame:
    """Keys that several rows of a dimension share, with the number of rows; usually none."""
    return broadcast_if_small(dimension.groupBy(key.alias(f"_{name}")).agg(F.count(F.lit(1)).alias(name)).where(f"{name} > 1 and _{name} is not null"))


def sales_reconciliation(bronze: DataFrame, silver: DataFrame, fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of order: sales in the feed, what changed them on the way to the fact, and what is left unexplained.

    Repairs change amounts between bronze and silver.  A line whose product or
    customer number stands on several dimension rows enters the fact once for
    each.  Anything else, such as lines lost or added after publishing, is
    unexplained.  Lines without a date have a month of NULL.
    """

    def monthly(rows: DataFrame, date: Column, **sums: Column) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        found = rows.groupBy(F.trunc(date, "month").alias("order_month")).agg(*[F.sum(c).cast("bigint").alias(n) for n, c in sums.items()])
        return found.select("order_month", *[F.coalesce(n, zero).alias(n) if n in sums else zero.alias(n) for n in AMOUNTS])

    def amount(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    lines = silver.join(_repeats(products, match_key("product_number"), "p"), match_key("sls_prd_key") == F.col("_p"), "left")
    lines = lines.join(_repeats(customers, F.col("customer_id"), "c"), F.col("sls_cust_id") == F.col("_c"), "left")
    p, c = F.coalesce("p", F.lit(1)), F.coalesce("c", F.lit(1))
    steps = [
        monthly(bronze, parse_int_date("sls_order_dt"), bronze_sales=amount("sls_sales")),
        monthly(
            lines, F.col("sls_order_dt"), silver_sales=amount("sls_sales"), silver_lines=F.lit(1),
            product_repeats=amount("sls_sales") * (p - 1), customer_repeats=amount("sls_sales") * p * (c - 1),
        ),
        monthly(fact, F.col("order_date"), gold_sales=amount("sales_amount"), gold_lines=F.lit(1)),
    ]
    months = reduce(DataFrame.union, steps).groupBy("order_month").agg(*[F.sum(n).alias(n) for n in AMOUNTS])
    return months.select(
        "order_month",
        "bronze_sales",
        F.expr("silver_sales - bronze_sales").alias("repair_change"),
        "product_repeats",
        "customer_repeats",
        "gold_sales",
        F.expr("gold_sales - silver_sales - product_repeats - customer_repeats").alias("unexplained"),
        "silver_lines",
        "gold_lines",
    )


def reconcile_sales(wh: W.Warehouse) -> DataFrame:
    """The reconciliation of a warehouse's stored bronze, silver and gold tables."""
    gold = W.published_gold(wh)
    sales = [wh.read(layer, "crm_sales_details") for layer in ("bronze", "silver")]
    return sales_reconciliation(*sales, gold.fact, gold.products, gold.customers)
