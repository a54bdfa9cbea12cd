"""Approximate aggregates for cheap dashboards, with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged map-side, so the work per group is a small sketch
however many lines the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.operators.gold import broadcast_if_small

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# bound sits five standard deviations out.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_date"))
        .agg(F.approx_count_distinct("customer_key", rsd).cast("bigint").alias("est_customers"))
    )


def approx_order_value_quantiles(
    fact: DataFrame, prod: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile line sales amount per category, exact line counts."""
    p = broadcast_if_small(prod.select(F.col("product_key").alias("__pk"), "category"), sized_by=prod)
    lines = fact.filter(F.col("sales_amount").isNotNull()).join(
        p, F.col("product_key") == F.col("__pk"), "left"
    )
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("__q")
    ).select(
        "category",
        "line_count",
        F.get("__q", 0).cast("int").alias("median_sales"),
        F.get("__q", 1).cast("int").alias("p90_sales"),
    )


def approx_top_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product numbers carrying at least ``min_share`` of all sales lines, with line counts.

    Counts per key come from one grouped count with map-side partial
    aggregation, so they are exact (well inside any error bound) and a hot
    key costs one counter per map task.  The total is a scalar subquery over
    the same per-key counts.
    """
    per_key = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("est_lines"))
    total = per_key.agg(F.sum("est_lines")).scalar()
    return per_key.filter(F.col("est_lines") >= total * F.lit(min_share))
