"""Sales by country, category and month with all subtotals, from stored cells.

The finest cells keep their customers as HyperLogLog sketches, which merge
without loss: every subtotal, and any roll-up asked for later, comes from the
cells alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.operators.gold import broadcast_if_small

AXES = ("country", "category", "order_month")
# 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def sales_cells(fact: DataFrame, prod: DataFrame, cust: DataFrame) -> DataFrame:
    """Lines, sales and a sketch of the customers of every country, category and month."""
    countries = broadcast_if_small(cust.select("customer_key", "country"), sized_by=cust)
    categories = broadcast_if_small(prod.select("product_key", "category"), sized_by=prod)
    lines = fact.join(countries, "customer_key", "left").join(categories, "product_key", "left")
    return lines.groupBy("country", "category", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.sum(F.coalesce("sales_amount", F.lit(0))).cast("bigint").alias("total_sales"),
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
    )


def sales_cube(cells: DataFrame) -> DataFrame:
    """The cells and their totals over any one, two or all three of the axes."""
    total = [(F.grouping(axis) == 1).alias(f"all_{many}") for axis, many in zip(AXES, ("countries", "categories", "months"), strict=True)]
    return cells.cube(*AXES).agg(
        *total,
        F.sum("total_lines").alias("total_lines"),
        F.sum("total_sales").alias("total_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("est_customers"),
    )
