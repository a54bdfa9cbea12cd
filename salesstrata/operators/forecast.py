"""Monthly sales forecasts per product category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.operators.gold import broadcast_if_small

# Months that one forecast covers.
HORIZON = 6


def sales_forecast(fact: DataFrame, prod: DataFrame, start: str | dt.date = "2025-07-01") -> DataFrame:
    """Forecast the six months from ``start`` on, and the six before it as a test.

    A forecast is the mean of two figures from before its half-year: the
    category's mean monthly sales over the last twelve months, and its sales
    in the same month a year earlier.  Sales are summed per product and month
    first; what is then kept per category is one figure a month.
    """
    first = F.lit(str(start)).cast("date")
    per_product = (
        fact.filter(F.col("order_date") < first)
        .groupBy("product_key", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
    )
    categories = broadcast_if_small(prod.select("product_key", "category"), sized_by=prod)
    monthly = (
        per_product.join(categories, "product_key", "left")
        .groupBy("category", "month")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"))
    )
    history = monthly.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias("past"))

    def sold(month):
        return F.coalesce(F.element_at("past", month), F.lit(0).cast("bigint"))

    months = F.sequence(F.add_months(first, -HORIZON), F.add_months(first, HORIZON - 1), F.expr("interval 1 month"))
    origin = F.when(F.col("month") < first, F.add_months(first, -HORIZON)).otherwise(first)
    year = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: sold(F.add_months(origin, -i)))
    mean = F.aggregate(year, F.lit(0).cast("bigint"), lambda total, x: total + x) / 12
    return history.select("category", "past", F.explode(months).alias("month")).select(
        "category",
        "month",
        F.when(F.col("month") < first, sold(F.col("month"))).alias("actual_sales"),
        ((mean + sold(F.add_months("month", -12))) / 2).alias("forecast"),
    )
