"""How likely each customer is to order in the next half-year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.operators.gold import broadcast_if_small

MONTHS = 6
# A group's share counts as much as that of the group around it once it has so many customers.
WEIGHT = 50


def customer_order_likelihood(sales: DataFrame, start: str | dt.date = "2025-07-01") -> DataFrame:
    """Per customer, the likelihood of an order in the half-year from ``start`` on, and in the one before as a test.

    Customers are grouped by the number of days on which they ordered and by
    the time since the last of them, both in doubling steps.  The likelihood
    is the share of the same group that ordered in the half-year before,
    drawn towards the share of all with as many days, and this towards that of
    all customers, the more the smaller the group.  Without any customers to
    learn from, it is 0.5.  Lines without a customer or date take no part.
    """
    first = F.lit(str(start)).cast("date")
    days = sales.where("sls_cust_id is not null and sls_order_dt is not null").select(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day")
    ).distinct()

    def standing(half_year: Column) -> Column:
        """A customer's days before a half-year, the last of them, and whether there is one in it."""
        before = F.col("day") < half_year
        return F.struct(
            half_year.alias("half_year"),
            F.count_if(before).alias("days"),
            F.max(F.when(before, F.col("day"))).alias("last_day"),
            F.max(~before & (F.col("day") < F.add_months(half_year, MONTHS))).alias("ordered"),
        )

    half_years = F.array(*[standing(F.add_months(first, -MONTHS * back)) for back in (2, 1, 0)])
    customers = days.groupBy("customer_id").agg(half_years.alias("standings"))
    customers = customers.select("customer_id", F.inline("standings")).where("days > 0").select(
        "customer_id", "half_year", "ordered",
        F.length(F.bin("days")).alias("often"),
        F.length(F.bin(F.datediff("half_year", "last_day"))).alias("since"),
    )

    likelihood, found = F.lit(0.5), customers.where(F.col("half_year") > F.add_months(first, -2 * MONTHS))
    for i, group in enumerate([["half_year"], ["half_year", "often"], ["half_year", "often", "since"]]):
        # What a group did in one half-year tells of the next.
        learned = customers.withColumn("half_year", F.add_months("half_year", MONTHS)).groupBy(*group).agg(
            F.count(F.lit(1)).alias(f"n{i}"), F.count_if("ordered").alias(f"k{i}")
        )
        found = found.join(broadcast_if_small(learned), group, "left")
        n, k = F.coalesce(f"n{i}", F.lit(0)), F.coalesce(f"k{i}", F.lit(0))
        likelihood = (k + WEIGHT * likelihood) / (n + WEIGHT)
    return found.select(
        "customer_id", "half_year", likelihood.alias("likelihood"), F.when(F.col("half_year") < first, F.col("ordered")).alias("ordered")
    )
