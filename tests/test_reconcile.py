"""Sales followed from feed to fact: repairs, repeated dimension rows and lost or added lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesstrata.operators import gold as G
from salesstrata.operators import silver as S
from salesstrata.plans import reconcile as N
from salesstrata.sources.feeds import FEED_SCHEMAS, read_feeds


def test_each_difference_has_its_reason(spark):
    """Made-up lines: product P stands on two dimension rows, customer 1 on three, customer 2 and Q on one."""
    bronze = spark.createDataFrame(
        [
            ("A", "P", 1, 20250105, None, None, 10, 1, 10),
            ("B", "Q", 1, 20250131, None, None, 7, 2, 10),  # repaired to 20
            ("C", "P", 2, 20250201, None, None, 5, 1, 5),
            ("D", None, None, 0, None, None, None, None, None),
        ],
        FEED_SCHEMAS["crm_sales_details"],
    )
    silver = S.silver_sales(bronze)
    products = spark.createDataFrame([(1, "P"), (2, "P"), (3, "Q"), (4, None), (5, None)], "product_key int, product_number string")
    customers = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, None), (6, None)], "customer_key int, customer_id bigint")
    fact = G.fact_sales(silver, products, customers)

    def months(fact):
        rows = N.sales_reconciliation(bronze, silver, fact, products, customers).collect()
        return {r[0] and r[0].month: tuple(r)[1:] for r in rows}

    sound = {
        1: (17, 13, 10, 2 * 10 * 2 + 20 * 2, 6 * 10 + 3 * 20, 0, 2, 9),
        2: (5, 0, 5, 0, 10, 0, 1, 2),
        None: (0, 0, 0, 0, 0, 0, 1, 1),
    }
    assert months(fact) == sound
    lost = months(fact.where("order_number != 'C'"))
    assert lost == sound | {2: (5, 0, 5, 0, 0, -10, 1, 0)}
    added = months(fact.union(fact.where("order_number = 'C'").withColumn("order_date", F.lit(dt.date(2025, 3, 1)))))
    assert added == sound | {3: (0, 0, 0, 0, 10, 10, 0, 2)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nothing_is_unexplained(spark, data_dir, scale):
    feeds = read_feeds(spark, f"{data_dir}/{scale}")
    silver = S.build_silver(feeds, "2026-01-01", current_products_only=True)
    gold = G.build_gold(silver)
    rows = N.sales_reconciliation(feeds["crm_sales_details"], silver["crm_sales_details"], gold.fact, gold.products, gold.customers).collect()
    assert all(r.unexplained == 0 for r in rows)
    assert sum(r.gold_lines for r in rows) == gold.fact.count()
