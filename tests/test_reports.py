"""Reports that tell apart many orders and products."""

from __future__ import annotations

import datetime as dt
import re

from salesstrata.operators import reports as R
from tests.conftest import as_multiset


def test_customer_measures_count_each_order_and_product_once(spark, capsys):
    day, later = dt.date(2024, 1, 31), dt.date(2025, 2, 1)
    rows = [
        (1, "A", 7, day, 10), (1, "A", 7, day, 10), (1, "A", 8, later, None), (1, None, None, day, 5),
        (None, "B", 7, day, 1), (None, "C", None, later, 2), (2, "D", 9, None, 4), (3, None, None, day, None),
    ]
    fact = spark.createDataFrame(rows, "customer_key bigint, order_number string, product_key bigint, order_date date, sales_amount int")
    columns = ["customer_key", "total_orders", "total_products", "total_sales", "lifespan", "last_order_date"]
    measures = R.customer_measures(fact).select(*columns)
    expected = [(1, 1, 2, 25, 13, later), (None, 2, 1, 3, 13, later), (3, 0, 0, None, 0, day)]
    assert as_multiset(measures.collect()) == as_multiset(expected)
    measures.explain()
    assert "Expand" not in capsys.readouterr().out


def test_basket_sizes_ignore_case_and_trailing_spaces(spark):
    rows = [("A", "p1"), ("A", "P1 "), ("A", "p2"), ("B", None), ("C", "p1"), ("C", None), (None, "p1")]
    sizes = R.order_basket_sizes(spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string"))
    assert as_multiset(sizes.collect()) == as_multiset([(2, 1), (0, 1), (1, 1)])


def test_basket_sizes_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(R, "LINES_PER_TASK", 10)
    lines = spark.range(120).selectExpr("concat('SO', id div 3) as sls_ord_num", "concat('P', id % 3) as sls_prd_key")
    sizes = R.order_basket_sizes(lines)
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    # 13 parts, and no lines are gathered in memory before they are dealt out.
    assert re.search(r"hashpartitioning\(sls_ord_num#\d+, product#\d+, 13\)", plan)
    assert [tuple(r) for r in sizes.collect()] == [(3, 40)]
