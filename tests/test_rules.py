"""Hand-computed cases for gold, analytics, report and check rules on small rows."""

from __future__ import annotations

import datetime as dt

from salesstrata.operators import analytics as A
from salesstrata.operators import gold as G
from salesstrata.operators import quality as Q
from salesstrata.operators import reports as R

D = dt.date
FACT = (
    "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "shipping_date date, due_date date, sales_amount int, quantity int, price int"
)
CUST = (
    "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
    "last_name string, country string, marital_status string, gender string, birthdate date, create_date date"
)


def _fact(spark, rows):
    full = [(o, p, c, d, None, None, s, q, pr) for o, p, c, d, s, q, pr in rows]
    return spark.createDataFrame(full, FACT)


def test_null_aware_anti_join(spark):
    prod = spark.createDataFrame(
        [(1, "AA-AA-P1", "n", 1, "M", None, None), (2, "BB-BB-P2", "n", 1, "M", None, None)],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    cats = spark.createDataFrame([("AA_AA", "c", "s", "No"), (None, "c", "s", "No")],
                                 "id string, cat string, subcat string, maintenance string")
    assert [r["prd_id"] for r in G.products_without_category(prod, cats).collect()] == [2]
    assert G.products_without_category(prod, cats, null_aware=True).count() == 0


def test_running_total_reset_modes(spark):
    fact = _fact(spark, [("SO1", 1, 1, D(2020, 1, 10), 10, 1, 10), ("SO2", 1, 1, D(2020, 2, 20), 20, 1, 20)])
    by_month = [r["running_total_sales"] for r in A.monthly_running_sales(fact).orderBy("order_date").collect()]
    overall = [r["running_total_sales"] for r in A.monthly_running_sales(fact, None).orderBy("order_date").collect()]
    assert by_month == [10, 20]
    assert overall == [10, 30]


def test_cumulative_average_of_yearly_average_prices(spark):
    fact = _fact(spark, [
        ("SO1", 1, 1, D(2020, 3, 1), 1, 1, 1), ("SO2", 1, 1, D(2020, 4, 1), 2, 1, 2),
        ("SO3", 1, 1, D(2021, 4, 1), 4, 1, 4), ("SO4", 1, 1, None, 100, 1, 100),
    ])
    got = [(r["total_sales"], r["running_total_sales"], r["moving_average"])
           for r in A.yearly_cumulative_sales(fact).orderBy("order_date").collect()]
    assert got == [(3, 3, 1), (4, 7, 2)]


def test_product_year_over_year(spark):
    prod = spark.createDataFrame([(1, "Bike")], "product_key bigint, product_name string")
    fact = _fact(spark, [("SO1", 1, 1, D(2018, 5, 1), 10, 1, 10), ("SO2", 1, 1, D(2020, 5, 1), 11, 1, 11)])
    got = [(r["order_year"], r["avg_sales"], r["avg_change"], r["py_sales"], r["py_change"])
           for r in A.product_yearly_performance(fact, prod).orderBy("order_year").collect()]
    assert got == [(2018, 10, "Avg", None, "No change"), (2020, 10, "Above Avg", 10, "Increase")]


def test_category_share_text(spark):
    prod = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "product_key bigint, category string")
    fact = _fact(spark, [("S1", 1, 1, None, 3, 1, 3), ("S2", 2, 1, None, 2, 1, 2), ("S3", 3, 1, None, 1, 1, 1)])
    got = {r["category"]: r["per_of_total_sales"] for r in A.category_sales_share(fact, prod).collect()}
    assert got == {"A": "50%", "B": "33.33%", "C": "16.67%"}


def test_cost_bands(spark):
    prod = spark.createDataFrame([(i, c) for i, c in enumerate([99, 100, 500, 501, 1000, 1001, None])],
                                 "product_key bigint, cost int")
    got = {r["cost_range"]: r["total_products"] for r in R.product_cost_segments(prod).collect()}
    assert got == {"Below 100": 1, "100-500": 2, "500-1000": 2, "Above 1000": 2}


def test_spending_segments(spark):
    fact = _fact(spark, [
        ("S1", 1, 1, D(2020, 1, 31), 2500, 1, 1), ("S2", 1, 1, D(2021, 1, 1), 2500, 1, 1),
        ("S3", 1, 2, D(2020, 1, 31), 2501, 1, 1), ("S4", 1, 2, D(2021, 1, 1), 2500, 1, 1),
        ("S5", 1, 3, D(2021, 1, 1), 9000, 1, 1), ("S6", 1, None, D(2019, 1, 1), 5, 1, 1),
    ])
    got = {r["customer_segment"]: r["total_customers"] for r in R.customer_segments(fact).collect()}
    assert got == {"Regular": 1, "VIP": 1, "New": 1}


def test_customer_report_ages_and_unmatched_row(spark):
    cust = spark.createDataFrame(
        [(1, 11, "AW1", "Ana", None, "DE", "Single", "Female", D(1982, 12, 31), D(2000, 1, 1))], CUST
    )
    fact = _fact(spark, [("S1", 1, 1, D(2001, 6, 1), 10, 1, 10), ("S2", 1, None, D(2001, 7, 1), 7, 1, 7)])
    rows = {r["customer_key"]: r for r in R.customer_report(fact, cust, "2002-01-01").collect()}
    assert (rows[1]["age"], rows[1]["age_group"], rows[1]["customer_name"]) == (20, "20-29", "Ana")
    assert rows[1]["recency"] == 7 and rows[1]["avg_monthly_spends"] == 10
    unmatched = rows[None]
    assert (unmatched["customer_name"], unmatched["age"], unmatched["age_group"]) == ("", None, "50 and above")
    relabelled = R.customer_report(fact, cust, "2002-01-01", unknown_age_label="Unknown")
    assert {r["age_group"] for r in relabelled.collect()} == {"20-29", "Unknown"}


def test_leading_space_check(spark):
    df = spark.createDataFrame([(" a",), ("a ",), (None,)], "v string")
    assert [r["v"] for r in Q.check_leading_spaces(df, ["v"]).collect()] == [" a"]
    assert sorted(r["v"] for r in Q.check_leading_spaces(df, ["v"], trailing=True).collect()) == [" a", "a "]
