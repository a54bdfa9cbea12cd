"""Likelihoods of orders, measured on a half-year that they do not know."""

from __future__ import annotations

import datetime as dt

import pytest

from salesstrata import jobs
from salesstrata.operators import likelihood as H

SALES = "sls_cust_id bigint, sls_order_dt date"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_better_than_the_overall_share(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    rows = jobs.customer_order_likelihood(spark, tables).toPandas()
    assert not rows.duplicated(["customer_id", "half_year"]).any() and rows["likelihood"].between(0, 1).all()
    past = rows["half_year"] == dt.date(2025, 1, 1)
    assert rows[~past]["ordered"].isna().all()
    tested = rows[past].astype({"ordered": float})
    share = tested["ordered"].mean()
    assert ((tested["likelihood"] - tested["ordered"]) ** 2).mean() <= 0.95 * share * (1 - share)

    sales = jobs.silver_sales(spark, tables).where("sls_cust_id is not null").toPandas()
    before = sales[sales["sls_order_dt"] < dt.date(2025, 1, 1)]["sls_cust_id"]
    within = sales[(sales["sls_order_dt"] >= dt.date(2025, 1, 1)) & (sales["sls_order_dt"] < dt.date(2025, 7, 1))]["sls_cust_id"]
    assert set(tested["customer_id"]) == set(before)
    assert set(tested[tested["ordered"] == 1]["customer_id"]) == set(before) & set(within)

    earlier = jobs.customer_order_likelihood(spark, tables, "2025-01-01").toPandas()
    same = earlier[earlier["half_year"] == dt.date(2025, 1, 1)].set_index("customer_id")["likelihood"]
    assert same.sort_index().equals(tested.set_index("customer_id")["likelihood"].sort_index())


def test_customers_without_history_to_learn_from(spark):
    rows = [(1, dt.date(2025, 6, 30)), (1, dt.date(2025, 6, 30)), (2, dt.date(2025, 7, 1)), (None, dt.date(2020, 1, 1)), (3, None)]
    found = H.customer_order_likelihood(spark.createDataFrame(rows, SALES)).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2025, 7, 1), 0.5, None)]
    assert H.customer_order_likelihood(spark.createDataFrame([], SALES)).isEmpty()
