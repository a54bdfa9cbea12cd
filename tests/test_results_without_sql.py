"""Queries whose results SQL cannot state exactly, checked by brute force."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesstrata import jobs
from salesstrata.operators import drops as D
from salesstrata.sources.feeds import read_drop_lines, read_feed


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_preview_is_a_sub_multiset_of_the_feed(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    preview = jobs.preview_rows(spark, tables)
    feed = read_feed(spark, tables, "crm_sales_details")
    assert preview.count() == min(1000, feed.count())
    assert preview.exceptAll(feed).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_customer_estimates_within_five_percent(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    est = {r["order_date"]: r["est_customers"] for r in jobs.approx_monthly_customers(spark, tables).collect()}
    exact = {r["order_date"]: r["total_customers"] for r in jobs.sales_by_month(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, (month, est[month], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    g = jobs.gold_tables(spark, tables)
    lines = (
        g.fact.filter(F.col("sales_amount").isNotNull())
        .join(g.products.select("product_key", "category"), "product_key", "left")
        .select("category", "sales_amount")
        .toPandas()
    )
    got = jobs.approx_order_value_quantiles(spark, tables).toPandas()
    assert len(got) == lines["category"].nunique(dropna=False)
    for _, row in got.iterrows():
        cat = row["category"]
        values = sorted(lines[lines["category"].isna()]["sales_amount"] if cat is None
                        else lines[lines["category"] == cat]["sales_amount"])
        n = len(values)
        assert row["line_count"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "median_sales"), (0.9, "p90_sales")):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= row[col] <= values[hi - 1], (cat, col, row[col])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_products_reported(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    sales = jobs.silver_sales(spark, tables).select("sls_prd_key").toPandas()
    n = len(sales)
    exact = sales["sls_prd_key"].fillna("\u0000null").value_counts()
    got = jobs.approx_top_products(spark, tables).toPandas()
    got_keys = {("\u0000null" if k is None else k): v for k, v in zip(got["sls_prd_key"], got["est_lines"])}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got_keys
        if count < 0.005 * n:
            assert key not in got_keys
    for key, est in got_keys.items():
        assert abs(est - exact[key]) <= 0.005 * n


def _brute_force_merge(target: pd.DataFrame, source: pd.DataFrame) -> pd.DataFrame:
    cols = list(target.columns)
    keyed = source["sls_ord_num"].notna() & source["sls_prd_key"].notna()
    src = source[keyed]
    winners = []
    for _, grp in src.groupby(["sls_ord_num", "sls_prd_key"], dropna=False):
        last = grp.sort_values(["file_time", "file_name"]).iloc[-1]
        winners.append(grp[(grp["file_time"] == last["file_time"]) & (grp["file_name"] == last["file_name"])])
    keys = set(zip(src["sls_ord_num"], src["sls_prd_key"]))
    kept = target[[k not in keys for k in zip(target["sls_ord_num"], target["sls_prd_key"])]]
    parts = [kept[cols]] + [w[cols] for w in winners] + [source[~keyed][cols]]
    return pd.concat(parts, ignore_index=True)


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple("\u0000" if pd.isna(v) else str(v) for v in r) for r in df.itertuples(index=False))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upsert_matches_brute_force_and_is_idempotent(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    lines = read_drop_lines(spark, tables)
    deliveries = D.first_deliveries(lines)
    target = D.with_origin(jobs.silver_sales(spark, tables))
    source = D.cleansed_drop_lines(D.ingest_sales_drops(lines))
    once = D.upsert_sales_corrections(target, source, deliveries)
    once_rows = once.drop(*D.ORIGIN_COLUMNS)
    expected = _brute_force_merge(
        target.drop(*D.ORIGIN_COLUMNS).toPandas(),
        source.join(deliveries, "file_name").toPandas(),
    )
    assert _rows(once_rows.toPandas()) == _rows(expected)
    assert once_rows.columns == jobs.upsert_sales_corrections(spark, tables).columns
    twice = D.upsert_sales_corrections(once, source, deliveries)
    assert _rows(twice.toPandas()) == _rows(once.toPandas())


def test_filter_by_key_returns_every_version(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = jobs.filter_by_key(spark, tables)
    cust = read_feed(spark, tables, "crm_cust_info")
    key = got.first()["cst_id"]
    assert got.count() == cust.filter(F.col("cst_id") == key).count() > 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_cube_equals_grouping_the_lines(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    g = jobs.gold_tables(spark, tables)
    lines = g.fact.join(g.products.select("product_key", "category"), "product_key", "left").join(
        g.customers.select("customer_key", "country"), "customer_key", "left"
    ).withColumn("month", F.trunc("order_date", "month"))
    exact = {
        tuple(r)[:6]: tuple(r)[6:]
        for r in lines.cube("country", "category", "month").agg(
            *[F.grouping(c) == 1 for c in ("country", "category", "month")],
            F.count("*"), F.sum(F.coalesce("sales_amount", F.lit(0))), F.count_distinct("customer_key"),
        ).collect()
    }
    found = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.sales_cube(spark, tables).collect()}
    assert found.keys() == exact.keys()
    for cell, (count, sales, customers) in exact.items():
        assert found[cell][:2] == (count, sales)
        assert abs(found[cell][2] - customers) <= 0.05 * customers
