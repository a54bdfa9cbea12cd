"""Surrogate keys, the fact's grain and plan properties of the gold jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesstrata import jobs
from salesstrata.operators import gold as G
from salesstrata.operators import silver as S


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_keys_are_gapless_in_order_under_any_partitioning(spark, partitions):
    rows = [(i % 13, f"n{i % 5}") for i in range(200)] + [(None, "x"), (None, None)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    keyed = G.dense_keys(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], "k", partitions)
    got = sorted((r["k"], r["a"], r["b"]) for r in keyed.collect())
    assert [k for k, _, _ in got] == list(range(1, len(rows) + 1))
    order = [(a is not None, a if a is not None else 0, b is not None, b or "") for _, a, b in got]
    assert order == sorted(order)


def test_fact_keeps_every_sales_line(spark, data_dir):
    tables = f"{data_dir}/odd"
    g = jobs.gold_tables(spark, tables)
    sales = jobs.silver_sales(spark, tables).count()
    fact = g.fact.count()
    fanout = jobs.check_natural_key_fanout(spark, tables).count()
    # Every line appears at least once; more only where a natural key fans out.
    assert fact >= sales
    if fanout == 0:
        assert fact == sales


def test_category_revenue_adds_up_to_total_sales(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    by_cat = jobs.revenue_by_category(spark, tables).agg(F.sum("total_revenue")).first()[0]
    total = jobs.sales_totals(spark, tables).first()["total_sales"]
    assert by_cat == total


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["revenue_by_category", "customer_report", "kpi_summary", "ingest_sales_drops", "check_int_dates"]
)
def test_plans_use_no_python_udfs(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.revenue_by_category(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert scans, plan
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "sls_ship_dt" not in schema and "sls_due_dt" not in schema


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_versions_equal_open_ended_silver_rows(spark, data_dir, scale):
    from salesstrata.sources.feeds import read_feed

    raw = read_feed(spark, f"{data_dir}/{scale}", "crm_prd_info")
    fast = S.current_product_versions(raw).drop("dwh_create_date")
    full = S.silver_products(raw).filter(F.col("prd_end_dt").isNull()).drop("dwh_create_date")
    assert fast.exceptAll(full).isEmpty() and full.exceptAll(fast).isEmpty()


def test_versions_without_start_date_are_open_ended(spark):
    raw = spark.createDataFrame(
        [
            (1, "AA-BB-P1", None),
            (2, "AA-BB-P1", None),
            (2, "AA-BB-P1", None),
            (3, "AA-BB-P1", dt.datetime(2024, 1, 1)),
            (4, "AA-BB-P2", None),
            (5, "AA-BB-P2", None),
            (6, None, None),
            (7, None, None),
            (8, None, dt.datetime(2024, 1, 1)),
            (9, "AA-BB-P3", dt.datetime(2024, 1, 1)),
            (10, "AA-BB-P3", dt.datetime(2025, 1, 1)),
        ],
        "prd_id bigint, prd_key string, prd_start_dt timestamp_ntz",
    ).selectExpr("*", "'n' AS prd_nm", "1 AS prd_cost", "'M' AS prd_line", "CAST(NULL AS timestamp_ntz) AS prd_end_dt")
    current = sorted(r.prd_id for r in S.current_product_versions(raw).collect())
    full = sorted(r.prd_id for r in S.silver_products(raw).filter("prd_end_dt IS NULL").collect())
    assert current == full == [1, 2, 3, 4, 5, 6, 8, 10]
