"""Updates of a stored warehouse, and the queries that run on it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesstrata import jobs
from salesstrata.operators import analytics as A
from salesstrata.operators import drops as D
from salesstrata.operators import forecast
from salesstrata.operators import gold as G
from salesstrata.operators import quality as Q
from salesstrata.plans import catalog as N
from salesstrata.plans import warehouse as W
from salesstrata.session import job_dir
from salesstrata.sources.feeds import read_drop_lines, read_feed, read_feeds
from salesstrata.streaming.drops import DropStore, daily_sales, start_drop_stream
from tests.conftest import as_multiset


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    wh = W.Warehouse(spark, job_dir(spark, "wh-updates"))
    W.load_silver(spark, wh, bronze=read_feeds(spark, tables))
    W.publish_gold(spark, wh)
    return tables, wh


def test_corrections_return_after_a_reload_and_by_parts(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    raw, lines = read_feed(spark, tables, "crm_sales_details"), read_drop_lines(spark, tables)
    expected = as_multiset(jobs.upsert_sales_corrections(spark, tables).collect())
    wh = W.Warehouse(spark, job_dir(spark, "wh-parts"))
    W.load_sales(spark, wh, raw)
    middle = lines.agg(F.expr("percentile_approx(file_time, 0.5)")).first()[0]
    W.merge_sales_corrections(spark, wh, lines.filter(F.col("file_time") <= F.lit(middle)))
    W.merge_sales_corrections(spark, wh, lines)

    def stored():
        return as_multiset(wh.read("silver", "crm_sales_details").drop("dwh_create_date").collect())

    assert stored() == expected
    W.load_sales(spark, wh, raw)
    assert len(stored()) == raw.count()
    # No file is new to bronze, yet all of them are merged again.
    W.merge_sales_corrections(spark, wh, lines)
    assert stored() == expected


def test_overview_is_sorted_and_stays_until_gold_is_published(loaded):
    _, wh = loaded
    g = W.published_gold(wh)
    rows = A.overview(g.fact, g.products, g.customers).collect()
    reports = {r.report for r in rows}
    assert len(reports) == 8
    for report in reports:
        found = sorted((r for r in rows if r.report == report), key=lambda r: r.position)
        assert [r.position for r in found] == list(range(1, len(found) + 1))
        keys = [(r.measure_value is None, -(r.measure_value or 0), r.group_value is not None, r.group_value or "") for r in found]
        assert keys == sorted(keys)
    revenue = {r.group_value: r.measure_value for r in rows if r.report == "revenue_by_category"}
    assert revenue == {r.category: r.total_revenue for r in A.revenue_by_category(g.fact, g.products).collect()}


def test_quality_run_counts_and_keeps_violations(spark, loaded):
    tables, wh = loaded
    found = {r.check_name: r for r in W.run_quality_checks(spark, wh, read_feeds(spark, tables)).collect()}
    assert len(found) == 13
    for name in ("check_customer_ids", "check_fact_orphans", "check_sales_consistency", "check_natural_key_fanout"):
        expected = getattr(jobs, name)(spark, tables).count()
        assert found[name].violations == expected == wh.read("quality", name).count()
        assert found[name].passed == (expected == 0)


def test_forecast_is_close_to_the_mean_and_ignores_later_sales(spark, loaded):
    _, wh = loaded
    g = W.published_gold(wh)
    now = {(r.category, r.month): r for r in forecast.sales_forecast(g.fact, g.products).collect()}
    before = {(r.category, r.month): r for r in forecast.sales_forecast(g.fact, g.products, "2025-01-01").collect()}
    shared = now.keys() & before.keys()
    assert shared and all(now[k].forecast == before[k].forecast for k in shared)
    lines = g.fact.join(g.products.select("product_key", "category"), "product_key", "left")
    year = lines.filter("order_date >= '2024-01-01' and order_date < '2025-01-01'")
    mean = {r[0]: (r[1] or 0) / 12 for r in year.groupBy("category").agg(F.sum("sales_amount")).collect()}
    past = [r for r in now.values() if r.actual_sales is not None]
    assert len(past) == len(now) / 2
    plain = sum(abs(mean.get(r.category, 0) - r.actual_sales) for r in past)
    assert sum(abs(r.forecast - r.actual_sales) for r in past) <= 1.25 * plain


def test_daily_update_publishes_once(spark, loaded):
    tables, wh = loaded
    N.publish_names(wh)
    by_name = spark.sql("select category, sum(sales_amount) from gold.fact_sales left join gold.dim_products using (product_key) group by 1")
    assert as_multiset(by_name.collect()) == as_multiset(jobs.revenue_by_category(spark, tables).collect())
    assert N.gold_catalog(wh).where("trim(description) != ''").count() == 44
    lines = read_drop_lines(spark, tables)
    g = W.published_gold(wh)
    first = W.daily_update(spark, wh, lines).collect()
    # A product number on two dimension rows gives its sales lines two fact rows.
    assert [r.natural_key for r in Q.check_natural_key_fanout(g.customers, g.products).collect()]
    expected = G.fact_sales(jobs.upsert_sales_corrections(spark, tables), g.products, g.customers)
    assert as_multiset(wh.read("gold", "fact_sales").collect()) == as_multiset(expected.collect())
    assert sum(r.lines_after for r in first) == expected.count()
    assert spark.table("gold.fact_sales").count() == g.fact.count()
    N.publish_names(wh)
    assert spark.table("gold.fact_sales").exceptAll(wh.read("gold", "fact_sales")).isEmpty()
    assert spark.table("gold.fact_sales").count() == expected.count()
    assert sum(r.lines_before for r in first) == g.fact.count()
    loads = wh.commits().count()
    again = W.daily_update(spark, wh, lines).collect()
    assert all((r.lines_before, r.sales_before) == (r.lines_after, r.sales_after) for r in again)
    assert wh.commits().count() == loads


def test_few_files_for_small_dimensions(spark):
    rows = spark.range(500).select(F.col("id").alias("v"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        keyed = G.dense_keys(rows, [F.col("v").desc()], "k")
        assert len(keyed.inputFiles()) < 10
        assert [r.v for r in keyed.orderBy("k").collect()] == list(range(499, -1, -1))
        assert keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 500, 500)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_surrogate_key_check_finds_repeated_and_null_keys(spark):
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k bigint")
    assert set(map(tuple, Q.check_surrogate_keys({"d": (dim, "k")}).collect())) == {("d", 2, 2), ("d", None, 1)}


def test_column_profile_counts_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a int, b string")
    rows = Q.column_profile({"t": df}).collect()
    assert [(r[0], r[1]) for r in rows] == [("t", "a"), ("t", "b")]
    assert [r[-1] for r in rows] == [1, 2]


def test_an_oversized_line_stops_no_load(spark, tmp_path):
    # Made-up drop lines: the first one's amount fits no int, the second is sound.
    texts = ["header", "SO1,P1,1,20250101,20250102,20250103,0,100000,100000", "SO2,P1,1,20250101,20250102,20250103,20,2,10"]
    schema = "file_name string, file_time timestamp_ntz, line_no int, line string"
    when = dt.datetime(2025, 7, 1)
    lines = spark.createDataFrame([("sales_details_20250701_1.csv", when, i, t) for i, t in enumerate(texts, 1)], schema)
    wh = W.Warehouse(spark, job_dir(spark, "wh-oversized"))
    W.load_sales(spark, wh, D.ingest_sales_drops(lines).limit(0))
    W.merge_sales_corrections(spark, wh, lines)
    assert as_multiset(wh.read("silver", "crm_sales_details").select("sls_ord_num", "sls_sales").collect()) == [("SO1", None), ("SO2", 20)]

    lines.write.parquet(f"{tmp_path}/landing")
    start_drop_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/store", f"{tmp_path}/checkpoint").awaitTermination()
    store = DropStore(spark, f"{tmp_path}/store")
    assert store.read("bronze_sales_drops").count() == 2
    assert [tuple(r) for r in daily_sales(store).collect()] == [(dt.date(2025, 1, 1), 20, 100_002, 2)]


def test_a_correction_rewrites_only_the_files_that_hold_its_order(spark):
    # Made-up sales: four files of 50 orders each.
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    rows = [(f"SO{i:04}", "P1", 1, 20250101, 20250102, 20250103, 20, 2, 10) for i in range(200)]
    wh = W.Warehouse(spark, job_dir(spark, "wh with spaces"))
    W.load_sales(spark, wh, spark.createDataFrame(rows, columns).repartitionByRange(4, "sls_ord_num"))
    before = set(wh.read("silver", "crm_sales_details").inputFiles())

    def drop(day, *texts):
        lines = [(f"sales_details_202507{day:02}_1.csv", dt.datetime(2025, 7, day), i, t) for i, t in enumerate(["header", *texts], 1)]
        return spark.createDataFrame(lines, "file_name string, file_time timestamp_ntz, line_no int, line string")

    W.merge_sales_corrections(spark, wh, drop(1, "SO0003,P1,1,20250101,,,50,5,10", "SO0900,P1,1,20250701,,,10,1,10", ",P1,1,,,,7,1,7"))
    once = wh.read("silver", "crm_sales_details")
    assert len(before & set(once.inputFiles())) == 3
    assert once.count() == 202 and once.where("sls_ord_num = 'SO0003'").first().sls_sales == 50
    W.merge_sales_corrections(spark, wh, drop(2, "SO0901,P1,1,20250702,,,10,1,10"))
    assert set(once.inputFiles()) < set(wh.read("silver", "crm_sales_details").inputFiles())
    assert wh.read("silver", "crm_sales_details").count() == 203


def test_only_orders_in_several_files_are_compared(spark):
    lines = spark.createDataFrame(
        [("a", "SO1", "P1"), ("a", "SO1", "P1"), ("a", "SO2", "P1"), ("b", "SO2", "P1"), ("a", "SO3", "P1"), ("b", "SO3", "P2"), ("a", None, "P1"), ("b", None, "P1")],
        "file_name string, sls_ord_num string, sls_prd_key string",
    )
    files = spark.createDataFrame([("a",), ("b",)], "file_name string")
    assert [r.sls_ord_num for r in W.contested_orders(lines, files).collect()] == ["SO2"]


def test_of_two_merges_at_once_one_is_refused(spark, loaded):
    _, wh = loaded
    batch = W.Batch(together=True)
    batch.loads["silver"] = ("x", ["crm_sales_details"])
    batch.built_on["silver", "crm_sales_details"] = "an earlier load"
    with pytest.raises(W.LoadError, match="run this one again"):
        wh.commit_together(batch)
