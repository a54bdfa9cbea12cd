"""A withdrawn drop file leaves the warehouse as if it had never arrived."""

from __future__ import annotations

import datetime as dt

from salesstrata.plans import warehouse as W
from salesstrata.plans import withdrawal as V
from salesstrata.session import job_dir
from salesstrata.sources.feeds import FEED_SCHEMAS, read_feeds
from tests.conftest import as_multiset

FIRST, SECOND = "sales_details_20250701_1.csv", "sales_details_20250702_1.csv"


def _drops(spark, files: dict[str, list[str]]):
    rows = [
        (name, dt.datetime(2025, 7, int(name[20:22])), i, text)
        for name, texts in files.items()
        for i, text in enumerate(["header", *texts], 1)
    ]
    return spark.createDataFrame(rows, "file_name string, file_time timestamp_ntz, line_no int, line string")


def _stored(wh):
    tables = {("silver", "crm_sales_details"), ("gold", "fact_sales"), ("gold", "report_customers")}
    found = {t: as_multiset(wh.read(*t).drop("dwh_create_date").collect()) for t in tables}
    return found | {t: as_multiset(wh.read_all("bronze", t).collect()) for t in V.LINE_TABLES}


def test_withdrawn_files_leave_no_trace_and_stay_out(spark, data_dir):
    feeds = read_feeds(spark, f"{data_dir}/odd")
    known = feeds["crm_sales_details"].where("sls_ord_num is not null and sls_prd_key is not null").first()
    key = f"{known.sls_ord_num},{known.sls_prd_key}"
    # Made-up lines: both files restate one order line of the feed; others are new, lack a key or don't parse.
    files = {
        FIRST: [f"{key},1,20250101,,,50,5,10", "SO-new,P1,1,20250101,,,10,1,10", ",P1,1,20250301,,,7,1,7", "broken"],
        SECOND: [f"{key},1,20250101,,,60,6,10", ",P1,1,20250301,,,7,1,7", "broken,too"],
    }

    wh = W.Warehouse(spark, job_dir(spark, "wh-withdrawal"))
    W.store_feeds(wh, feeds)
    W.load_silver(spark, wh)
    W.publish_gold(spark, wh)
    without_any = _stored(wh)
    W.daily_update(spark, wh, _drops(spark, {SECOND: files[SECOND]}))
    without_first = _stored(wh)
    W.daily_update(spark, wh, _drops(spark, files))
    both = _stored(wh)
    V.withdraw_drop(spark, wh, "never seen.csv")
    assert _stored(wh) == both
    months = {r.order_month: r for r in V.withdraw_drop(spark, wh).collect()}
    assert _stored(wh) == without_first != both
    march = months[dt.date(2025, 3, 1)]
    assert (march.lines_before - march.lines_after, march.sales_before - march.sales_after) == (1, 7)

    loads = wh.commits().count()
    assert all(r.lines_before == r.lines_after for r in V.withdraw_drop(spark, wh, FIRST).collect())
    W.daily_update(spark, wh, _drops(spark, files))
    assert wh.commits().count() == loads
    V.withdraw_drop(spark, wh, SECOND)
    assert _stored(wh) == without_any


def test_a_withdrawal_rewrites_only_the_files_that_hold_its_orders(spark):
    # Made-up feeds: only sales have lines, in four files of 50 orders each.
    feeds = {name: spark.createDataFrame([], schema) for name, schema in FEED_SCHEMAS.items()}
    rows = [(f"SO{i:04}", "P1", 1, 20250101, 20250102, 20250103, 20, 2, 10) for i in range(200)]
    feeds["crm_sales_details"] = spark.createDataFrame(rows, FEED_SCHEMAS["crm_sales_details"]).repartitionByRange(4, "sls_ord_num")
    wh = W.Warehouse(spark, job_dir(spark, "wh-withdrawn-files"))
    W.store_feeds(wh, feeds)
    W.load_silver(spark, wh)
    W.publish_gold(spark, wh)
    at_first = _stored(wh)
    W.daily_update(spark, wh, _drops(spark, {FIRST: ["SO0003,P1,1,20250101,,,50,5,10", ",P1,1,20250301,,,7,1,7"]}))
    before = set(wh.read("silver", "crm_sales_details").inputFiles())
    V.withdraw_drop(spark, wh)
    assert len(before & set(wh.read("silver", "crm_sales_details").inputFiles())) >= 3
    assert _stored(wh) == at_first
