"""Each customer's runs of purchases, kept up to date over the stream of drop files.

A run is a series of order dates of one customer in which each lies at most a
given number of days after the one before.  After the stream has taken in new
files, :func:`report_runs` reports the runs of the customers in them anew; a
customer's latest report counts.  So a late line that fills the gap between
two reported runs makes them one, and no line is ever too late.

Reports are committed like the stream's batches, together with the names of
the batches that they cover: one that stops half-way is never seen, and the
next covers the same batches again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstrata.operators.gold import broadcast_if_small
from salesstrata.operators.silver import cleansed_sales_columns
from salesstrata.streaming import drops as SD

GAP_DAYS = 30
RUN_COLUMNS = ("customer_id", "first_order_date", "last_order_date", "total_orders", "line_count", "total_sales")
REPORT_BATCH = -1


def purchase_runs(lines: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """The runs in typed sales lines that have a customer and an order date.

    Runs are told apart on one row per customer and day, at most a few
    thousand per customer, so a customer with very many lines fills no task.
    """
    cleansed = lines.select(*cleansed_sales_columns()).where("sls_cust_id is not null and sls_order_dt is not null")
    day = ["customer_id", "order_date"]
    # Lines of one order and day first; NULL order numbers are kept but not counted as orders.
    orders = cleansed.groupBy(
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"), "sls_ord_num"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("sls_sales", F.lit(0)).cast("bigint")).alias("sales"))
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    begins = F.coalesce(F.datediff("order_date", F.lag("order_date").over(in_order)) > gap_days, F.lit(True))
    days = orders.select(*day).distinct().withColumn("begins", F.when(begins, F.col("order_date")))
    days = days.select(*day, F.max("begins").over(in_order).alias("first_order_date"))
    run = ["customer_id", "first_order_date"]
    per_order = orders.join(days, day).groupBy(*run, "sls_ord_num").agg(
        F.max("order_date").alias("last"), F.sum("lines").alias("lines"), F.sum("sales").alias("sales")
    )
    return per_order.groupBy(*run).agg(
        F.max("last").alias("last_order_date"),
        F.count("sls_ord_num").alias("total_orders"),
        F.sum("lines").alias("line_count"),
        F.sum("sales").alias("total_sales"),
    ).select(*RUN_COLUMNS)


def report_runs(store: SD.DropStore, gap_days: int = GAP_DAYS, fail_before_commit: bool = False) -> None:
    """Report the runs of all customers with lines in batches that no report covers yet."""
    covered = store.read(SD.COVERED).where(F.col("gap_days") == gap_days)
    new = store.commits().where(F.col("batch_id") != REPORT_BATCH).select("attempt")
    new = new.join(covered.select(F.col("batch").alias("attempt")), "attempt", "left_anti")
    # The list is fixed here: a batch committed from now on is left to the next report.
    batches = [r["attempt"] for r in new.collect()]
    if not batches:
        return
    report = covered.agg(F.coalesce(F.max("report") + 1, F.lit(0))).first()[0]
    attempt = f"runs-{report:012d}-{os.urandom(4).hex()}"
    lines = store.read(SD.BRONZE)
    customers = store.read(SD.BRONZE, only=batches).select("sls_cust_id").where("sls_cust_id is not null").distinct()
    runs = purchase_runs(lines.join(broadcast_if_small(customers), "sls_cust_id", "left_semi"), gap_days)
    store.write(SD.RUNS, runs.select("*", F.lit(gap_days).alias("gap_days"), F.lit(report).alias("report")), attempt)
    names = store.spark.createDataFrame([(b, gap_days, report) for b in batches], SD.SCHEMAS[SD.COVERED])
    store.write(SD.COVERED, names, attempt)
    if fail_before_commit:
        raise RuntimeError(f"report {report} stopped before its commit")
    store.commit(REPORT_BATCH, attempt)


def reported_runs(store: SD.DropStore, gap_days: int = GAP_DAYS) -> DataFrame:
    """Every customer's runs as last reported."""
    runs = store.read(SD.RUNS).where(F.col("gap_days") == gap_days)
    latest = runs.groupBy("customer_id").agg(F.max("report").alias("report"))
    return runs.join(latest, ["customer_id", "report"], "left_semi").select(*RUN_COLUMNS)
