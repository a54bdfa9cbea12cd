"""The ledger of sales changes against recounting everything after each file."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesstrata import jobs
from salesstrata.operators import drops as D
from salesstrata.operators import gold as G
from salesstrata.plans import ledger as L
from salesstrata.plans import warehouse as W
from salesstrata.session import job_dir
from salesstrata.sources.feeds import read_drop_lines, read_feeds


def recounted(spark, tables) -> set[tuple]:
    """Ledger rows found by merging file after file into a list of lines."""
    lines = read_drop_lines(spark, tables)
    gold = jobs.gold_tables(spark, tables)

    def facts(sales, *extra):
        """Each line's key and the cells (month, category) of its fact rows."""
        sales = sales.withColumn("line", F.monotonically_increasing_id())
        rows = G.fact_sales(sales, gold.products, gold.customers, extra=("line", "sls_prd_key", *extra))
        rows = rows.join(gold.products.select("product_key", "category"), "product_key", "left")
        found = defaultdict(list)
        for r in rows.collect():
            month = r.order_date and r.order_date.replace(day=1)
            found[r.line, (r.order_number, r.sls_prd_key), r.file_name if extra else None].append((month, r.category, r.sales_amount or 0))
        return found

    held = defaultdict(list)
    for (_, key, _), rows in facts(jobs.silver_sales(spark, tables)).items():
        held[key] += rows
    by_file = defaultdict(lambda: defaultdict(list))
    source = D.cleansed_drop_lines(D.ingest_sales_drops(lines))
    for (_, key, file), rows in facts(source, "file_name").items():
        by_file[file][key] += rows

    def totals():
        counts, sums = Counter(), Counter()
        for rows in held.values():
            for month, category, amount in rows:
                counts[month, category] += 1
                sums[month, category] += amount
        return counts, sums

    found, before = set(), totals()
    for r in D.first_deliveries(lines).orderBy("file_time", "file_name").collect():
        for key, rows in by_file[r.file_name].items():
            held[key] = rows if None not in key else held[key] + rows
        after = totals()
        for cell in before[0].keys() | after[0].keys():
            change = (after[0][cell] - before[0][cell], after[1][cell] - before[1][cell])
            if any(change):
                found.add((r.file_name, *cell, *change, after[0][cell], after[1][cell]))
        before = after
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ledger_equals_a_recount_after_every_file(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in jobs.sales_change_ledger(spark, tables).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == recounted(spark, tables)


def test_ledger_in_several_runs(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    lines = read_drop_lines(spark, tables)
    wh = W.Warehouse(spark, job_dir(spark, "wh-ledger"))
    W.load_silver(spark, wh, bronze=read_feeds(spark, tables))
    middle = lines.agg(F.expr("percentile_approx(file_time, 0.5)")).first()[0]
    L.take_in(spark, wh, lines.where(F.col("file_time") <= F.lit(middle)))
    L.take_in(spark, wh, lines)
    L.take_in(spark, wh, lines)
    whole = jobs.sales_change_ledger(spark, tables)
    parts = wh.read("ledger", "sales_changes")
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()
    gold = W.published_gold(wh)
    counted, kept = L.monthly_totals(gold.fact, gold.products), wh.read("ledger", "sales_totals").where("lines != 0")
    assert counted.exceptAll(kept).isEmpty() and kept.exceptAll(counted).isEmpty()
