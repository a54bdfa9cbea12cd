"""Runs of purchases over the drop stream against runs found line by line."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from salesstrata.operators import drops as D
from salesstrata.session import job_dir
from salesstrata.sources.feeds import DROP_LINES_SCHEMA, read_drop_lines
from salesstrata.streaming import drops as SD
from salesstrata.streaming import runs as SR


def brute_force(lines, gap_days: int = 30) -> list[tuple]:
    by_customer = defaultdict(list)
    for r in D.cleansed_drop_lines(D.ingest_sales_drops(lines)).collect():
        if r.sls_cust_id is not None and r.sls_order_dt is not None:
            by_customer[r.sls_cust_id].append((r.sls_order_dt, r.sls_ord_num, r.sls_sales or 0))
    found = []
    for customer, bought in by_customer.items():
        bought.sort(key=lambda b: b[0])
        runs = [[bought[0]]]
        for line in bought[1:]:
            if (line[0] - runs[-1][-1][0]).days > gap_days:
                runs.append([])
            runs[-1].append(line)
        for run in runs:
            orders = {number for _, number, _ in run if number is not None}
            found.append((customer, run[0][0], run[-1][0], len(orders), len(run), sum(s for _, _, s in run)))
    return sorted(found)


def reported(store, gap_days: int = 30) -> list[tuple]:
    return sorted(tuple(r) for r in SR.reported_runs(store, gap_days).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_of_all_lines(spark, data_dir, scale):
    lines = read_drop_lines(spark, f"{data_dir}/{scale}")
    assert sorted(tuple(r) for r in SR.purchase_runs(D.ingest_sales_drops(lines)).collect()) == brute_force(lines)


def test_late_lines_join_reported_runs(spark):
    """Made-up files: the last one fills a gap of the first customer and leaves the second alone."""

    def file(day: int, *lines: str):
        name = f"sales_details_2025060{day}_a.csv"
        rows = [(name, dt.datetime(2025, 6, day), n, text) for n, text in enumerate(lines, start=2)]
        return spark.createDataFrame(rows, DROP_LINES_SCHEMA)

    files = [
        file(1, "A,P,1,20250101,,,10,1,10", "B,P,1,20250302,,,20,1,20", "C,P,2,20250101,,,5,1,5"),
        file(2, ",P,2,20250131,,,7,1,7", "D,P,2,20250303,,,1,1,1", "E,P,,20250303,,,1,1,1"),
        file(3, "A,Q,1,20250131,,,30,1,30"),
    ]
    store = SD.DropStore(spark, job_dir(spark, "runs"))
    SR.report_runs(store)
    assert reported(store) == []
    taken = files[0].limit(0)
    for batch, lines in enumerate(files):
        SD.process_batch(store, lines, batch)
        with pytest.raises(RuntimeError):
            SR.report_runs(store, fail_before_commit=True)
        SR.report_runs(store)
        SR.report_runs(store)
        taken = taken.union(lines)
        assert reported(store) == brute_force(taken)
    first, last = dt.date(2025, 1, 1), dt.date(2025, 3, 2)
    assert reported(store)[0] == (1, first, last, 2, 3, 60)
    SR.report_runs(store, gap_days=10)
    assert reported(store, 10) == brute_force(taken, 10) and reported(store) == brute_force(taken)
