"""Drift of drop files against exact distribution functions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from salesstrata import jobs
from salesstrata.operators import drops as D
from salesstrata.plans import drift as T
from salesstrata.plans import warehouse as W
from salesstrata.session import job_dir
from salesstrata.sources.feeds import DROP_LINES_SCHEMA, read_drop_lines


def exact(lines: pd.DataFrame, arrivals: dict) -> dict:
    """(file, column) -> lines, earlier lines and exact distance; missing values lie below all others."""
    found = {}
    for name in lines["file_name"].unique():
        earlier_files = [f for f, at in arrivals.items() if at < arrivals[name]]
        own, earlier = lines[lines["file_name"] == name], lines[lines["file_name"].isin(earlier_files)]
        if earlier.empty:
            continue
        for column in T.MEASURES:
            shares = [part[column].fillna(-1e12).value_counts(normalize=True) for part in (own, earlier)]
            both = pd.concat(shares, axis=1).fillna(0.0).sort_index().cumsum()
            found[name, column] = len(own), len(earlier), (both.iloc[:, 0] - both.iloc[:, 1]).abs().max()
    return found


def check(got, lines, arrivals):
    rows = {(r.file_name, r.column_name): r for r in got.collect()}
    expected = exact(lines, arrivals)
    assert rows.keys() == expected.keys()
    for key, (own, earlier, distance) in expected.items():
        r = rows[key]
        assert (r.file_lines, r.earlier_lines) == (own, earlier)
        assert abs(r.distance - distance) <= 0.01, key
        assert r.drifted == (r.distance > 2.5 * (1 / own + 1 / earlier) ** 0.5)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distances_are_close_to_exact_ones(spark, data_dir, scale):
    feed = read_drop_lines(spark, f"{data_dir}/{scale}")
    arrivals = {r.file_name: r.file_time for r in D.first_deliveries(feed).collect()}
    check(jobs.feed_drift(spark, f"{data_dir}/{scale}"), D.ingest_sales_drops(feed).toPandas(), arrivals)


def test_planted_shift_is_found_and_summaries_are_kept(spark):
    """Made-up files: the last has higher prices, the others differ by chance only."""
    rng = random.Random(5)
    rows, arrivals = [], {}
    for day, more in ((1, 0), (2, 0), (3, 0), (4, 40)):
        name, at = f"sales_details_2025010{day}_a.csv", dt.datetime(2025, 1, day)
        arrivals[name] = at
        for n in range(2, 6002):
            price = int(rng.gauss(500, 100)) + more
            rows.append((name, at, n, f"SO{n},P,1,20250101,20250102,20250103,{price},1,{price if n % 50 else ''}"))
    feed = spark.createDataFrame(rows, DROP_LINES_SCHEMA)
    wh = W.Warehouse(spark, job_dir(spark, "wh-drift"))
    first = feed.where("file_time < '2025-01-03'")
    T.take_in(spark, wh, first)
    # Only lines of new files are read, so the first files may be missing by now.
    found = check(T.take_in(spark, wh, feed.where("file_time >= '2025-01-03'")), D.ingest_sales_drops(feed).toPandas(), arrivals)
    assert {key for key, r in found.items() if r.drifted} == {
        ("sales_details_20250104_a.csv", "sls_sales"), ("sales_details_20250104_a.csv", "sls_price")
    }


def test_no_files(spark):
    wh = W.Warehouse(spark, job_dir(spark, "wh-drift"))
    assert T.take_in(spark, wh, spark.createDataFrame([], DROP_LINES_SCHEMA)).isEmpty()
