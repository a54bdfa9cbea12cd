"""The skew-safe look-ahead against a brute-force computation."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from salesstrata.operators.windows import lead_by_key, running_by_key


def _brute(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = {}
    for k, grp in groups.items():
        grp.sort(key=lambda r: ((r[1] is not None, r[1] or 0), r[2]))
        for a, b in zip(grp, grp[1:] + [None]):
            out[a[2]] = b[1] if b is not None else None
    return out


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_lead_by_key_matches_brute_force_with_a_hot_key(spark, partitions):
    rnd = random.Random(7)
    rows = []
    rid = 0
    # One key holds most rows, NULL keys form one group, starts repeat and can be NULL.
    for _ in range(600):
        rows.append(("HOT", rnd.choice([None] + list(range(40))), rid)); rid += 1
    for _ in range(150):
        rows.append((None, rnd.choice([None, 1, 2, 3]), rid)); rid += 1
    for k in range(50):
        for _ in range(rnd.randint(1, 3)):
            rows.append((f"k{k}", rnd.randint(0, 5), rid)); rid += 1
    df = spark.createDataFrame(rows, "key string, start int, id int")
    got = {r["id"]: r["nxt"] for r in lead_by_key(df, "key", ["start", "id"], "start", "nxt", partitions).collect()}
    assert got == _brute(rows)


def test_running_totals_of_a_key_that_spans_many_partitions(spark):
    rows = [("hot", i % 97, i % 11) for i in range(900)] + [("cold", 3, 5), (None, 2, 7), (None, 2, 1), (None, 4, None)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(5)
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        total = running_by_key(df, "k", "at", "v", "t", F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
        found = sorted(map(tuple, total.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    expected = [(k, at, v, sum(w or 0 for l, b, w in rows if l == k and b <= at)) for k, at, v in rows]
    assert found == sorted(expected, key=str)
