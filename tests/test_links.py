"""Suggested customers for ids without one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesstrata.operators import links


@pytest.fixture()
def small_broadcasts(spark):
    """Joins that send more than 128 MB to every task fail."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", str(128 << 20))
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.mark.parametrize("broadcast_texts", [0, links.BROADCAST_MAX_TEXTS])
def test_many_customers_are_not_broadcast(spark, small_broadcasts, monkeypatch, broadcast_texts):
    """Made-up customers AW00000000 on; the ids miss one digit, have two letters wrong or are like none."""
    monkeypatch.setattr(links, "BROADCAST_MAX_TEXTS", broadcast_texts)
    cust = spark.range(50_000).select(F.col("id").alias("cst_id"), F.format_string("AW%08d", "id").alias("cst_key"))
    ids = spark.createDataFrame([("AW0001999",), ("ZZ00000007",), ("AW00000008",), ("other",)], "cid string")
    found = {(r.erp_id, r.customer_id, r.edits) for r in links.suggested_customer_links({"location": ids.union(ids)}, cust).collect()}
    inserted = {"AW0001999"[:i] + digit + "AW0001999"[i:] for i in range(2, 10) for digit in "0123456789"}
    assert found == {("ZZ00000007", 7, 2)} | {("AW0001999", int(n[2:]), 1) for n in inserted if int(n[2:]) < 50_000}
