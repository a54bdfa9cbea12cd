"""Daily drop lines written by hand: copies, repeated deliveries and split arrivals."""

from __future__ import annotations

import datetime as dt

from salesstrata.operators import drops as D
from salesstrata.session import job_dir
from salesstrata.streaming import drops as SD

FIRST, LATER = dt.datetime(2025, 7, 1, 6), dt.datetime(2025, 7, 2, 6)
SCHEMA = "file_name string, file_time timestamp_ntz, line_no int, line string"
# Made up for the test: a header, a line that comes twice, a broken line and a later delivery.
LINES = [
    ("sales_details_20250701_A.csv", FIRST, 1, "header"),
    ("sales_details_20250701_A.csv", FIRST, 2, "SO1,P1,5,20250701,20250702,20250703,10,2,5\r"),
    ("sales_details_20250701_A.csv", FIRST, 2, "SO1,P1,5,20250701,20250702,20250703,10,2,5\r"),
    ("sales_details_20250701_A.csv", FIRST, 3, "SO1;broken"),
    ("sales_details_20250701_A.csv", FIRST, 3, "SO1;broken"),
    ("sales_details_20250701_A.csv", FIRST, 4, "SO2,,,,,,,,-1"),
    ("sales_details_20250701_A.csv", LATER, 2, "SO9,P9,,,,,,,"),
]


def _numbers(df) -> list[int]:
    return sorted(r.line_no for r in df.collect())


def test_copies_count_once(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    assert _numbers(D.ingest_sales_drops(lines)) == [2, 4]
    assert _numbers(D.quarantine_sales_lines(lines)) == [3]
    audit = D.drop_file_audit(lines).first()
    assert (audit.deliveries, audit.data_lines, audit.valid_lines, audit.quarantined_lines) == (2, 3, 2, 1)


def test_a_delivery_may_arrive_in_parts(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    store = SD.DropStore(spark, job_dir(spark, "drops-parts"))
    SD.process_batch(store, lines.filter("line_no <= 2").filter(lines.file_time == FIRST), 0)
    SD.process_batch(store, lines.filter("line_no >= 2"), 1)
    # A new checkpoint counts its batches from 0 again.
    SD.process_batch(store, lines, 0)
    assert _numbers(SD.ingested_lines(store)) == [2, 4]
    assert _numbers(SD.quarantined_lines(store)) == [3]
    assert {r.line_count for r in SD.daily_sales(store).collect()} == {1}


def test_small_files_share_a_batch(spark, tmp_path):
    # Made-up drop lines: six files of one valid line each.
    rows = [(f"f{i}.csv", dt.datetime(2025, 7, 1), n, "SO1,P1,1,20250101,,,10,1,10") for i in range(6) for n in (1, 2)]
    lines = spark.createDataFrame(rows, SCHEMA)
    for i in range(6):
        lines.where(f"file_name = 'f{i}.csv'").coalesce(1).write.parquet(f"{tmp_path}/landing/{i}")
    SD.start_drop_stream(
        spark, f"{tmp_path}/landing/*", f"{tmp_path}/store", f"{tmp_path}/checkpoint", max_bytes_per_trigger=1 << 30
    ).awaitTermination()
    store = SD.DropStore(spark, f"{tmp_path}/store")
    assert store.commits().count() == 1
    assert SD.ingested_lines(store).count() == 6
