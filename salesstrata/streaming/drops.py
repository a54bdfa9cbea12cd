"""Continuous ingestion of daily sales drop files with Structured Streaming.

New drop files land in a folder as Parquet files of text lines (file name,
arrival time, line number, line).  A streaming file source picks them up in
arrival order; each micro-batch is handled in ``foreachBatch``:

1. of each file name one delivery counts: the one taken in an earlier batch,
   else the earliest in this batch; of a delivery whose lines arrive over
   several batches, only lines that no batch has committed yet are taken;
2. the accepted lines are parsed: valid lines go to the bronze drop table,
   the rest to quarantine with a reason;
3. the cleansed valid lines are summed per order date into daily increments;
4. the accepted file names are remembered;
5. one commit row marks the batch done.

Every output of a batch goes to a fresh ``attempt=<id>`` folder and becomes
visible only through the commit row, so a batch replayed after a crash
(the stream's checkpoint resumes from the last finished batch) never
doubles or loses a line: an uncommitted attempt is ignored by readers, and a
replay of a committed batch finds all its lines taken.  Batch numbers play no
part in this, so a new checkpoint can go on with an old store.  Nothing is
deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesstrata.operators import drops as D
from salesstrata.operators.gold import broadcast_if_small
from salesstrata.operators.silver import SALES_COLUMNS, cleansed_sales_columns
from salesstrata.sources.feeds import DROP_LINES_SCHEMA

BRONZE = "bronze_sales_drops"
QUARANTINE = "quarantine"
TAKEN = "taken_files"
DAILY = "daily_sales_increments"
RUNS = "purchase_runs"
COVERED = "batches_in_runs"

SCHEMAS = {
    BRONZE: (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int, "
        "file_name string, line_no int"
    ),
    QUARANTINE: "file_name string, line_no int, line string, reason string",
    TAKEN: "file_name string, file_time timestamp_ntz",
    DAILY: "order_date date, total_sales bigint, total_quantity bigint, line_count bigint",
    RUNS: (
        "customer_id bigint, first_order_date date, last_order_date date, total_orders bigint, "
        "line_count bigint, total_sales bigint, gap_days int, report int"
    ),
    COVERED: "batch string, gap_days int, report int",
}
COMMITS_SCHEMA = "batch_id bigint, attempt string, committed_at timestamp_ntz"


class DropStore:
    """Committed outputs of the drop stream under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ensure_tables()

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _ensure_tables(self) -> None:
        """Create each table empty if it does not exist yet (``ignore`` skips existing ones).

        Empty output tables sit in an ``attempt=empty`` folder that no commit
        names, so readers never see it.
        """
        empty = self.spark.createDataFrame([], COMMITS_SCHEMA)
        empty.write.mode("ignore").parquet(self._path("_commits"))
        for table, schema in SCHEMAS.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(
                f"{self._path(table)}/attempt=empty"
            )

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(self._path("_commits"))

    def read(self, table: str, only: list[str] | None = None) -> DataFrame:
        """Rows of committed attempts, or of those in ``only``."""
        schema = SCHEMAS[table]
        df = self.spark.read.schema(f"{schema}, attempt string").parquet(self._path(table))
        done = self.commits().select("attempt")
        if only is not None:
            df = df.where(F.col("attempt").isin(only))
        return df.join(done, "attempt", "left_semi").drop("attempt")

    def write(self, table: str, df: DataFrame, attempt: str) -> None:
        df.write.mode("errorifexists").parquet(f"{self._path(table)}/attempt={attempt}")

    def commit(self, batch_id: int, attempt: str) -> None:
        row = self.spark.createDataFrame(
            [(batch_id, attempt)], "batch_id bigint, attempt string"
        ).select("batch_id", "attempt", F.localtimestamp().alias("committed_at"))
        row.coalesce(1).write.mode("append").parquet(self._path("_commits"))


def daily_increments(valid: DataFrame) -> DataFrame:
    """Per order date: sales, units and line count of cleansed valid lines."""
    cleansed = valid.select(*cleansed_sales_columns())
    return (
        cleansed.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.sum("sls_sales").cast("bigint").alias("total_sales"),
            F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def process_batch(store: DropStore, lines: DataFrame, batch_id: int, fail_before_commit: bool = False) -> None:
    """Handle one micro-batch of drop lines exactly once (see module notes)."""
    attempt = f"{batch_id:012d}-{os.urandom(4).hex()}"
    lines = lines.persist()
    try:
        deliveries = lines.select("file_name", "file_time").distinct()
        taken = store.read(TAKEN)
        begun = deliveries.join(taken, ["file_name", "file_time"], "left_semi")
        new = (
            deliveries.join(taken, "file_name", "left_anti")
            .groupBy("file_name")
            .agg(F.min("file_time").alias("file_time"))
        )
        accepted = broadcast_if_small(begun.unionByName(new))
        open_lines = D.data_lines(lines.join(accepted, ["file_name", "file_time"], "left_semi"))
        if not begun.isEmpty():
            committed = store.read(BRONZE).select("file_name", "line_no").unionByName(
                store.read(QUARANTINE).select("file_name", "line_no")
            )
            open_lines = open_lines.join(committed, ["file_name", "line_no"], "left_anti")
        parsed = D.parsed_lines(open_lines.distinct()).persist()
        valid = parsed.filter("__valid").select(*SALES_COLUMNS, "file_name", "line_no")
        reason = F.when(F.col("__n") != D.FIELD_COUNT, D.REASON_FIELD_COUNT).otherwise(D.REASON_NOT_INTEGER)
        invalid = parsed.filter(~F.col("__valid")).select("file_name", "line_no", "line", reason.alias("reason"))
        store.write(BRONZE, valid, attempt)
        store.write(QUARANTINE, invalid, attempt)
        store.write(DAILY, daily_increments(valid), attempt)
        store.write(TAKEN, new, attempt)
        parsed.unpersist()
        if fail_before_commit:
            raise RuntimeError(f"batch {batch_id} stopped before its commit")
        store.commit(batch_id, attempt)
    finally:
        lines.unpersist()


def start_drop_stream(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the drop ingestion stream over the Parquet files under ``landing``.

    ``available_now`` processes what has arrived and stops (a scheduled
    run); otherwise the stream polls every ``processing_time``.  Restarting
    with the same ``checkpoint`` resumes after the last finished batch.
    A batch takes at most ``max_files_per_trigger`` files, or files of about
    ``max_bytes_per_trigger`` bytes; only the latter keeps all cores busy
    whatever the size of the files.
    """
    reader = spark.readStream.schema(DROP_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    stream = reader.parquet(landing)
    store = DropStore(spark, store_root)
    handler: Callable[[DataFrame, int], None] = lambda df, bid: process_batch(store, df, bid)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_lines(store: DropStore) -> DataFrame:
    """All lines the stream has taken into bronze, each exactly once."""
    return store.read(BRONZE)


def quarantined_lines(store: DropStore) -> DataFrame:
    return store.read(QUARANTINE)


def daily_sales(store: DropStore) -> DataFrame:
    """Daily totals by order date, late lines included, from committed increments."""
    return store.read(DAILY).groupBy("order_date").agg(
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("line_count").cast("bigint").alias("line_count"),
    )
