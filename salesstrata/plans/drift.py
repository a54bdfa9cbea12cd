"""Warn when a drop file's amounts, quantities or prices are distributed unlike earlier ones.

Each file is read once, into a quantile sketch per column that stays in the
warehouse.  Files are compared by these sketches, those of all earlier files
merged into one, so a new file costs as much as its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesstrata.operators import drops as D
from salesstrata.operators.gold import broadcast_if_small
from salesstrata.plans import warehouse as W

MEASURES = ("sls_sales", "sls_quantity", "sls_price")
# Shares from a sketch of this size are within 0.0015 of the exact ones (99 of 100 times).
SKETCH_SIZE = 2000
# Distributions are compared at this many quantiles of each side.
QUANTILES = 1000
# Stands for NULL, below every integer.
NULL_VALUE = -(2**31) - 1
# A distance this many times its usual size between random halves is a drift.
DRIFT_FACTOR = 2.5


def file_summaries(drop_lines: DataFrame) -> DataFrame:
    """One row per drop file and measure: arrival, number of lines and quantile sketch of the values."""
    lines = D.ingest_sales_drops(drop_lines)

    def sketch(name: str) -> Column:
        return F.kll_sketch_agg_bigint(F.coalesce(F.col(name).cast("bigint"), F.lit(NULL_VALUE)), SKETCH_SIZE)

    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_lines"), *[sketch(m).alias(m) for m in MEASURES])
    return (
        files.join(broadcast_if_small(D.first_deliveries(drop_lines)), "file_name")
        .unpivot(["file_name", "file_time", "file_lines"], list(MEASURES), "column_name", "sketch")
    )


def _distances(pairs: DataFrame) -> DataFrame:
    """Per file and measure: the largest difference between both sketches' shares of values up to any value.

    A share is the part of evenly spaced quantiles that a value reaches.
    """
    ranks = F.lit([(i + 0.5) / QUANTILES for i in range(QUANTILES)])

    def quantiles(sketch: str, sign: int) -> DataFrame:
        values = F.explode(F.kll_sketch_get_quantile_bigint(sketch, ranks)).alias("value")
        return pairs.select("file_name", "column_name", values, F.lit(sign).alias("step"))

    steps = quantiles("sketch", 1).union(quantiles("earlier", -1))
    steps = steps.groupBy("file_name", "column_name", "value").agg(F.sum("step").alias("step"))
    up_to = Window.partitionBy("file_name", "column_name").orderBy("value")
    gaps = steps.select("file_name", "column_name", F.abs(F.sum("step").over(up_to)).alias("gap"))
    return gaps.groupBy("file_name", "column_name").agg((F.max("gap") / QUANTILES).alias("distance"))


def feed_drift(summaries: DataFrame) -> DataFrame:
    """Per file and measure: its distance from all files that arrived earlier, and whether it has drifted.

    Files without earlier ones have no row.  The running merge goes over one
    row per arrival time, not over lines.
    """
    arrivals = summaries.groupBy("column_name", "file_time").agg(
        F.sum("file_lines").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("merged")
    )
    before = Window.partitionBy("column_name").orderBy("file_time").rowsBetween(Window.unboundedPreceding, -1)
    earlier = arrivals.select(
        "column_name", "file_time",
        F.sum("n").over(before).alias("earlier_lines"),
        F.kll_merge_agg_bigint("merged", SKETCH_SIZE).over(before).alias("earlier"),
    ).where("earlier_lines > 0")
    pairs = summaries.join(earlier, ["column_name", "file_time"])
    usual = F.sqrt(1 / F.col("file_lines") + 1 / F.col("earlier_lines"))
    return pairs.join(_distances(pairs), ["file_name", "column_name"]).select(
        "file_name", "column_name", "file_lines", "earlier_lines", "distance",
        (F.col("distance") > DRIFT_FACTOR * usual).alias("drifted"),
    )


def take_in(spark: SparkSession, wh: W.Warehouse, drop_lines: DataFrame) -> DataFrame:
    """Summarise the files that the warehouse has no summaries of, and return all files' drift."""
    kept = wh.read("drift", "file_summaries") if wh.current_load("drift", "file_summaries") else None
    new = drop_lines if kept is None else drop_lines.join(broadcast_if_small(kept.select("file_name").distinct()), "file_name", "left_anti")
    load_id = W.new_load_id()

    def appended() -> int:
        written = wh.write("drift", "file_summaries", file_summaries(new), load_id)
        earlier = [] if kept is None else W.files_of(kept)
        wh.share("drift", "file_summaries", load_id, [*earlier, wh.table_path("drift", "file_summaries", load_id)])
        return written

    W.run_batch(wh, lambda batch: W.load_layer(wh, "drift", {"file_summaries": appended}, batch, load_id))
    return feed_drift(wh.read("drift", "file_summaries"))
