"""Ordered window steps that stay balanced when one key holds a large share of rows.

Spark evaluates a window partition in one task, so a ``lead`` partitioned by
a key that carries a third of the table would run in one task.  ``lead_by_key``
instead range-partitions on (key, order), which splits a hot key over many
partitions, takes the lead inside each partition, and carries each key's
first value across partition boundaries through a table of one row per
(partition, key).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstrata.session import job_dir


def lead_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the next row with the same ``key``.

    Rows are ordered by ``order`` (ascending, NULL first), NULL keys form one
    group, and the last row of a key gets NULL.  ``value`` must be one of the
    ``order`` columns, so rows tied on the whole order share their value and
    any tie order gives the same result.  The range layout is written once
    to the shared folder, because range bounds are sampled and must not
    change between the steps that read it.
    """
    spark = df.sparkSession
    sort: list[Column] = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    path = job_dir(spark, f"lead-{out}")
    ranges = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    (
        ranges
        .sortWithinPartitions(*sort)
        .withColumn("__pid", F.spark_partition_id())
        .write.mode("errorifexists")
        .parquet(path)
    )
    laid = spark.read.parquet(path)

    # Next value inside the partition; a struct tells "no next row" from a NULL value.
    in_part = Window.partitionBy("__pid", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = laid.withColumn("__next", F.lead(F.struct(F.col(value).alias("v"))).over(in_part))

    # First value of each key in each partition, then the one of the key's next partition.
    firsts = laid.groupBy("__pid", key).agg(
        F.min_by(F.struct(F.col(value).alias("v")), F.struct(*[F.col(c) for c in order])).alias("__first")
    )
    carry = firsts.select(
        F.col("__pid").alias("__cpid"),
        F.col(key).alias("__ckey"),
        F.lead("__first").over(Window.partitionBy(key).orderBy("__pid")).alias("__carry"),
    )
    joined = local.join(
        carry,
        (F.col("__pid") == F.col("__cpid")) & F.col(key).eqNullSafe(F.col("__ckey")),
        "left",
    )
    nxt = F.when(F.col("__next").isNotNull(), F.col("__next.v")).otherwise(F.col("__carry.v"))
    return joined.select(*[F.col(c) for c in df.columns], nxt.alias(out))


def running_by_key(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    total: Callable[[str], Column],
    together: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``out``: ``total`` of ``value`` over the key's rows up to and including each row's ``order``.

    ``total`` is an aggregate such as ``F.max`` or ``F.sum`` and ``together``
    puts two of its results together, either of them possibly NULL.  Rows tied
    on ``order`` share their result.  As in ``lead_by_key`` a key may span many
    range partitions, each of which gets the total of those before it.  Only
    the first key of a partition has such a total, so these are as few as
    the partitions and are joined by broadcast.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"running-{out}")
    df.repartitionByRange(key, order).withColumn("__pid", F.spark_partition_id()).write.mode("errorifexists").parquet(path)
    laid = spark.read.parquet(path)
    local = laid.withColumn("__local", total(value).over(Window.partitionBy("__pid", key).orderBy(order)))
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy("__pid", key).agg(total(value).alias("__part"))
    carried = parts.select(F.col("__pid").alias("__cpid"), F.col(key).alias("__ckey"), total("__part").over(before).alias("__carry"))
    same = (F.col("__pid") == F.col("__cpid")) & F.col(key).eqNullSafe(F.col("__ckey"))
    joined = local.join(F.broadcast(carried.where("__carry is not null")), same, "left")
    return joined.select(*[F.col(c) for c in df.columns], together(F.col("__carry"), F.col("__local")).alias(out))
