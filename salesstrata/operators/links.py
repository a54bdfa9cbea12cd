"""Suggestions for ids that match no customer: the customers whose numbers are nearest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.functions.expressions import match_key
from salesstrata.operators.gold import row_count_at_most
from salesstrata.session import job_dir

# Shortened ids that are sent to every task; more of them are shuffled.
BROADCAST_MAX_TEXTS = 500_000


def _shortened(text: Column, characters: int) -> Column:
    """``text`` and every text that is left when up to ``characters`` of its characters are deleted."""

    def without_one(t: Column) -> Column:
        at = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.concat(F.substring(t, 1, i - 1), F.substr(t, i + 1)))

    found = F.array(text)
    for _ in range(characters):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def near_numbers(ids: DataFrame, numbers: DataFrame, edits: int) -> DataFrame:
    """The pairs of ``erp_id`` and ``customer_number`` that are exactly ``edits`` apart.

    Both tables hold distinct texts.  Shortened texts meet by their hashes,
    and the distance of each pair is then checked.  The customers' shortened
    texts, dozens for each number, are never broadcast: Spark plans by the
    size of the numbers before they are shortened.
    """
    cores = ids.sparkSession.sparkContext.defaultParallelism

    def shortened(texts: DataFrame, name: str) -> DataFrame:
        return texts.repartition(4 * cores).select(name, F.explode(F.transform(_shortened(F.col(name), edits), lambda t: F.xxhash64(t))).alias("short"))

    wanted = shortened(ids, "erp_id")
    wanted = F.broadcast(wanted) if row_count_at_most(wanted, BROADCAST_MAX_TEXTS) else wanted.hint("merge")
    pairs = shortened(numbers, "customer_number").join(wanted, "short")
    return pairs.where(F.levenshtein("erp_id", "customer_number", edits) == edits).select("erp_id", "customer_number").distinct()


def suggested_customer_links(sources: dict[str, DataFrame], cust: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each id of a source without a customer, the customers at the smallest distance up to ``max_edits``.

    ``sources`` maps a name to a table with the id column ``cid``.  Two texts
    within n edits of each other have a text in common once up to n
    characters are deleted from each, so candidates meet by equal shortened
    texts instead of being compared all with all.  Distances are tried from
    the smallest on, each only for the ids that have found nothing yet.
    """
    spark = cust.sparkSession
    folder = job_dir(spark, "links")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    people = stored(
        cust.select(match_key("cst_key").alias("customer_number"), F.col("cst_id").alias("customer_id")).where("customer_number is not null").distinct(),
        "customers",
    )
    ids = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("source"), match_key("cid").alias("erp_id")) for name, df in sources.items()
    ]).where("erp_id is not null").distinct()
    unlinked = stored(ids.join(people, F.col("erp_id") == F.col("customer_number"), "left_anti"), "ids")
    numbers = people.select("customer_number").distinct()
    left, found = unlinked.select("erp_id").distinct(), []
    for edits in range(1, max_edits + 1):
        near = stored(near_numbers(left, numbers, edits), f"pairs-{edits}")
        found.append(near.withColumn("edits", F.lit(edits)))
        left = left.join(near, "erp_id", "left_anti")
    return unlinked.join(reduce(DataFrame.unionByName, found), "erp_id").join(people, "customer_number").select(
        "source", "erp_id", "customer_number", "customer_id", "edits"
    )
