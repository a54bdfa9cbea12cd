"""Monthly sales per category, kept current from changes alone, with a ledger of them.

Each line of a drop file adds to the totals when its file arrives and leaves
them again when a later file restates its order line; lines of the main feed
leave when the first file restates them.  So the effect of every file follows
from the signed lines of the new files, whatever the size of the warehouse,
and any number of files can be taken in at once as if they came one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesstrata import DEFAULT_AS_OF
from salesstrata.operators import gold as G
from salesstrata.operators.silver import SALES_COLUMNS
from salesstrata.plans import warehouse as W
from salesstrata.session import job_dir

CELL = ("order_month", "category")
KEY = ("sls_ord_num", "sls_prd_key")


def signed_lines(sales: DataFrame, lines: DataFrame, files: DataFrame, shared: DataFrame) -> DataFrame:
    """Silver sales lines that files bring (``sign`` 1) or replace (-1), with the file that does so.

    ``sales`` are the lines before any of the files, ``lines`` those of the
    files, ``files`` their arrival, ``shared`` all orders with lines in several
    of the files or in ``sales`` too.  Lines without a full key replace nothing
    and are never replaced.  The ``file`` column orders files by arrival.
    """
    lines = lines.join(G.broadcast_if_small(files.select("file_name", F.struct("file_time", "file_name").alias("file"))), "file_name")
    replacing = lines.join(G.broadcast_if_small(shared), "sls_ord_num", "left_semi")
    holders = replacing.select(*KEY, "file").na.drop(subset=list(KEY)).distinct()
    turns = Window.partitionBy(*KEY).orderBy("file")
    holders = holders.select(*KEY, "file", F.lead("file").over(turns).alias("next"), F.row_number().over(turns).alias("nth"))
    brought = lines.select(*SALES_COLUMNS, "file", F.lit(1).alias("sign"))
    restated = replacing.join(holders.where("next is not null"), [*KEY, "file"]).select(*SALES_COLUMNS, F.col("next").alias("file"), F.lit(-1).alias("sign"))
    replaced = sales.join(holders.where("nth = 1"), list(KEY)).select(*SALES_COLUMNS, "file", F.lit(-1).alias("sign"))
    return brought.union(restated).union(replaced)


def monthly_totals(fact: DataFrame, products: DataFrame, sign: str = "1", by: tuple[str, ...] = ()) -> DataFrame:
    """Lines and sales per month and category of fact rows, each counted ``sign`` times."""
    category = G.broadcast_if_small(products.select("product_key", "category"), sized_by=products)
    return fact.join(category, "product_key", "left").groupBy(*by, F.trunc("order_date", "month").alias("order_month"), "category").agg(
        F.sum(F.expr(sign)).cast("bigint").alias("lines"),
        F.sum(F.expr(sign) * F.coalesce("sales_amount", F.lit(0)).cast("bigint")).alias("sales"),
    )


def take_in(spark: SparkSession, wh: W.Warehouse, drop_lines: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> None:
    """Take new drop files into the warehouse, bronze to gold, and note what each changed.

    Totals and ledger go on from those stored with the current sales table.
    After a reload of silver both start anew, with every stored file.
    """
    if not W.gold_follows_silver(wh):
        W.publish_gold(spark, wh, as_of)
    gold, sales = W.published_gold(wh), wh.read("silver", "crm_sales_details")
    goes_on = wh.current_load("ledger", "sales_totals") is not None and wh.same_run(
        ("ledger", "sales_totals"), ("silver", "crm_sales_details")
    )

    def steps(batch: W.Batch) -> None:
        W.load_drop_tables(wh, drop_lines, batch)
        merge = W.open_merge(wh, batch)
        if merge is None:
            return
        # Only orders that are in the files, too, can have lines replaced.
        known = sales.join(G.broadcast_if_small(merge.restated), "sls_ord_num", "left_semi")
        signed = signed_lines(known, merge.lines, merge.files, merge.restated.union(merge.contested).distinct())
        facts = G.fact_sales(signed, gold.products, gold.customers, extra=("file", "sign"))
        changes = monthly_totals(facts, gold.products, "sign", by=("file",)).where("lines != 0 or sales != 0")
        path = job_dir(spark, "sales-changes")
        changes.write.parquet(path)
        changes = spark.read.parquet(path)
        before = wh.read("ledger", "sales_totals") if goes_on else monthly_totals(gold.fact, gold.products)

        so_far = Window.partitionBy(*CELL).orderBy("file")
        start = before.select(*[F.col(c).alias(f"_{c}") for c in before.columns])
        same_cell = F.col("order_month").eqNullSafe(F.col("_order_month")) & F.col("category").eqNullSafe(F.col("_category"))
        ledger = changes.join(start, same_cell, "left").select(
            F.col("file.file_name").alias("file_name"), *CELL,
            F.col("lines").alias("lines_change"), F.col("sales").alias("sales_change"),
            *[(F.coalesce(f"_{m}", F.lit(0)) + F.sum(m).over(so_far)).alias(f"total_{m}") for m in ("lines", "sales")],
        )
        load_id = W.new_load_id()

        def appended() -> int:
            earlier = W.files_of(wh.read("ledger", "sales_changes")) if goes_on else []
            written = wh.write("ledger", "sales_changes", ledger, load_id)
            wh.share("ledger", "sales_changes", load_id, [*earlier, wh.table_path("ledger", "sales_changes", load_id)])
            return written

        after = before.select(*CELL, "lines", "sales").union(changes.select(*CELL, "lines", "sales"))
        after = after.groupBy(*CELL).agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
        W.load_layer(wh, "ledger", {"sales_changes": appended, "sales_totals": lambda: after}, batch, load_id)
        W.merge_layer(wh, merge, batch)
        W.changed_gold_layer(wh, as_of, merge.restated, W.merged_orders(wh, merge, batch), batch)

    W.run_batch(wh, steps, together=True)
