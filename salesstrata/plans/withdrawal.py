"""Take a faulty sales drop file back out of a stored warehouse.

Bronze loads that hold lines of the file are written anew without them, and
the new load stands in for them from then on.  The file's name stays on the
list of files taken in, so no later update brings it back.  Silver sales are
restored from bronze: the main feed's lines, with the corrections of all other
files merged into them.  Only the orders in the file are restored, unless the
feed's lines in bronze are newer than silver or gold is older than silver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import DEFAULT_AS_OF
from salesstrata.operators import drops as D
from salesstrata.operators import gold as G
from salesstrata.operators import silver as S
from salesstrata.plans import warehouse as W

LINE_TABLES = ("sales_drops", "sales_quarantine")


def first_file(wh: W.Warehouse) -> str | None:
    """The file that arrived first; of several at once, the first by name."""
    files = wh.read_all("bronze", "sales_drop_files")
    return files.agg(F.min_by("file_name", F.struct("file_time", "file_name"))).first()[0]


def loads_with(wh: W.Warehouse, file_name: str) -> set[str]:
    """The bronze loads that hold lines of a file."""
    load = F.regexp_extract("_metadata.file_path", "load_id=([^/]+)", 1).alias("load_id")
    found: set[str] = set()
    for table in LINE_TABLES:
        stored = wh.read_all("bronze", table)
        if stored.inputFiles():
            found |= {r.load_id for r in stored.where(F.col("file_name") == file_name).select(load).distinct().collect()}
    return found


def in_step(wh: W.Warehouse) -> bool:
    """Whether silver sales come from the feed's lines now in bronze with all stored files merged, and gold from them."""
    cleansed = wh.commits().where(F.array_contains("tables", "crm_sales_details")).agg(
        F.max(F.when(F.col("layer") == "bronze", F.col("committed_at"))).alias("feed"),
        # Merges and withdrawals also publish the list of merged files.
        F.max(F.when((F.col("layer") == "silver") & ~F.array_contains("tables", "sales_merged_files"), F.col("committed_at"))).alias("sales"),
    ).first()
    if None in cleansed or cleansed.feed > cleansed.sales or not W.gold_follows_silver(wh):
        return False
    sales_load = wh.current_load("silver", "crm_sales_details")
    if wh.current_load("silver", "sales_merged_files") != sales_load:
        return False
    merged = wh.read("silver", "sales_merged_files", sales_load)
    return wh.read_all("bronze", "sales_drop_files").join(merged, "file_name", "left_anti").isEmpty()


def restored_sales(feed: DataFrame, drops: DataFrame, files: DataFrame) -> DataFrame:
    """Silver sales of the feed's raw lines with drop lines merged into them."""
    return D.upsert_sales_corrections(D.with_origin(S.silver_sales(feed)), D.cleansed_drop_lines(drops), files).select(*S.SALES_COLUMNS)


def _restored_layers(
    spark: SparkSession, wh: W.Warehouse, file_name: str, loads: set[str], as_of: str | dt.date, batch: W.Batch
) -> None:
    """Write bronze drops, silver sales and gold as if the file had never arrived."""
    other = ~F.col("file_name").eqNullSafe(F.lit(file_name))
    for layer, table in (("bronze", "sales_drop_files"), ("silver", "crm_sales_details"), ("gold", "fact_sales")):
        batch.built_on[layer, table] = wh.current_load(layer, table)

    W.load_layer(
        wh,
        "bronze",
        {t: lambda t=t: wh.read_all("bronze", t, only=loads).where(other) for t in LINE_TABLES}
        | {
            "sales_drop_files": lambda: wh.read_all("bronze", "sales_drop_files", only=loads),
            "replaced_loads": lambda: spark.createDataFrame([(i,) for i in sorted(loads)], W.DROP_SCHEMAS["replaced_loads"]),
        },
        batch,
    )

    files, drops = wh.read_all("bronze", "sales_drop_files"), wh.read_all("bronze", "sales_drops")
    feed = wh.read("bronze", "crm_sales_details")
    if not in_step(wh):
        sales = restored_sales(feed, drops.where(other), files).select("*", S.load_stamp(None))
        W.load_layer(wh, "silver", {"crm_sales_details": lambda: sales, "sales_merged_files": lambda: files}, batch)
        W.gold_layer(spark, wh, as_of, None, batch)
        return

    withdrawn = W.stored_once(drops.where(~other).select("sls_ord_num").distinct(), "withdrawn-orders")
    orders, unkeyed = withdrawn.na.drop(), not withdrawn.where("sls_ord_num is null").isEmpty()
    known = G.broadcast_if_small(orders)

    def of_orders(lines: DataFrame) -> DataFrame:
        found = lines.join(known, "sls_ord_num", "left_semi")
        return found.unionByName(lines.where("sls_ord_num is null")) if unkeyed else found

    sales = W.stored_once(restored_sales(of_orders(feed), of_orders(drops.where(other)), files), "restored-sales")
    load_id = W.new_load_id()
    builders = {
        "crm_sales_details": lambda: wh.replace_rows(
            "silver", "crm_sales_details", orders, sales.select("*", S.load_stamp(None)), load_id, unkeyed
        ),
        "sales_merged_files": lambda: files,
    }
    W.load_layer(wh, "silver", builders, batch, load_id)
    W.changed_gold_layer(wh, as_of, orders, sales, batch, unkeyed)


def withdraw_drop(
    spark: SparkSession, wh: W.Warehouse, file_name: str | None = None, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Leave bronze drops, silver sales and gold as if ``file_name`` had never arrived.

    Without a name the file that arrived first goes.  Order lines that the
    file had replaced have their earlier values again, and corrections from
    other files stay.  All tables are published by one commit, so a failure
    changes nothing.  A file that was never taken in, that held no lines or
    that was withdrawn before changes nothing.  Needs the main feed's lines
    in bronze.  Returns lines and sales per order month before and after.
    """
    before = wh.read("gold", "fact_sales")
    file_name = first_file(wh) if file_name is None else file_name
    loads = loads_with(wh, file_name) if file_name is not None else set()

    def steps(batch: W.Batch) -> DataFrame:
        if not loads:
            return W.monthly_changes(before, before)
        _restored_layers(spark, wh, file_name, loads, as_of, batch)
        return W.monthly_changes(before, wh.tables("gold", ["fact_sales"], batch)["fact_sales"])

    return W.run_batch(wh, steps, together=True)
