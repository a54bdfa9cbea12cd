"""Warehouse loads: feeds to bronze, bronze to silver, silver to gold.

Storage layout under one root folder (a shared location such as the
cluster's checkpoint folder or a warehouse bucket)::

    <root>/<layer>/<table>/load_id=<id>/   one folder per load of a table
    <root>/_files/                         files of tables that changed in part
    <root>/_commits/                       one row per committed layer load
    <root>/_audit/                         one row per table written

Every load writes its tables to fresh folders and, only when all tables of
the layer are written, appends one commit row.  Readers take the newest
committed load, so a failed load never exposes partial data and the previous
tables stay current; nothing is deleted or overwritten in place.  A load that
changes few rows of a table writes only the files that held them anew and
shares all others with the version before.  The four
gold tables share one commit, so the fact's surrogate keys always match the
dimensions published with it.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstrata import DEFAULT_AS_OF
from salesstrata.operators import drops as D
from salesstrata.operators import gold as G
from salesstrata.operators import quality as Q
from salesstrata.operators import reports as R
from salesstrata.operators import silver as S
from salesstrata.operators.cube import sales_cells
from salesstrata.session import job_dir
from salesstrata.sources.feeds import FEEDS, read_csv_feed

LAYERS = ("bronze", "silver", "gold")
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales", "report_customers")

AUDIT_SCHEMA = (
    "load_id string, layer string, table_name string, rows_written bigint, error string, "
    "started_at timestamp_ntz, seconds double, batch_id string, batch_started_at timestamp_ntz"
)
# ``tables`` lists the tables a commit publishes.
COMMIT_SCHEMA = (
    "layer string, load_id string, batch_id string, committed_at timestamp_ntz, tables array<string>"
)
# Bronze tables that each load of drop files appends to.
DROP_SCHEMAS = {
    "sales_drops": ", ".join(f"{name} {kind}" for name, kind in D.DROP_FIELD_TYPES) + ", file_name string, line_no int",
    "sales_quarantine": "file_name string, line_no int, line string, reason string",
    "sales_drop_files": "file_name string, file_time timestamp_ntz",
    # Loads of drop tables whose rows a later load holds instead.
    "replaced_loads": "load_id string",
}
# Files of each table whose version is not simply one folder.
FILES_SCHEMA = "path string, load_id string, table_name string"
BATCH_SCHEMA = (
    "batch_id string, started_at timestamp_ntz, ended_at timestamp_ntz, seconds double, status string"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_load_id(at: dt.datetime | None = None) -> str:
    """A sortable, unique id: UTC time then random hex."""
    at = at or _now()
    return f"{at:%Y%m%dT%H%M%S%f}-{os.urandom(3).hex()}"


def append_rows(df: DataFrame, path: str, schema: str) -> None:
    """Append ``df`` to the Parquet table at ``path``, binding columns by name.

    Columns are matched to ``schema`` by name (never by position) and cast to
    its types; a missing column fails the append before anything is written.
    """
    target = T._parse_datatype_string(schema)
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields]).write.mode(
        "append"
    ).parquet(path)


def files_of(stored: DataFrame) -> list[str]:
    """The paths of the files that a stored table is read from."""
    return [unquote(path) for path in stored.inputFiles()]


class LoadError(RuntimeError):
    """A layer load failed; its tables were not committed."""


@dataclass
class Batch:
    """One run of one or more layer loads, timed and audited together."""

    batch_id: str = field(default_factory=new_load_id)
    started_at: dt.datetime = field(default_factory=_now)
    # Whether all layers are published by one commit when the run ends.
    together: bool = False
    # Load id and tables of each layer that this run has written.
    loads: dict[str, tuple[str, list[str]]] = field(default_factory=dict)
    # Load id of each (layer, table) that this run's results build on.
    built_on: dict[tuple[str, str], str | None] = field(default_factory=dict)


class Warehouse:
    """Versioned Parquet tables of the three layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Metadata tables start empty; ``ignore`` leaves existing ones untouched.
        for name, schema in (("_commits", COMMIT_SCHEMA), ("_audit", AUDIT_SCHEMA), ("_batches", BATCH_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/{name}")
        spark.createDataFrame([], "path string").write.mode("ignore").parquet(f"{self.root}/_files/load_id=none/table_name=none")

    # ---- paths -------------------------------------------------------------

    def table_path(self, layer: str, table: str, load_id: str) -> str:
        return f"{self.root}/{layer}/{table}/load_id={load_id}"

    # ---- commits -----------------------------------------------------------

    def _read_or_empty(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def commits(self) -> DataFrame:
        return self._read_or_empty(f"{self.root}/_commits", COMMIT_SCHEMA)

    def current_load(self, layer: str, table: str | None = None) -> str | None:
        """The newest committed load of a layer (holding ``table``), or None."""
        commits = self.commits().filter(F.col("layer") == layer)
        if table is not None:
            commits = commits.filter(F.array_contains("tables", table))
        row = commits.agg(F.max_by("load_id", "committed_at").alias("load_id")).first()
        return row["load_id"] if row else None

    def same_run(self, *tables: tuple[str, str]) -> bool:
        """Whether one run has written the current versions of all these (layer, table)."""
        loads = [self.current_load(*t) for t in tables]
        return self.commits().where(F.col("load_id").isin(loads)).select("batch_id").distinct().count() == 1

    def commit(self, layer: str, load_id: str, batch: Batch, tables: list[str]) -> None:
        row = [(layer, load_id, batch.batch_id, _now(), tables)]
        append_rows(self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1), f"{self.root}/_commits",
                    COMMIT_SCHEMA)

    def commit_together(self, batch: Batch) -> None:
        """Publish all layers of a run at once: its commit rows are one file."""
        if not batch.loads:
            return
        for (layer, table), load_id in batch.built_on.items():
            if self.current_load(layer, table) != load_id:
                raise LoadError(f"another load has changed {layer}.{table} meanwhile; run this one again")
        now = _now()
        rows = [(layer, load_id, batch.batch_id, now, tables) for layer, (load_id, tables) in batch.loads.items()]
        append_rows(self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1), f"{self.root}/_commits",
                    COMMIT_SCHEMA)

    # ---- tables ------------------------------------------------------------

    def write(self, layer: str, table: str, df: DataFrame, load_id: str) -> int:
        """Write ``df`` to a fresh folder and return the rows written.

        The count is observed during the write itself, not by a second pass.
        """
        obs = Observation(f"{layer}_{table}_{load_id}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").option("compression", "zstd").parquet(self.table_path(layer, table, load_id))
        return int(obs.get["rows"])

    def read(self, layer: str, table: str, load_id: str | None = None) -> DataFrame:
        """A table as of the newest commit that published it (or as of ``load_id``)."""
        load_id = load_id or self.current_load(layer, table)
        if load_id is None:
            raise LoadError(f"no committed {layer}.{table} under {self.root}")
        files = self.spark.read.schema(FILES_SCHEMA).parquet(f"{self.root}/_files").where(
            (F.col("load_id") == load_id) & (F.col("table_name") == f"{layer}.{table}")
        )
        paths = [r.path for r in files.select("path").collect()]
        return self.spark.read.parquet(*(paths or [self.table_path(layer, table, load_id)]))

    def share(self, layer: str, table: str, load_id: str, files: list[str]) -> None:
        """Let the version ``load_id`` of a table consist of ``files``, which earlier loads have written."""
        self.spark.createDataFrame([(f,) for f in files], "path string").coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_files/load_id={load_id}/table_name={layer}.{table}"
        )

    def replace_rows(
        self, layer: str, table: str, keys: DataFrame, added: DataFrame, load_id: str, unkeyed: bool = False
    ) -> int:
        """A new version of a table without the rows that match ``keys`` and with ``added``.

        ``keys`` holds distinct non-null values of columns of the table, the
        first of them one by which the table's files are roughly in order, as
        order numbers are.  Only files with a matching row are written anew;
        Parquet statistics of that column spare most others from being read.
        With ``unkeyed`` all rows without a value in that column go as well.
        Returns the rows written.
        """
        now = self.read(layer, table)
        names, first = keys.columns, keys.columns[0]
        low, high = keys.agg(F.min(first), F.max(first)).first()
        keys = G.broadcast_if_small(keys)
        goes = F.col(first).isNull() if unkeyed else F.lit(False)
        in_range = now.where(F.col(first).between(low, high) | goes).select(*names, F.col("_metadata.file_name").alias("__file"))
        matching = in_range.join(keys, names, "left_semi").unionByName(in_range.where(goes))
        touched = {r[0] for r in matching.select("__file").distinct().collect()}
        kept, changed = [], []
        for path in files_of(now):
            (changed if path.rsplit("/", 1)[1] in touched else kept).append(path)
        rest = self.spark.read.schema(now.schema).parquet(*changed) if changed else self.spark.createDataFrame([], now.schema)
        rows = rest.where(~goes).join(keys, names, "left_anti").select(*now.columns).unionByName(added.select(*now.columns))
        written = self.write(layer, table, rows, load_id)
        self.share(layer, table, load_id, [*kept, self.table_path(layer, table, load_id)])
        return written

    def read_all(self, layer: str, table: str, batch: Batch | None = None, only: set[str] | None = None) -> DataFrame:
        """The rows of all committed loads of a drop table, and of ``batch``'s own load; or of the loads in ``only``."""
        published = self.commits().filter(F.col("layer") == layer).select(
            "load_id", *[F.array_contains("tables", t).alias(t) for t in {table, "replaced_loads"}]
        ).collect()
        loads = {r["load_id"] for r in published if r[table]}
        if table != "replaced_loads" and any(r["replaced_loads"] for r in published):
            loads -= {r["load_id"] for r in self.read_all(layer, "replaced_loads").collect()}
        if batch and table in batch.loads.get(layer, ("", []))[1]:
            loads.add(batch.loads[layer][0])
        if only is not None:
            loads &= only
        if not loads:
            return self.spark.createDataFrame([], DROP_SCHEMAS[table])
        paths = [self.table_path(layer, table, load_id) for load_id in sorted(loads)]
        return self.spark.read.schema(DROP_SCHEMAS[table]).parquet(*paths)

    def tables(self, layer: str, names, batch: Batch | None = None) -> dict[str, DataFrame]:
        """Tables of a layer as ``batch`` wrote them, else as last committed."""
        load_id, written = batch.loads.get(layer, (None, [])) if batch else (None, [])
        return {n: self.read(layer, n, load_id if n in written else None) for n in names}

    # ---- audit -------------------------------------------------------------

    def audit(self) -> DataFrame:
        return self._read_or_empty(f"{self.root}/_audit", AUDIT_SCHEMA)

    def batches(self) -> DataFrame:
        return self._read_or_empty(f"{self.root}/_batches", BATCH_SCHEMA)

    def append_audit(self, rows: list[tuple]) -> None:
        if rows:
            append_rows(self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1), f"{self.root}/_audit",
                        AUDIT_SCHEMA)

    def close_batch(self, batch: Batch, status: str) -> None:
        ended = _now()
        row = [(batch.batch_id, batch.started_at, ended, (ended - batch.started_at).total_seconds(), status)]
        append_rows(self.spark.createDataFrame(row, BATCH_SCHEMA).coalesce(1), f"{self.root}/_batches",
                    BATCH_SCHEMA)


def load_layer(
    wh: Warehouse,
    layer: str,
    builders: Mapping[str, Callable[[], DataFrame | int]],
    batch: Batch,
    load_id: str | None = None,
) -> dict[str, int]:
    """Write every table of a layer in order, audit each, commit only if all succeed.

    A builder returns the table's rows, or their number if it has written them itself.

    Builders run in order, so a later table may read an earlier one from
    its written folder under the same ``load_id``.  The commit publishes
    exactly these tables; other tables of the layer stay as they are.
    """
    load_id = load_id or new_load_id()
    counts: dict[str, int] = {}
    audit: list[tuple] = []
    failure: Exception | None = None
    for table, build in builders.items():
        started = _now()
        t0 = time.monotonic()
        try:
            built = build()
            counts[table] = built if isinstance(built, int) else wh.write(layer, table, built, load_id)
            error = None
        except Exception as exc:
            failure = exc
            error = f"{type(exc).__name__}: {exc}"
        audit.append(
            (load_id, layer, table, counts.get(table), error, started, time.monotonic() - t0,
             batch.batch_id, batch.started_at)
        )
        if failure is not None:
            break
    wh.append_audit(audit)
    if failure is not None:
        raise LoadError(f"{layer} load failed on {audit[-1][2]}: {failure}") from failure
    batch.loads[layer] = (load_id, list(builders))
    if not batch.together:
        wh.commit(layer, load_id, batch, list(builders))
    return counts


def _bronze_layer(spark: SparkSession, feed_paths: Mapping[str, str], wh: Warehouse, batch: Batch) -> dict[str, int]:
    builders = {name: (lambda n=name: read_csv_feed(spark, feed_paths[n], n)) for name in FEEDS}
    return load_layer(wh, "bronze", builders, batch)


def _silver_layer(
    wh: Warehouse,
    as_of: str | dt.date,
    bronze: Mapping[str, DataFrame] | None,
    batch: Batch,
    loaded_at: dt.datetime | None = None,
) -> dict[str, int]:
    bronze = bronze or wh.tables("bronze", FEEDS, batch)
    silver = S.build_silver(dict(bronze), as_of, loaded_at or _now())
    return load_layer(wh, "silver", {n: (lambda n=n: silver[n]) for n in S.SILVER_TABLES}, batch)


def gold_layer(
    spark: SparkSession,
    wh: Warehouse,
    as_of: str | dt.date,
    silver: Mapping[str, DataFrame] | None,
    batch: Batch,
) -> dict[str, int]:
    silver = dict(silver or wh.tables("silver", S.SILVER_TABLES, batch))
    load_id = new_load_id()

    def written(name: str) -> DataFrame:
        return wh.read("gold", name, load_id)

    builders = {
        "dim_customers": lambda: G.dim_customers(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
        ),
        "dim_products": lambda: G.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "fact_sales": lambda: G.fact_sales(
            silver["crm_sales_details"], written("dim_products"), written("dim_customers")
        ),
        "report_customers": lambda: R.customer_report(
            written("fact_sales"), written("dim_customers"), as_of
        ),
    }
    return load_layer(wh, "gold", builders, batch, load_id)


def run_batch(wh: Warehouse, steps: Callable[[Batch], DataFrame], together: bool = False) -> DataFrame:
    batch = Batch(together=together)
    try:
        result = steps(batch)
        if together:
            wh.commit_together(batch)
    except LoadError:
        wh.close_batch(batch, "failed")
        raise
    wh.close_batch(batch, "succeeded")
    return result


def _counts_frame(spark: SparkSession, rows: list[tuple], with_layer: bool) -> DataFrame:
    schema = "layer string, table_name string, row_count bigint" if with_layer else "table_name string, row_count bigint"
    return spark.createDataFrame(rows, schema)


def store_feeds(wh: Warehouse, feeds: Mapping[str, DataFrame]) -> dict[str, int]:
    """Keep feed tables that are already typed as bronze tables; returns rows stored per table."""
    return run_batch(wh, lambda batch: load_layer(wh, "bronze", {n: (lambda n=n: feeds[n]) for n in feeds}, batch))


def load_bronze(spark: SparkSession, feed_paths: Mapping[str, str], wh: Warehouse) -> DataFrame:
    """Load the six CSV feeds into bronze under their fixed schemas.

    ``feed_paths`` maps each feed table name to its CSV file (or folder).  A
    row that breaks a feed's schema fails the load, naming the row; then no
    bronze table changes.  Returns rows loaded per table.
    """
    def steps(batch: Batch) -> DataFrame:
        counts = _bronze_layer(spark, feed_paths, wh, batch)
        return _counts_frame(spark, list(counts.items()), False)
    return run_batch(wh, steps)


def load_silver(
    spark: SparkSession,
    wh: Warehouse,
    as_of: str | dt.date = DEFAULT_AS_OF,
    bronze: Mapping[str, DataFrame] | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Cleanse the current bronze tables (or the given ones) into six silver tables.

    Every silver row carries one load timestamp shared by the whole run.
    Returns rows written per table.
    """
    def steps(batch: Batch) -> DataFrame:
        counts = _silver_layer(wh, as_of, bronze, batch, loaded_at)
        return _counts_frame(spark, list(counts.items()), False)
    return run_batch(wh, steps)


def publish_gold(
    spark: SparkSession,
    wh: Warehouse,
    as_of: str | dt.date = DEFAULT_AS_OF,
    silver: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Publish both dimensions, the fact and the customer report as one version.

    The dimensions are written first; the fact and the report are built from
    the written dimensions, so surrogate keys are materialised once and all
    four tables agree on them.  Returns rows written per table.
    """
    def steps(batch: Batch) -> DataFrame:
        counts = gold_layer(spark, wh, as_of, silver, batch)
        return _counts_frame(spark, list(counts.items()), False)
    return run_batch(wh, steps)


def warehouse_refresh(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    wh: Warehouse,
    as_of: str | dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Feeds to bronze to silver to gold, in order, as one audited batch.

    A failing layer stops the run: later layers are not written.  All tables
    are published by one commit at the end, so after a failure every table of
    every layer keeps its previous contents.  Returns the row count of
    every table written.
    """
    def steps(batch: Batch) -> DataFrame:
        rows = [("bronze", t, n) for t, n in _bronze_layer(spark, feed_paths, wh, batch).items()]
        rows += [("silver", t, n) for t, n in _silver_layer(wh, as_of, None, batch).items()]
        rows += [("gold", t, n) for t, n in gold_layer(spark, wh, as_of, None, batch).items()]
        return _counts_frame(spark, rows, True)
    return run_batch(wh, steps, together=True)


def load_audit(wh: Warehouse, batch_id: str | None = None) -> DataFrame:
    """Audit rows of one batch (the newest by default): layer, table, rows, error, timing."""
    audit = wh.audit()
    if batch_id is None:
        newest = wh.batches().agg(F.max_by("batch_id", "started_at")).first()[0]
        batch_id = newest
    return audit.filter(F.col("batch_id") == batch_id).select(
        "layer", "table_name", "rows_written", "error", "started_at", "seconds"
    )


def table_profile(wh: Warehouse) -> DataFrame:
    """Row count of every current table of the three layers.

    Counts read Parquet footers only; each table is one small aggregate,
    unioned into one result.
    """
    layers = {"bronze": FEEDS, "silver": S.SILVER_TABLES, "gold": GOLD_TABLES}
    out = None
    for layer, names in layers.items():
        for name in names:
            load_id = wh.current_load(layer, name)
            if load_id is None:
                continue
            counted = wh.read(layer, name, load_id).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
            out = counted if out is None else out.unionByName(counted)
    if out is None:
        return wh.spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    return out


def published_gold(wh: Warehouse) -> G.Gold:
    """The newest committed gold tables, ready for the analytics and reports.

    Row counts recorded by the load audit travel with the dimensions, so
    size-checked broadcasts need no counting pass.
    """
    load_id = wh.current_load("gold")
    if load_id is None:
        raise LoadError(f"no committed gold load under {wh.root}")
    counts = dict(
        wh.audit()
        .filter((F.col("load_id") == load_id) & F.col("error").isNull())
        .select("table_name", "rows_written")
        .collect()
    )
    cust = G.remember_rows(wh.read("gold", "dim_customers", load_id), counts["dim_customers"])
    prod = G.remember_rows(wh.read("gold", "dim_products", load_id), counts["dim_products"])
    return G.Gold(cust, prod, wh.read("gold", "fact_sales", load_id))


def store_sales_cells(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Store the finest cells of the sales cube over the published gold tables, and return them."""
    g = published_gold(wh)
    run_batch(wh, lambda batch: load_layer(wh, "cube", {"sales_cells": lambda: sales_cells(g.fact, g.products, g.customers)}, batch))
    return wh.read("cube", "sales_cells")


# ---- daily drops -----------------------------------------------------------


def load_drop_tables(wh: Warehouse, drop_lines: DataFrame, batch: Batch) -> dict[str, int]:
    """Append the files not taken in before to the bronze drop tables."""
    known = wh.read_all("bronze", "sales_drop_files", batch)
    new_files = D.first_deliveries(drop_lines).join(known.select("file_name"), "file_name", "left_anti")
    if new_files.isEmpty():
        return {}
    lines = drop_lines.join(G.broadcast_if_small(new_files.select("file_name")), "file_name", "left_semi")
    builders = {
        "sales_drops": lambda: D.ingest_sales_drops(lines),
        "sales_quarantine": lambda: D.quarantine_sales_lines(lines),
        "sales_drop_files": lambda: new_files,
    }
    return load_layer(wh, "bronze", builders, batch)


@dataclass
class Merge:
    """Cleansed lines of drop files that silver sales do not hold yet."""

    files: DataFrame  # file_name, file_time
    lines: DataFrame
    merged_before: DataFrame
    sales_load: str | None  # version of silver sales that they are to be merged into
    added: DataFrame  # rows that the lines bring to silver sales: of each order line those of its latest file
    restated: DataFrame  # order numbers of the lines that silver sales hold already
    contested: DataFrame  # order numbers with an order line in several of the files


def known_orders(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """The order numbers in both tables.

    Drop files mostly bring new orders.  The few known ones are looked up once,
    by order numbers alone, so that no later step has to shuffle all sales.
    """
    low, high = lines.agg(F.min("sls_ord_num"), F.max("sls_ord_num")).first()
    orders = lines.select("sls_ord_num").na.drop().distinct()
    return orders.join(sales.where(F.col("sls_ord_num").between(low, high)).select("sls_ord_num").distinct(), "sls_ord_num")


def contested_orders(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The orders with an order line (order number and product) that several files hold.

    Only these lines have to be compared between files.  Files are told apart
    by a number, so that one shuffle of the keys finds them.
    """
    numbered = G.broadcast_if_small(files.select("file_name", F.monotonically_increasing_id().alias("file")))
    keys = ["sls_ord_num", "sls_prd_key"]
    holders = lines.select("file_name", *keys).na.drop().join(numbered, "file_name").groupBy(*keys).agg(
        F.min("file").alias("first"), F.max("file").alias("last")
    )
    return holders.where("first != last").select("sls_ord_num").distinct()


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own, for steps that read it several times."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_merge(wh: Warehouse, batch: Batch) -> Merge | None:
    """What is left to merge, None if nothing is.

    The list of merged files counts only while it belongs to the current
    sales table: after a reload of silver all stored files are merged again.
    """
    sales_load = wh.current_load("silver", "crm_sales_details")
    if wh.current_load("silver", "sales_merged_files") == sales_load:
        merged_files = wh.read("silver", "sales_merged_files", sales_load)
    else:
        merged_files = wh.spark.createDataFrame([], DROP_SCHEMAS["sales_drop_files"])
    files = wh.read_all("bronze", "sales_drop_files", batch)
    new_files = files.select("*", F.regexp_extract("_metadata.file_path", "load_id=([^/]+)", 1).alias("load_id")).join(
        merged_files.select("file_name"), "file_name", "left_anti"
    )
    loads = {r.load_id for r in new_files.select("load_id").distinct().collect()}
    if not loads:
        return None
    new_files = new_files.drop("load_id")
    lines = D.cleansed_drop_lines(
        wh.read_all("bronze", "sales_drops", batch, loads).join(
            G.broadcast_if_small(new_files.select("file_name")), "file_name", "left_semi"
        )
    )
    contested = stored_once(contested_orders(lines, new_files), "merge-contested")
    compared = G.broadcast_if_small(contested)
    nothing = D.with_origin(wh.spark.createDataFrame([], lines.schema))
    latest = D.upsert_sales_corrections(nothing, lines.join(compared, "sls_ord_num", "left_semi"), new_files)
    added = lines.join(compared, "sls_ord_num", "left_anti").unionByName(latest)
    added = stored_once(added.select(*S.SALES_COLUMNS), "merge-added")
    restated = stored_once(known_orders(wh.read("silver", "crm_sales_details", sales_load), added), "merge-restated")
    return Merge(new_files, lines, merged_files, sales_load, added, restated, contested)


def merge_layer(wh: Warehouse, merge: Merge | None, batch: Batch, loaded_at: dt.datetime | None = None) -> dict[str, int]:
    """Merge the drop lines of an opened merge into silver sales; only files with restated lines are rewritten."""
    if merge is None:
        return {}
    batch.built_on["silver", "crm_sales_details"] = merge.sales_load
    load_id = new_load_id()
    added = merge.added.select("*", S.load_stamp(loaded_at))
    keys = merge.added.join(G.broadcast_if_small(merge.restated), "sls_ord_num", "left_semi")
    keys = keys.select("sls_ord_num", "sls_prd_key").na.drop().distinct()
    builders = {
        "crm_sales_details": lambda: wh.replace_rows("silver", "crm_sales_details", keys, added, load_id),
        "sales_merged_files": lambda: merge.merged_before.unionByName(merge.files),
    }
    return load_layer(wh, "silver", builders, batch, load_id)


def gold_follows_silver(wh: Warehouse) -> bool:
    """Whether gold was published after the last change of silver."""
    newest = dict(wh.commits().groupBy("layer").agg(F.max("committed_at")).collect())
    return "gold" in newest and "silver" in newest and newest["gold"] >= newest["silver"]


def merged_orders(wh: Warehouse, merge: Merge, batch: Batch) -> DataFrame:
    """Silver sales lines, after the merge, of all orders in the merged files."""
    sales = wh.tables("silver", ["crm_sales_details"], batch)["crm_sales_details"].select(*S.SALES_COLUMNS)
    restated = G.broadcast_if_small(merge.restated)
    return sales.join(restated, "sls_ord_num", "left_semi").unionByName(merge.added.join(restated, "sls_ord_num", "left_anti"))


def changed_gold_layer(
    wh: Warehouse, as_of: str | dt.date, orders: DataFrame, lines: DataFrame, batch: Batch, unkeyed: bool = False
) -> dict[str, int]:
    """Publish gold after a change of silver sales, with the dimensions as they are.

    The facts of ``orders`` (``sls_ord_num``), and with ``unkeyed`` those
    without an order number, make way for those of the silver sales ``lines``.
    """
    gold = published_gold(wh)
    batch.built_on["gold", "fact_sales"] = wh.current_load("gold")
    load_id = new_load_id()
    facts = G.fact_sales(lines, gold.products, gold.customers)
    orders = orders.select(F.col("sls_ord_num").alias("order_number"))

    def shared(name: str) -> int:
        table = wh.read("gold", name)
        wh.share("gold", name, load_id, files_of(table))
        return table.count()

    def report() -> DataFrame:
        fact = wh.read("gold", "fact_sales", load_id)
        if not G.row_count_at_most(lines, G.BROADCAST_MAX_ROWS):
            return R.customer_report(fact, gold.customers, as_of)
        # Few lines: only their customers, before and after, are measured again.
        replaced = gold.fact.join(G.broadcast_if_small(orders), "order_number", "left_semi")
        if unkeyed:
            replaced = replaced.unionByName(gold.fact.where("order_number is null"))
        buyers = replaced.select("customer_key").union(facts.select("customer_key")).select(F.col("customer_key").alias("buyer")).distinct()
        buyers = G.broadcast_if_small(stored_once(buyers, "changed-customers"))
        same = F.col("customer_key").eqNullSafe(F.col("buyer"))
        measured = R.customer_measures(fact.join(buyers, same, "left_semi"))
        others = wh.read("gold", "report_customers").join(buyers, same, "left_anti").select(*measured.columns)
        return R.report_of_measures(others.unionByName(measured), gold.customers, as_of)

    builders = {
        "dim_customers": lambda: shared("dim_customers"),
        "dim_products": lambda: shared("dim_products"),
        "fact_sales": lambda: wh.replace_rows("gold", "fact_sales", orders, facts, load_id, unkeyed),
        "report_customers": report,
    }
    return load_layer(wh, "gold", builders, batch, load_id)


def load_drops(spark: SparkSession, wh: Warehouse, drop_lines: DataFrame) -> DataFrame:
    """Append new drop files to bronze: typed lines, quarantined lines and the list of files.

    A file name taken in before is skipped.  Read the tables with
    ``wh.read_all``.  Returns rows written per table, none if no file is new.
    """
    return run_batch(wh, lambda batch: _counts_frame(spark, list(load_drop_tables(wh, drop_lines, batch).items()), False))


def load_sales(spark: SparkSession, wh: Warehouse, sales: DataFrame) -> DataFrame:
    """Cleanse raw sales lines into the silver sales table; other tables stay."""
    builders = {"crm_sales_details": lambda: S.silver_sales(sales)}
    return run_batch(wh, lambda batch: _counts_frame(spark, list(load_layer(wh, "silver", builders, batch).items()), False))


def merge_sales_corrections(
    spark: SparkSession,
    wh: Warehouse,
    drop_lines: DataFrame,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Take in new drop files and merge their valid lines into the stored silver sales.

    Lines are merged on (order number, product key): the latest file's rows
    replace a key's rows, other keys stay, lines without a full key are
    appended.  Bronze drops, silver sales and the list of merged files are
    published by one commit, so repeating a source changes nothing and a
    failure changes nothing.  After a reload of silver the next merge brings
    all corrections back.  Returns rows written per table.
    """
    def steps(batch: Batch) -> DataFrame:
        counts = load_drop_tables(wh, drop_lines, batch)
        counts |= merge_layer(wh, open_merge(wh, batch), batch, loaded_at)
        return _counts_frame(spark, list(counts.items()), False)
    return run_batch(wh, steps, together=True)


def _monthly_lines(fact: DataFrame, when: str) -> DataFrame:
    return fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias(f"lines_{when}"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias(f"sales_{when}")
    )


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines and sales per order month of two versions of the fact; a month missing in one has 0 there."""
    both = _monthly_lines(before, "before").unionByName(_monthly_lines(after, "after"), allowMissingColumns=True)
    measures = ["lines_before", "lines_after", "sales_before", "sales_after"]
    return both.groupBy("order_month").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def daily_update(
    spark: SparkSession, wh: Warehouse, drop_lines: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Bring a published warehouse up to date with new drop files, bronze to gold.

    All tables are published by one commit, and files taken in before change
    nothing.  Sales and facts are rewritten only in the files that hold
    restated orders; if silver was reloaded since gold was published, gold is
    built anew.  Returns lines and sales per order month before and after.
    """
    before = wh.read("gold", "fact_sales")

    def steps(batch: Batch) -> DataFrame:
        load_drop_tables(wh, drop_lines, batch)
        after = before
        merge, in_step = open_merge(wh, batch), gold_follows_silver(wh)
        if merge_layer(wh, merge, batch):
            if in_step:
                changed_gold_layer(wh, as_of, merge.restated, merged_orders(wh, merge, batch), batch)
            else:
                gold_layer(spark, wh, as_of, None, batch)
            after = wh.tables("gold", ["fact_sales"], batch)["fact_sales"]
        return monthly_changes(before, after)

    return run_batch(wh, steps, together=True)


# ---- quality ---------------------------------------------------------------


def run_quality_checks(
    spark: SparkSession, wh: Warehouse, raw: Mapping[str, DataFrame], as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Run every quality check over the raw feeds and the current warehouse tables.

    The offending rows of each check stay in the warehouse as a table of
    layer ``quality`` under the check's name.  Returns the number of
    violations per check.
    """
    silver = wh.tables("silver", S.SILVER_TABLES)
    gold = wh.tables("gold", GOLD_TABLES)
    cust, prod, fact = gold["dim_customers"], gold["dim_products"], gold["fact_sales"]
    names = ["cst_key", "cst_firstname", "cst_lastname"]
    checks = {
        "check_customer_ids": lambda: Q.check_repeated_keys(raw["crm_cust_info"], "cst_id"),
        "check_product_ids": lambda: Q.check_repeated_keys(raw["crm_prd_info"], "prd_id"),
        "check_whitespace": lambda: Q.check_leading_spaces(raw["crm_cust_info"], names),
        "check_category_whitespace": lambda: Q.check_leading_spaces(raw["erp_px_cat_g1v2"], ["cat", "subcat", "maintenance"]),
        "check_negative_cost": lambda: Q.check_negative_cost(silver["crm_prd_info"]),
        "check_validity_order": lambda: Q.check_validity_order(silver["crm_prd_info"]),
        "check_int_dates": lambda: Q.check_int_dates(raw["crm_sales_details"]),
        "check_order_dates": lambda: Q.check_order_dates(silver["crm_sales_details"]),
        "check_sales_consistency": lambda: Q.check_sales_consistency(silver["crm_sales_details"]),
        "check_birthdates": lambda: Q.check_birthdates(silver["erp_cust_az12"], as_of),
        "check_surrogate_keys": lambda: Q.check_surrogate_keys(
            {"dim_customers": (cust, "customer_key"), "dim_products": (prod, "product_key")}
        ),
        "check_fact_orphans": lambda: Q.check_fact_orphans(fact),
        "check_natural_key_fanout": lambda: Q.check_natural_key_fanout(cust, prod),
    }

    def steps(batch: Batch) -> DataFrame:
        found = load_layer(wh, "quality", checks, batch)
        rows = [(name, n, n == 0) for name, n in found.items()]
        return spark.createDataFrame(rows, "check_name string, violations bigint, passed boolean")

    return run_batch(wh, steps)
