"""Gold layer: dense surrogate keys, the two dimensions and the sales fact.

Also the link checks between feeds (orphans and semi-joins) that share the
dimensions' join rules: text keys match ignoring case and trailing spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.functions.expressions import decode_code, match_key
from salesstrata.operators.cleanse import (
    PRODUCT_LINE_CODES,
    fill_missing_cost,
    split_product_key,
)
from salesstrata.operators.windows import running_by_key
from salesstrata.session import job_dir

# Largest row count of a table joined by broadcast.  Above it the join
# shuffles both sides and adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000

# Bits of monotonically_increasing_id() that hold the row position within
# its partition; the partition index sits above them.
_ROW_BITS = 33


def remember_rows(df: DataFrame, rows: int) -> DataFrame:
    """Record a known exact row count on a DataFrame object for later size checks."""
    df._known_rows = rows
    return df


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting at most ``max_rows + 1``."""
    known = getattr(df, "_known_rows", None)
    if known is None:
        known = df.limit(max_rows + 1).count()
        df._known_rows = known if known <= max_rows else None
        return known <= max_rows
    return known <= max_rows


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, sized_by: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The size is checked, not assumed: an exact (capped) count, or the known
    count of ``sized_by`` when ``df`` is a projection of it.  Callers pass
    materialised or small tables, for which the check is cheap.
    """
    base = sized_by if sized_by is not None else df
    return F.broadcast(df) if row_count_at_most(base, max_rows) else df


def dense_keys(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Prepend ``name``: 1..N without gaps in the global ``order``.

    Rows tied on ``order`` take consecutive keys in any order.  The rows are
    range-partitioned on the order, sorted within each partition and tagged
    with ``monotonically_increasing_id`` (partition index in the high bits,
    position in the low bits), then written once to the shared folder: range
    bounds are sampled, so the layout must be fixed before it is counted.
    Without a number of ``partitions``, adaptive execution merges small ones.
    Key offsets, one row per partition, are joined by broadcast.  No step
    gathers the rows in one task, and no step reads them twice before the write.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"keys-{name}")
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    (
        ranges
        .sortWithinPartitions(*order)
        .withColumn("__rid", F.monotonically_increasing_id())
        .write.mode("errorifexists")
        .parquet(path)
    )
    laid_out = spark.read.parquet(path)
    part = F.shiftright(F.col("__rid"), _ROW_BITS)
    counts = dict(
        laid_out.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets: list[tuple[int, int]] = []
    running = 0
    for p in sorted(counts):
        offsets.append((p, running))
        running += counts[p]
    starts = F.broadcast(spark.createDataFrame(offsets, "__part bigint, __offset bigint"))
    position = F.col("__rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    keyed = laid_out.join(starts, part == F.col("__part")).select(
        (F.col("__offset") + position + F.lit(1)).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
    return remember_rows(keyed, running)


def reconcile_gender_expr(crm: Column | str, erp: Column | str) -> Column:
    """CRM gender unless ``N/A``; then the ERP gender; then ``N/A``."""
    crm = F.col(crm) if isinstance(crm, str) else crm
    erp = F.col(erp) if isinstance(erp, str) else erp
    return F.when(crm != F.lit("N/A"), crm).otherwise(F.coalesce(erp, F.lit("N/A")))


def _customers_enriched(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    c = cust.select("*", match_key("cst_key").alias("__ckey"))
    a = demo.select(
        match_key("cid").alias("__akey"), F.col("bdate").alias("__bdate"), F.col("gen").alias("__gen")
    )
    l = loc.select(match_key("cid").alias("__lkey"), F.col("cntry").alias("__cntry"))
    return c.join(a, F.col("__ckey") == F.col("__akey"), "left").join(
        l, F.col("__ckey") == F.col("__lkey"), "left"
    )


def reconcile_gender(cust: DataFrame, demo: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, kept gender) over customers and demographics."""
    c = cust.select("cst_gndr", match_key("cst_key").alias("__ckey"))
    a = demo.select(match_key("cid").alias("__akey"), "gen")
    joined = c.join(a, F.col("__ckey") == F.col("__akey"), "left")
    return joined.select(
        F.col("cst_gndr").alias("crm_gender"),
        F.col("gen").alias("erp_gender"),
        reconcile_gender_expr("cst_gndr", "gen").alias("new_gen"),
    ).distinct()


def customer_rows(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """The customer dimension's rows without surrogate keys, enough for counts and breakdowns."""
    return _customers_enriched(cust, demo, loc).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("__cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        reconcile_gender_expr("cst_gndr", "__gen").alias("gender"),
        F.col("__bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N in customer id order, numbered after the joins."""
    rows = customer_rows(cust, demo, loc)
    # Ties on customer_id are broken on the remaining columns, so a rebuild
    # from the same silver rows hands out the same keys.
    return dense_keys(rows, [F.col(c).asc_nulls_first() for c in rows.columns], "customer_key")


def product_rows(prod: DataFrame, cat: DataFrame) -> DataFrame:
    """The product dimension's rows without surrogate keys: current versions with category."""
    current = prod.filter(F.col("prd_end_dt").isNull()).select(
        "*", match_key("cat_id").alias("__pkey")
    )
    cats = broadcast_if_small(
        cat.select(
            match_key("id").alias("__ckey"),
            F.col("cat").alias("__cat"),
            F.col("subcat").alias("__subcat"),
            F.col("maintenance").alias("__maint"),
        )
    )
    return current.join(cats, F.col("__pkey") == F.col("__ckey"), "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("__cat").alias("category"),
        F.col("__subcat").alias("subcategory"),
        F.col("__maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Product dimension: current versions with category, keyed by (start, number)."""
    rows = product_rows(prod, cat)
    # Order by start date, then product number; the remaining columns only
    # break ties, so a rebuild from the same silver rows hands out the same keys.
    order = ["start_date", "product_number"] + [
        c for c in rows.columns if c not in ("start_date", "product_number")
    ]
    return dense_keys(rows, [F.col(c).asc_nulls_first() for c in order], "product_key")


FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


def fact_sales(sales: DataFrame, prod: DataFrame, cust: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Sales lines with surrogate keys; unmatched lines keep NULL keys.

    ``extra`` names further columns of ``sales`` to carry along.

    Each dimension is broadcast when its checked size allows; otherwise the
    join shuffles and adaptive execution splits hot keys (one product can
    carry a large share of the lines, and all unmatched lines share NULL).
    """
    p = broadcast_if_small(
        prod.select(match_key("product_number").alias("__pnum"), F.col("product_key")), sized_by=prod
    )
    c = broadcast_if_small(
        cust.select(F.col("customer_id").alias("__cid"), F.col("customer_key")), sized_by=cust
    )
    s = sales.select("*", match_key("sls_prd_key").alias("__skey"))
    joined = s.join(p, F.col("__skey") == F.col("__pnum"), "left").join(
        c, F.col("sls_cust_id") == F.col("__cid"), "left"
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *extra,
    )


def _distinct_keys(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Distinct non-NULL join forms of a key column (pre-aggregated before shuffling)."""
    return df.select(match_key(col).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def products_with_sales(raw_prod: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Raw product versions whose product number occurs in the sales feed."""
    cat_id, product_number = split_product_key("prd_key")
    prod = raw_prod.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        F.col("prd_key").alias("raw_prd_key"),
        cat_id.alias("cat_id"),
        product_number.alias("prd_key"),
        F.col("prd_nm"),
        fill_missing_cost("prd_cost").cast("int").alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("prd_end_dt").cast("date").alias("prd_end_dt"),
    )
    keys = _distinct_keys(raw_sales, "sls_prd_key", "__skey")
    return prod.join(keys, match_key(F.col("prd_key")) == F.col("__skey"), "left_semi")


def _anti(left: DataFrame, keys: DataFrame, cond: Column, right: DataFrame, right_key: str,
          null_aware: bool) -> DataFrame:
    """Rows of ``left`` matching no key; with ``null_aware``, none if a key is NULL.

    ``null_aware`` reproduces SQL ``NOT IN`` over a subquery, which returns
    nothing once the subquery holds a NULL.  The NULL test reads at most one row.
    """
    out = left.join(keys, cond, "left_anti")
    if null_aware and not right.filter(F.col(right_key).isNull()).limit(1).isEmpty():
        return out.limit(0)
    return out


def products_without_category(raw_prod: DataFrame, cat: DataFrame, null_aware: bool = False) -> DataFrame:
    """Raw product versions whose derived category id is not in the category feed."""
    cat_id, _ = split_product_key("prd_key")
    prod = raw_prod.select(
        F.col("prd_id").cast("bigint").alias("prd_id"), F.col("prd_key"), cat_id.alias("cat_id")
    )
    keys = broadcast_if_small(_distinct_keys(cat, "id", "__ckey"))
    return _anti(prod, keys, match_key(F.col("cat_id")) == F.col("__ckey"), cat, "id", null_aware)


def sales_without_product(sales: DataFrame, prod: DataFrame, null_aware: bool = False) -> DataFrame:
    """Cleansed sales lines whose product number matches no cleansed product version."""
    keys = broadcast_if_small(_distinct_keys(prod, "prd_key", "__pkey"))
    cond = match_key(F.col("sls_prd_key")) == F.col("__pkey")
    return _anti(sales, keys, cond, prod, "prd_key", null_aware).drop("dwh_create_date")


def locations_without_customer(loc: DataFrame, cust: DataFrame, null_aware: bool = False) -> DataFrame:
    """Cleansed location rows whose id matches no cleansed customer key."""
    keys = _distinct_keys(cust, "cst_key", "__ckey")
    cond = match_key(F.col("cid")) == F.col("__ckey")
    return _anti(loc, keys, cond, cust, "cst_key", null_aware).select("cid", "cntry")


def sales_with_product_version(
    sales: DataFrame, prod: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Each sales line with the product version valid on its order date.

    An equi-join on the product number plus a range condition on the
    validity dates; lines without a dated match keep one row of NULLs.
    ``extra`` names further sales columns to carry along.
    """
    versions = broadcast_if_small(
        prod.select(
            match_key("prd_key").alias("__pkey"),
            F.col("prd_id"),
            F.col("cat_id"),
            F.col("prd_cost"),
            F.col("prd_start_dt").alias("__start"),
            F.col("prd_end_dt").alias("__end"),
        )
    )
    s = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity",
        match_key("sls_prd_key").alias("__skey"),
    )
    cond = (
        (F.col("__skey") == F.col("__pkey"))
        & (F.col("__start") <= F.col("sls_order_dt"))
        & (F.col("__end").isNull() | (F.col("sls_order_dt") <= F.col("__end")))
    )
    return s.join(versions, cond, "left").select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", *extra, "prd_id", "cat_id", "prd_cost"
    )


def sales_with_customer_version(sales: DataFrame, cust: DataFrame) -> DataFrame:
    """Each cleansed sales line with the raw customer version in force on its order date.

    Lines and versions are put in one order by customer and day, in which each
    line takes the latest version before it, so that no customer's lines have
    to meet in one task.  Lines without a date or customer id, or older than
    every version, keep NULLs; of versions created on one day one whole row counts.
    """
    version = F.struct("cst_create_date", "cst_lastname", "cst_marital_status", "cst_gndr")
    columns = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales"]
    lines, placed = sales.select(*columns), F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()
    versions = cust.na.drop(subset=["cst_id", "cst_create_date"]).select(
        F.col("cst_id").cast("bigint").alias("sls_cust_id"), F.col("cst_create_date").cast("date").alias("sls_order_dt"),
        version.alias("version"), F.lit(True).alias("is_version"),
    )
    both = lines.where(placed).unionByName(versions, allowMissingColumns=True)
    dated = running_by_key(both, "sls_cust_id", "sls_order_dt", "version", "in_force", F.max, F.greatest)
    found = dated.where("is_version is null").select(*columns, "in_force.*")
    return found.unionByName(lines.where(~placed), allowMissingColumns=True)


class Gold:
    """The published star schema: both dimensions and the fact built against them."""

    def __init__(self, customers: DataFrame, products: DataFrame, fact: DataFrame):
        self.customers = customers
        self.products = products
        self.fact = fact


def build_gold(silver: dict[str, DataFrame]) -> Gold:
    """Dimensions with materialised keys, and the fact joined to exactly those keys."""
    cust = dim_customers(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
    )
    prod = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], prod, cust)
    return Gold(cust, prod, fact)


