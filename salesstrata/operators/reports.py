"""Segmentation and reports at customer and product grain.

Per-customer and per-product measures are aggregated from the fact before
any dimension is attached, so the joins see one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstrata import DEFAULT_AS_OF
from salesstrata.functions.expressions import concat_text, idiv, match_key, month_diff, year_diff
from salesstrata.operators.cleanse import as_date
from salesstrata.operators.gold import broadcast_if_small

# Cost bands of the product segmentation: (upper bound inclusive, label); the
# last label takes everything else, NULL included.
COST_RANGES = ((99, "Below 100"), (500, "100-500"), (1000, "500-1000"))
COST_RANGE_OTHER = "Above 1000"

# Spending segmentation: a lifespan of at least 12 months and spend above 5000
# is VIP, at most 5000 Regular; everything else New.
SEGMENT_MIN_MONTHS = 12
SEGMENT_VIP_SPEND = 5000

# Age bands of the customer report: (upper bound exclusive, label).
AGE_GROUPS = ((20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49"))
AGE_GROUP_OTHER = "50 and above"

# Most sales lines, on average, that one task tells apart by order and product.
LINES_PER_TASK = 2_000_000


def cost_range(cost: Column) -> Column:
    expr = None
    for bound, label in COST_RANGES:
        cond = cost <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(COST_RANGE_OTHER)


def spending_segment(lifespan: Column, spending: Column) -> Column:
    seasoned = lifespan >= SEGMENT_MIN_MONTHS
    return (
        F.when(seasoned & (spending > SEGMENT_VIP_SPEND), "VIP")
        .when(seasoned & (spending <= SEGMENT_VIP_SPEND), "Regular")
        .otherwise("New")
    )


def age_group(age: Column, unknown_label: str = AGE_GROUP_OTHER) -> Column:
    expr = None
    for bound, label in AGE_GROUPS:
        cond = age < bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(age.isNull(), unknown_label).otherwise(expr.otherwise(AGE_GROUP_OTHER))


def product_cost_segments(prod: DataFrame) -> DataFrame:
    return prod.groupBy(cost_range(F.col("cost")).alias("cost_range")).agg(
        F.count(F.lit(1)).alias("total_products")
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per spending segment over all fact lines, dated or not."""
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        month_diff(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    return per_customer.groupBy(
        spending_segment(F.col("lifespan"), F.col("spending")).alias("customer_segment")
    ).agg(F.count("customer_key").alias("total_customers"))


def customer_measures(fact: DataFrame) -> DataFrame:
    """Orders, products, sales, last order date and lifespan per customer with a dated sale.

    Orders and products are told apart in two narrow steps: two distinct counts
    in one aggregation would hold each line three times in a task's memory.
    """
    dated = fact.filter(F.col("order_date").isNotNull())
    orders = dated.groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    products = dated.select("customer_key", "product_key").distinct()
    parts = orders.select(
        "customer_key", F.col("order_number").isNotNull().cast("int").alias("orders"), F.lit(0).alias("products"), "sales", "first", "last"
    ).unionByName(
        products.select("customer_key", F.lit(0).alias("orders"), F.col("product_key").isNotNull().cast("int").alias("products")),
        allowMissingColumns=True,
    )
    return parts.groupBy("customer_key").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("sales").cast("bigint").alias("total_sales"),
        F.sum("products").alias("total_products"),
        month_diff(F.min("first"), F.max("last")).alias("lifespan"),
        F.max("last").alias("last_order_date"),
    )


def customer_report(
    fact: DataFrame,
    cust: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    name_sep: str = "",
    unknown_age_label: str = AGE_GROUP_OTHER,
) -> DataFrame:
    """One row per customer with a dated sale, plus one for all unmatched lines.

    ``name_sep`` puts a separator between first and last name (none by
    default); ``unknown_age_label`` is the age group of customers without a
    birth date (by default the oldest group).
    """
    return report_of_measures(customer_measures(fact), cust, as_of, name_sep, unknown_age_label)


def report_of_measures(
    per_customer: DataFrame,
    cust: DataFrame,
    as_of: str | dt.date = DEFAULT_AS_OF,
    name_sep: str = "",
    unknown_age_label: str = AGE_GROUP_OTHER,
) -> DataFrame:
    """The customer report from the measures of ``customer_measures``."""
    today = as_date(as_of)
    d = broadcast_if_small(
        cust.select(
            F.col("customer_key").alias("__ck"),
            "customer_number",
            "first_name",
            "last_name",
            "birthdate",
        ),
        sized_by=cust,
    )
    rows = per_customer.join(d, F.col("customer_key") == F.col("__ck"), "left")
    name = (
        concat_text("first_name", "last_name")
        if not name_sep
        else F.concat_ws(name_sep, "first_name", "last_name")
    )
    age = year_diff(F.col("birthdate"), today)
    out = rows.select(
        "customer_key",
        "customer_number",
        name.alias("customer_name"),
        age.alias("age"),
        "last_order_date",
        month_diff(F.col("last_order_date"), today).alias("recency"),
        "total_orders",
        "total_sales",
        "total_products",
        "lifespan",
    )
    return out.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_group(F.col("age"), unknown_age_label).alias("age_group"),
        spending_segment(F.col("lifespan"), F.col("total_sales")).alias("customer_segment"),
        "last_order_date",
        "recency",
        "total_orders",
        "total_sales",
        "total_products",
        "lifespan",
        F.when(F.col("total_orders") == 0, F.lit(0))
        .otherwise(idiv("total_sales", "total_orders"))
        .cast("bigint")
        .alias("avg_order_value"),
        F.when(F.col("lifespan") == 0, F.col("total_sales"))
        .otherwise(idiv("total_sales", "lifespan"))
        .cast("bigint")
        .alias("avg_monthly_spends"),
    )


def report_by_age_group(report: DataFrame) -> DataFrame:
    return report.groupBy("age_group").agg(
        F.count("customer_number").alias("total_customers"),
        F.sum("total_sales").cast("bigint").alias("total_sales"),
    )


def report_by_segment(report: DataFrame) -> DataFrame:
    return report.groupBy("customer_segment").agg(
        F.count("customer_number").alias("total_customers"),
        F.sum("total_sales").cast("bigint").alias("total_sales"),
    )


def monthly_sales_by_segment(fact: DataFrame, report: DataFrame, cust: DataFrame | None = None) -> DataFrame:
    """Monthly sales per customer segment, segments taken from the customer report.

    Lines are first summed per (customer, month); a customer counts once per
    month there, so the distinct-customer count becomes a plain count after
    the segment lookup, which joins customer-months instead of sales lines.
    The report has at most one row per customer of ``cust``, whose known size
    saves running the report once more to count it.
    """
    per_cust_month = (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("customer_key", F.trunc("order_date", "month").alias("order_date"))
        .agg(F.sum("sales_amount").alias("__s"), F.sum("quantity").alias("__q"))
    )
    seg = broadcast_if_small(report.select(F.col("customer_key").alias("__ck"), "customer_segment"), sized_by=cust)
    joined = per_cust_month.join(seg, F.col("customer_key").eqNullSafe(F.col("__ck")), "left")
    return joined.groupBy("order_date", "customer_segment").agg(
        F.sum("__s").cast("bigint").alias("total_sales"),
        F.count("customer_key").alias("total_customers"),
        F.sum("__q").cast("bigint").alias("total_quantity"),
    )


# Product segmentation by lifetime sales: (lower bound inclusive, label).
PRODUCT_SEGMENTS = ((50000, "High-Performer"), (10000, "Mid-Range"))
PRODUCT_SEGMENT_OTHER = "Low-Performer"


def product_segment(total_sales: Column) -> Column:
    expr = None
    for bound, label in PRODUCT_SEGMENTS:
        cond = total_sales >= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(PRODUCT_SEGMENT_OTHER)


def product_report(
    sales: DataFrame, prod: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """One row per current product with a dated sale, plus one for unmatched lines.

    ``sales`` are cleansed sales lines and ``prod`` the product dimension; a
    line belongs to every current product with its product number.  Measures:
    distinct orders and customers, sales, units, last sale and its recency in
    months, lifespan in months between first and last sale, a performance
    segment by lifetime sales, and integer averages per unit, per order and
    per month (whole sales when the lifespan is 0).
    """
    today = as_date(as_of)
    keys = broadcast_if_small(
        prod.select(match_key("product_number").alias("__pnum"), F.col("product_key")), sized_by=prod
    )
    lines = sales.filter(F.col("sls_order_dt").isNotNull()).select(
        "sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity",
        match_key("sls_prd_key").alias("__skey"),
    )
    keyed = lines.join(keys, F.col("__skey") == F.col("__pnum"), "left")
    per_product = keyed.groupBy("product_key").agg(
        F.count_distinct("sls_ord_num").alias("total_orders"),
        F.count_distinct("sls_cust_id").alias("total_customers"),
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        F.min("sls_order_dt").alias("__first"),
        F.max("sls_order_dt").alias("last_sale_date"),
    )
    d = broadcast_if_small(
        prod.select(
            F.col("product_key").alias("__pk"), "product_number", "product_name",
            "category", "subcategory", "cost",
        ),
        sized_by=prod,
    )
    rows = per_product.join(d, F.col("product_key") == F.col("__pk"), "left")
    lifespan = month_diff("__first", "last_sale_date")
    return rows.select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        month_diff(F.col("last_sale_date"), today).alias("recency_in_months"),
        product_segment(F.col("total_sales")).alias("product_segment"),
        lifespan.alias("lifespan"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        idiv("total_sales", "total_quantity").cast("bigint").alias("avg_selling_price"),
        F.when(F.col("total_orders") == 0, F.lit(0))
        .otherwise(idiv("total_sales", "total_orders"))
        .cast("bigint")
        .alias("avg_order_revenue"),
        F.when(lifespan == 0, F.col("total_sales"))
        .otherwise(idiv("total_sales", lifespan))
        .cast("bigint")
        .alias("avg_monthly_revenue"),
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohort retention of ordering customers.

    A customer's cohort is the month of their first dated order.  For each
    (cohort month, months since) pair: active customers (who ordered in that
    month), the cohort's size, and the active share.  Lines are first reduced
    to one row per (customer, month), so the cohort window sees at most one
    row per month a customer ordered in.
    """
    months = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )
    by_customer = Window.partitionBy("customer_key")
    tagged = months.select(
        "customer_key", "order_month", F.min("order_month").over(by_customer).alias("cohort_month")
    )
    active = tagged.groupBy(
        "cohort_month", month_diff("cohort_month", "order_month").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(sizes)
    return active.select(
        "cohort_month",
        "months_since",
        "active_customers",
        size.alias("cohort_size"),
        (F.col("active_customers") / size).alias("retention_rate"),
    )


def order_basket_sizes(sales: DataFrame) -> DataFrame:
    """How many orders hold each number of distinct products.

    Products are the non-NULL product numbers of cleansed sales lines,
    compared ignoring case and trailing spaces; lines without an order number
    are left out.  Nearly every line is an order and product of its own, so the
    lines are dealt out in parts of bounded size before they are told apart: a
    task's memory stays the same however large the table is.  A hot order costs
    one row per product in the per-order count.
    """
    parts = max(sales.count() // LINES_PER_TASK + 1, sales.sparkSession.sparkContext.defaultParallelism)
    lines = sales.filter(F.col("sls_ord_num").isNotNull()).select("sls_ord_num", match_key("sls_prd_key").alias("product"))
    products = lines.repartition(parts, "sls_ord_num", "product").distinct()
    per_order = products.repartition(parts, "sls_ord_num").groupBy("sls_ord_num").agg(F.count("product").alias("basket_size"))
    return per_order.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def customer_vip_date(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """The first order date on which each customer meets the VIP rule, and the spending up to then.

    Sales are summed per customer and day first, so the running total of a
    customer covers a row per calendar day at most, however many lines there are.
    """
    days = fact.na.drop(subset=["customer_key", "order_date"]).groupBy("customer_key", "order_date").agg(
        F.sum(F.coalesce("sales_amount", F.lit(0))).alias("day_sales")
    )
    so_far = Window.partitionBy("customer_key").orderBy("order_date")
    running = days.select(
        "customer_key", "order_date", F.sum("day_sales").over(so_far).alias("spending"), F.min("order_date").over(so_far).alias("first")
    )
    vip = spending_segment(month_diff("first", "order_date"), F.col("spending")) == "VIP"
    firsts = running.where(vip).groupBy("customer_key").agg(
        F.min("order_date").alias("vip_date"), F.min_by("spending", "order_date").cast("bigint").alias("spending")
    )
    ids = broadcast_if_small(cust.select("customer_key", "customer_id"), sized_by=cust)
    return firsts.join(ids, "customer_key", "left").select("customer_key", "customer_id", "vip_date", "spending")
