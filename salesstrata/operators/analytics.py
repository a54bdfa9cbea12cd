"""Exploration, KPIs, breakdowns, rankings and trends over the star schema.

Measures over the fact are first aggregated per surrogate key, with map-side
partial aggregation, and only then joined to a dimension for its attributes.
The join therefore sees one row per key instead of one per sales line, and a
hot key (one product or the unmatched NULL group) never reaches a single task
unaggregated.  Unpartitioned windows only ever run over aggregated rows (one
per year, month, category or top-k candidate).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstrata import DEFAULT_AS_OF
from salesstrata.functions.expressions import iavg, idiv, match_key, percent_text, year_diff
from salesstrata.operators.cleanse import as_date
from salesstrata.operators.gold import broadcast_if_small, dense_keys


def _by_key(fact: DataFrame, key: str, *aggs: Column) -> DataFrame:
    return fact.groupBy(key).agg(*aggs)


def _attach(agg: DataFrame, dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    """Left-join a per-key aggregate to dimension attributes (NULL key keeps NULLs)."""
    d = broadcast_if_small(dim.select(F.col(key).alias("__dkey"), *attrs), sized_by=dim)
    return agg.join(d, F.col(key) == F.col("__dkey"), "left").drop("__dkey")


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def single_row(*parts: tuple[DataFrame, list[str]]) -> DataFrame:
    """Combine single-row aggregates side by side without a cross join.

    Each part is a one-row DataFrame and the names of its columns; the parts
    are unioned as (name, value) pairs and folded back into one row.
    """
    pairs = None
    names: list[str] = []
    for df, cols in parts:
        stacked = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("bigint").alias("v")) for c in cols])
            ).alias("p")
        ).select("p.n", "p.v")
        pairs = stacked if pairs is None else pairs.unionByName(stacked)
        names.extend(cols)
    return pairs.agg(*[F.max(F.when(F.col("n") == c, F.col("v"))).alias(c) for c in names])


# ---- exploration -----------------------------------------------------------


def distinct_countries(cust: DataFrame) -> DataFrame:
    return cust.select("country").distinct()


def product_hierarchy(prod: DataFrame) -> DataFrame:
    return prod.select("category", "subcategory", "product_name").distinct()


def order_date_range(fact: DataFrame) -> DataFrame:
    r = fact.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    )
    return r.select(
        "first_order_date",
        "last_order_date",
        year_diff("first_order_date", "last_order_date").alias("order_year_range"),
    )


def customer_age_range(cust: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    r = cust.agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    )
    today = as_date(as_of)
    return r.select(
        "oldest_birthdate",
        year_diff("oldest_birthdate", today).alias("oldest_age"),
        "youngest_birthdate",
        year_diff("youngest_birthdate", today).alias("youngest_age"),
    )


# ---- headline measures -----------------------------------------------------


def sales_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        iavg("price").cast("bigint").alias("avg_price"),
    )


def order_counts(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count("order_number").alias("total_orders"),
        F.count_distinct("order_number").alias("total_distinct_orders"),
    )


def dimension_counts(prod: DataFrame, cust: DataFrame) -> DataFrame:
    return single_row(
        (prod.agg(F.count("product_name").alias("total_product")), ["total_product"]),
        (cust.agg(F.count(F.lit(1)).alias("total_customer")), ["total_customer"]),
    )


def ordering_customers(fact: DataFrame, distinct: bool = False) -> DataFrame:
    """Fact lines with a known customer (lines, by default); ``distinct`` counts customers."""
    measure = F.count_distinct("customer_key") if distinct else F.count("customer_key")
    return fact.agg(measure.alias("total_customers_placed_order"))


# Labels of the KPI summary, in report order.
KPI_LABELS = (
    "Total Sales",
    "Total quantity",
    "Average Price",
    "Total no. of Orders",
    "Total no. of Products",
    "Total no. of Customers",
)


def kpi_summary(fact: DataFrame, prod: DataFrame, cust: DataFrame) -> DataFrame:
    """Six (measure_name, measure_value) rows: one aggregate per table, then unpivoted."""
    f = fact.agg(
        F.sum("sales_amount").cast("bigint").alias("a"),
        F.sum("quantity").cast("bigint").alias("b"),
        iavg("price").cast("bigint").alias("c"),
        F.count("order_number").alias("d"),
    )
    p = prod.agg(F.count("product_name").alias("e"))
    c = cust.agg(F.count("customer_key").alias("f"))

    def pairs(df: DataFrame, cols: list[str], labels: tuple[str, ...]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(lbl).alias("measure_name"), F.col(col).cast("bigint").alias("measure_value"))
                        for col, lbl in zip(cols, labels)
                    ]
                )
            ).alias("kv")
        ).select("kv.measure_name", "kv.measure_value")

    return (
        pairs(f, ["a", "b", "c", "d"], KPI_LABELS[:4])
        .unionByName(pairs(p, ["e"], KPI_LABELS[4:5]))
        .unionByName(pairs(c, ["f"], KPI_LABELS[5:]))
    )


# ---- breakdowns ------------------------------------------------------------


def customers_by_country(cust: DataFrame) -> DataFrame:
    return cust.groupBy("country").agg(F.count(F.lit(1)).alias("total_customers"))


def customers_by_gender(cust: DataFrame) -> DataFrame:
    return cust.groupBy("gender").agg(F.count(F.lit(1)).alias("total_customers"))


def products_by_category(prod: DataFrame) -> DataFrame:
    return prod.groupBy("category").agg(F.count(F.lit(1)).alias("total_products"))


def avg_cost_by_category(prod: DataFrame) -> DataFrame:
    return prod.groupBy("category").agg(iavg("cost").cast("bigint").alias("average_costs"))


def revenue_by_category(fact: DataFrame, prod: DataFrame) -> DataFrame:
    per_product = _by_key(fact, "product_key", F.sum("sales_amount").alias("__rev"))
    return (
        _attach(per_product, prod, "product_key", "category")
        .groupBy("category")
        .agg(F.sum("__rev").cast("bigint").alias("total_revenue"))
    )


def revenue_by_customer(fact: DataFrame, cust: DataFrame) -> DataFrame:
    per_customer = _by_key(
        fact, "customer_key", F.sum("sales_amount").cast("bigint").alias("total_revenue")
    )
    return _attach(per_customer, cust, "customer_key", "first_name", "last_name").select(
        "customer_key", "first_name", "last_name", "total_revenue"
    )


def items_by_country(fact: DataFrame, cust: DataFrame) -> DataFrame:
    per_customer = _by_key(fact, "customer_key", F.sum("quantity").alias("__qty"))
    return (
        _attach(per_customer, cust, "customer_key", "country")
        .groupBy("country")
        .agg(F.sum("__qty").cast("bigint").alias("total_sold_items"))
    )


def revenue_by_country_category(fact: DataFrame, prod: DataFrame, cust: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per (customer country, product category)."""
    p = broadcast_if_small(prod.select(F.col("product_key").alias("__pk"), "category"), sized_by=prod)
    c = broadcast_if_small(cust.select(F.col("customer_key").alias("__ck"), "country"), sized_by=cust)
    joined = fact.join(p, F.col("product_key") == F.col("__pk"), "left").join(
        c, F.col("customer_key") == F.col("__ck"), "left"
    )
    return joined.groupBy("country", "category").agg(
        F.sum("sales_amount").cast("bigint").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def products_bought_together(sales: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders, with their lift.

    Products that are in fewer orders themselves cannot be in such a pair and
    are left out before orders are joined with themselves.
    """
    bought = (
        sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .select(F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product"))
        .distinct()
    )
    all_orders = sales.filter(F.col("sls_prd_key").isNotNull()).agg(F.count_distinct("sls_ord_num"))
    popular = bought.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    items = bought.join(popular, "product")
    a = items.select("order", F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = items.select("order", F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = (
        a.join(b, "order")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b", "orders_a", "orders_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    lift = F.col("orders_together") * all_orders.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def overview(fact: DataFrame, prod: DataFrame, cust: DataFrame) -> DataFrame:
    """The headline measures and all breakdowns in one table, each sorted by its measure.

    Positions come from dense keys over all reports, less the keys of the
    reports before, so that a long report is not numbered in one task.
    """
    reports = {
        "kpi_summary": kpi_summary(fact, prod, cust),
        "customers_by_country": customers_by_country(cust),
        "customers_by_gender": customers_by_gender(cust),
        "products_by_category": products_by_category(prod),
        "avg_cost_by_category": avg_cost_by_category(prod),
        "revenue_by_category": revenue_by_category(fact, prod),
        "revenue_by_customer": revenue_by_customer(fact, cust),
        "items_by_country": items_by_country(fact, cust),
    }
    rows = reduce(
        DataFrame.unionByName,
        [
            df.select(
                F.lit(name).alias("report"),
                F.col(df.columns[0]).cast("string").alias("group_value"),
                F.col(df.columns[-1]).cast("bigint").alias("measure_value"),
            )
            for name, df in reports.items()
        ],
    )
    order = [F.col("report").asc(), F.col("measure_value").desc_nulls_last(), F.col("group_value").asc_nulls_first()]
    numbered = dense_keys(rows, order, "number")
    firsts = numbered.groupBy("report").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(firsts), "report").select(
        "report", (F.col("number") - F.col("first") + 1).alias("position"), "group_value", "measure_value"
    )


# ---- time series -----------------------------------------------------------


def _monthly(fact: DataFrame) -> DataFrame:
    return _dated(fact).groupBy(F.trunc("order_date", "month").alias("order_date"))


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    d = _dated(fact)
    return d.groupBy(
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
    ).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def sales_by_month(fact: DataFrame) -> DataFrame:
    return _monthly(fact).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def monthly_running_sales(fact: DataFrame, reset: str | None = "month") -> DataFrame:
    """Monthly sales and a running total that restarts every ``reset`` period.

    ``reset='month'`` partitions the running sum by the month itself, so it
    never accumulates (the warehouse's defined measure); ``'year'`` restarts each
    January and ``None`` runs over all months.  The window sees one row per
    month.
    """
    monthly = _monthly(fact).agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
    w = Window.orderBy("order_date")
    if reset is not None:
        w = Window.partitionBy(F.trunc("order_date", reset)).orderBy("order_date")
    w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_date", "total_sales", F.sum("total_sales").over(w).cast("bigint").alias("running_total_sales")
    )


def yearly_cumulative_sales(fact: DataFrame) -> DataFrame:
    """Yearly sales, cumulative sales, and the cumulative integer mean of yearly mean prices."""
    yearly = _dated(fact).groupBy(F.trunc("order_date", "year").alias("order_date")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        iavg("price").alias("avg_price"),
    )
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(w).cast("bigint").alias("running_total_sales"),
        idiv(F.sum("avg_price").over(w), F.count("avg_price").over(w)).cast("bigint").alias("moving_average"),
    )


def product_yearly_performance(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own mean and its previous year."""
    per_key_year = _dated(fact).groupBy(
        "product_key", F.year("order_date").cast("int").alias("order_year")
    ).agg(F.sum("sales_amount").alias("__s"))
    yearly = (
        _attach(per_key_year, prod, "product_key", "product_name")
        .groupBy("order_year", "product_name")
        .agg(F.sum("__s").cast("bigint").alias("current_sales"))
    )
    by_name = Window.partitionBy("product_name")
    in_order = by_name.orderBy("order_year")
    avg_sales = idiv(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name))
    py_sales = F.lag("current_sales").over(in_order)
    out = yearly.select(
        "order_year",
        "product_name",
        "current_sales",
        avg_sales.cast("bigint").alias("avg_sales"),
        py_sales.cast("bigint").alias("py_sales"),
    )
    avg_diff = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return out.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        avg_diff.cast("bigint").alias("avg_diff"),
        F.when(avg_diff > 0, "Above Avg").when(avg_diff < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales",
        diff_py.cast("bigint").alias("diff_py"),
        F.when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease").otherwise("No change").alias("py_change"),
    )


def category_sales_share(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """Each category's sales, all sales, and the share as text such as ``33.33%``."""
    per_cat = revenue_by_category(fact, prod).withColumnRenamed("total_revenue", "total_sales")
    overall = F.sum("total_sales").over(Window.partitionBy())
    return per_cat.select(
        "category", "total_sales", overall.cast("bigint").alias("overall_sales")
    ).select(
        "category",
        "total_sales",
        "overall_sales",
        percent_text("total_sales", "overall_sales").alias("per_of_total_sales"),
    )


# ---- rankings --------------------------------------------------------------


def revenue_by_product_name(fact: DataFrame, prod: DataFrame) -> DataFrame:
    per_product = _by_key(fact, "product_key", F.sum("sales_amount").alias("__rev"))
    return (
        _attach(per_product, prod, "product_key", "product_name")
        .groupBy("product_name")
        .agg(F.sum("__rev").cast("bigint").alias("total_revenue"))
    )


def _top_products_order() -> list[Column]:
    return [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()]


def top_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    return revenue_by_product_name(fact, prod).orderBy(*_top_products_order()).limit(n)


def bottom_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    return (
        revenue_by_product_name(fact, prod)
        .orderBy(F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def ranked_products(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The top ``n`` product names by revenue with their 1-based rank.

    The top ``n`` are taken first (a bounded top-k), so the ranking window
    sees at most ``n`` rows.
    """
    top = top_products(fact, prod, n)
    rank = F.row_number().over(Window.orderBy(*_top_products_order()))
    return top.select("product_name", "total_revenue", rank.alias("rank_products"))


def top_customers(fact: DataFrame, cust: DataFrame, n: int = 10) -> DataFrame:
    return (
        revenue_by_customer(fact, cust)
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first())
        .limit(n)
    )


def least_active_customers(fact: DataFrame, cust: DataFrame, n: int = 3) -> DataFrame:
    per_customer = _by_key(fact, "customer_key", F.count_distinct("order_number").alias("total_orders"))
    return (
        _attach(per_customer, cust, "customer_key", "first_name", "last_name")
        .select("customer_key", "first_name", "last_name", "total_orders")
        .orderBy(F.col("total_orders").asc_nulls_first(), F.col("customer_key").asc_nulls_first())
        .limit(n)
    )


def gross_margin_by_category(versioned_sales: DataFrame, cat: DataFrame) -> DataFrame:
    """Revenue, cost and gross margin per category at the version valid on each order date.

    ``versioned_sales`` are cleansed sales lines with the matched version's
    ``cat_id`` and ``prd_cost`` (see ``gold.sales_with_product_version``) and
    ``sls_quantity``; ``cat`` is the category table.  Cost is quantity times
    the version's cost; the margin counts lines where both sales and cost are
    known.  Lines without a valid version fall in the NULL category.
    """
    cats = broadcast_if_small(
        cat.select(match_key("id").alias("__ckey"), F.col("cat").alias("category"))
    )
    cost = F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint")
    lines = versioned_sales.select(
        match_key("cat_id").alias("__vkey"), "sls_sales", cost.alias("__cost")
    ).join(cats, F.col("__vkey") == F.col("__ckey"), "left")
    margin = F.when(F.col("__cost").isNotNull(), F.col("sls_sales") - F.col("__cost"))
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_sales").cast("bigint").alias("total_revenue"),
        F.sum("__cost").cast("bigint").alias("total_cost"),
        F.sum(margin).cast("bigint").alias("gross_margin"),
    )
