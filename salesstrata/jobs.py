"""Ready-to-run jobs: each takes a session and a folder of Parquet feed tables.

These are the warehouse's named queries.  Each reads the raw feeds from
``tables_dir`` (one ``<table>.parquet`` per feed), builds the layers it needs
and returns the result as a lazy DataFrame; nothing is collected.  Gold
dimensions carry dense surrogate keys materialised once per build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstrata import DEFAULT_AS_OF
from salesstrata.operators import analytics as A
from salesstrata.operators import approx as X
from salesstrata.operators import cleanse as C
from salesstrata.operators import cube as U
from salesstrata.operators import dependencies as E
from salesstrata.operators import drops as D
from salesstrata.operators import forecast as FC
from salesstrata.operators import gold as G
from salesstrata.operators import likelihood as H
from salesstrata.operators import links as K
from salesstrata.operators import quality as Q
from salesstrata.operators import reports as R
from salesstrata.operators import returns as B
from salesstrata.operators import silver as S
from salesstrata.plans import catalog as N
from salesstrata.plans import drift as T
from salesstrata.plans import ledger as L
from salesstrata.plans import warehouse as W
from salesstrata.plans import withdrawal as V
from salesstrata.session import job_dir
from salesstrata.sources.feeds import read_drop_lines, read_feed, read_feeds, read_returns


def silver_tables(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return S.build_silver(read_feeds(spark, tables_dir), as_of)


def gold_tables(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> G.Gold:
    """Gold built from the feeds; products enter as their current versions only."""
    silver = S.build_silver(read_feeds(spark, tables_dir), as_of, current_products_only=True)
    return G.build_gold(silver)


def customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension without surrogate keys, for queries that read no other gold table."""
    return G.customer_rows(
        silver_customers(spark, tables_dir), silver_demographics(spark, tables_dir), silver_locations(spark, tables_dir)
    )


def product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension without surrogate keys, for queries that read no other gold table."""
    current = S.current_product_versions(read_feed(spark, tables_dir, "crm_prd_info"))
    return G.product_rows(current, silver_categories(spark, tables_dir))


# ---- silver ----------------------------------------------------------------


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_customers(read_feed(spark, tables_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_products(read_feed(spark, tables_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_sales(read_feed(spark, tables_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return S.silver_demographics(read_feed(spark, tables_dir, "erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_locations(read_feed(spark, tables_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.silver_categories(read_feed(spark, tables_dir, "erp_px_cat_g1v2"))


# ---- gold and links --------------------------------------------------------


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dim_customers(
        silver_customers(spark, tables_dir),
        silver_demographics(spark, tables_dir),
        silver_locations(spark, tables_dir),
    )


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = S.current_product_versions(read_feed(spark, tables_dir, "crm_prd_info"))
    return G.dim_products(current, silver_categories(spark, tables_dir))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_tables(spark, tables_dir).fact


def reconcile_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.reconcile_gender(silver_customers(spark, tables_dir), silver_demographics(spark, tables_dir))


def sales_with_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return G.sales_with_product_version(s["crm_sales_details"], s["crm_prd_info"])


def sales_with_customer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.sales_with_customer_version(silver_sales(spark, tables_dir), read_feed(spark, tables_dir, "crm_cust_info"))


def products_with_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.products_with_sales(
        read_feed(spark, tables_dir, "crm_prd_info"), read_feed(spark, tables_dir, "crm_sales_details")
    )


def products_without_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.products_without_category(
        read_feed(spark, tables_dir, "crm_prd_info"), read_feed(spark, tables_dir, "erp_px_cat_g1v2")
    )


def sales_without_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = S.product_versions(read_feed(spark, tables_dir, "crm_prd_info"))
    return G.sales_without_product(silver_sales(spark, tables_dir), products)


def locations_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.locations_without_customer(silver_locations(spark, tables_dir), silver_customers(spark, tables_dir))


def suggested_customer_links(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    sources = {"location": silver_locations(spark, tables_dir), "demographics": silver_demographics(spark, tables_dir)}
    return K.suggested_customer_links(sources, silver_customers(spark, tables_dir), max_edits)


# ---- analytics -------------------------------------------------------------


def customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customers_by_country(customer_rows(spark, tables_dir))


def customers_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customers_by_gender(customer_rows(spark, tables_dir))


def products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.products_by_category(product_rows(spark, tables_dir))


def avg_cost_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.avg_cost_by_category(product_rows(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.revenue_by_category(g.fact, g.products)


def revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.revenue_by_customer(g.fact, g.customers)


def items_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.items_by_country(g.fact, g.customers)


def sales_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_by_year_month(gold_tables(spark, tables_dir).fact)


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_by_month(gold_tables(spark, tables_dir).fact)


def revenue_by_country_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.revenue_by_country_category(g.fact, g.products, g.customers)


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_countries(customer_rows(spark, tables_dir))


def product_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.product_hierarchy(product_rows(spark, tables_dir))


def order_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_date_range(gold_tables(spark, tables_dir).fact)


def customer_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_age_range(customer_rows(spark, tables_dir), DEFAULT_AS_OF)


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_totals(gold_tables(spark, tables_dir).fact)


def order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_counts(gold_tables(spark, tables_dir).fact)


def dimension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dimension_counts(product_rows(spark, tables_dir), customer_rows(spark, tables_dir))


def ordering_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ordering_customers(gold_tables(spark, tables_dir).fact)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.kpi_summary(g.fact, g.products, g.customers)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.preview_rows(read_feed(spark, tables_dir, "crm_sales_details"))


def monthly_running_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_running_sales(gold_tables(spark, tables_dir).fact)


def yearly_cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yearly_cumulative_sales(gold_tables(spark, tables_dir).fact)


def product_yearly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.product_yearly_performance(g.fact, g.products)


def category_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.category_sales_share(g.fact, g.products)


def ranked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.ranked_products(g.fact, g.products)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.top_products(g.fact, g.products)


def bottom_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.bottom_products(g.fact, g.products)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.top_customers(g.fact, g.customers)


def least_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return A.least_active_customers(g.fact, g.customers)


def gross_margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    versioned = G.sales_with_product_version(s["crm_sales_details"], s["crm_prd_info"], ("sls_quantity",))
    return A.gross_margin_by_category(versioned, s["erp_px_cat_g1v2"])


def products_bought_together(spark: SparkSession, tables_dir: str, min_orders: int = 10) -> DataFrame:
    return A.products_bought_together(read_feed(spark, tables_dir, "crm_sales_details"), min_orders)


def sales_forecast(spark: SparkSession, tables_dir: str, start: str = "2025-07-01") -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return FC.sales_forecast(g.fact, g.products, start)


# ---- reports ---------------------------------------------------------------


def product_cost_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_cost_segments(product_rows(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_segments(gold_tables(spark, tables_dir).fact)


def customer_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    g = gold_tables(spark, tables_dir, as_of)
    return R.customer_report(g.fact, g.customers, as_of)


def report_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_by_age_group(customer_report(spark, tables_dir))


def report_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_by_segment(customer_report(spark, tables_dir))


def monthly_sales_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return R.monthly_sales_by_segment(g.fact, R.customer_report(g.fact, g.customers, DEFAULT_AS_OF), g.customers)


def customer_vip_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return R.customer_vip_date(g.fact, g.customers)


def product_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    prod = dim_products(spark, tables_dir)
    return R.product_report(silver_sales(spark, tables_dir), prod, as_of)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_cohort_retention(gold_tables(spark, tables_dir).fact)


def order_basket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_basket_sizes(silver_sales(spark, tables_dir))


# ---- quality ---------------------------------------------------------------


def check_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_repeated_keys(read_feed(spark, tables_dir, "crm_cust_info"), "cst_id")


def check_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_repeated_keys(read_feed(spark, tables_dir, "crm_prd_info"), "prd_id")


def check_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_leading_spaces(
        read_feed(spark, tables_dir, "crm_cust_info"), ["cst_key", "cst_firstname", "cst_lastname"]
    )


def check_category_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_leading_spaces(
        read_feed(spark, tables_dir, "erp_px_cat_g1v2"), ["cat", "subcat", "maintenance"]
    )


def check_value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_value_domains(
        {
            "crm_cust_info": (silver_customers(spark, tables_dir), ["cst_marital_status", "cst_gndr"]),
            "crm_prd_info": (S.product_versions(read_feed(spark, tables_dir, "crm_prd_info")), ["prd_line"]),
            "erp_cust_az12": (silver_demographics(spark, tables_dir), ["gen"]),
            "erp_loc_a101": (silver_locations(spark, tables_dir), ["cntry"]),
            "erp_px_cat_g1v2": (silver_categories(spark, tables_dir), ["maintenance"]),
        }
    )


def check_negative_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_negative_cost(S.product_versions(read_feed(spark, tables_dir, "crm_prd_info")))


def check_validity_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_validity_order(silver_products(spark, tables_dir))


def overlapping_product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.overlapping_product_versions(read_feed(spark, tables_dir, "crm_prd_info"))


def check_int_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_int_dates(read_feed(spark, tables_dir, "crm_sales_details"))


def check_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_order_dates(silver_sales(spark, tables_dir))


def check_sales_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_sales_consistency(silver_sales(spark, tables_dir))


def sales_repair_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sales_repair_preview(read_feed(spark, tables_dir, "crm_sales_details"))


def check_birthdates(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Q.check_birthdates(silver_demographics(spark, tables_dir, as_of), as_of)


def check_fact_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_fact_orphans(gold_tables(spark, tables_dir).fact)


def check_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return Q.check_surrogate_keys(
        {"dim_customers": (g.customers, "customer_key"), "dim_products": (g.products, "product_key")}
    )


def check_natural_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return Q.check_natural_key_fanout(g.customers, g.products)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_profile(read_feeds(spark, tables_dir))


def column_dependencies(spark: SparkSession, tables_dir: str, max_percent: int = 1) -> DataFrame:
    """Which columns of each feed determine others; rows that break a rule are kept in the shared folder."""
    feeds = {**read_feeds(spark, tables_dir), "crm_sales_returns": read_returns(spark, tables_dir)}
    return E.column_dependencies(feeds, job_dir(spark, "rule-breaks"), max_percent)


def filter_by_key(spark: SparkSession, tables_dir: str, customer_id: int | None = None) -> DataFrame:
    """Every raw version of one customer; by default the id with the most versions."""
    cust = read_feed(spark, tables_dir, "crm_cust_info")
    if customer_id is None:
        customer_id = (
            cust.filter(F.col("cst_id").isNotNull())
            .groupBy("cst_id")
            .count()
            .orderBy(F.desc("count"), "cst_id")
            .first()
        )
        if customer_id is None:
            return cust.limit(0)
        customer_id = customer_id["cst_id"]
    return C.filter_by_key(cust, "cst_id", customer_id)


def filter_by_pattern(spark: SparkSession, tables_dir: str, fragment: str = "AW000110") -> DataFrame:
    demo = silver_demographics(spark, tables_dir)
    return C.filter_by_pattern(demo, "cid", fragment).drop("dwh_create_date")


# ---- approximate -----------------------------------------------------------


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_monthly_customers(gold_tables(spark, tables_dir).fact)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return X.approx_order_value_quantiles(g.fact, g.products)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_top_products(silver_sales(spark, tables_dir))


# ---- daily drops -----------------------------------------------------------


def ingest_sales_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the drop files to a fresh warehouse's bronze layer and return the typed lines."""
    return _loaded_drops(spark, tables_dir).read_all("bronze", "sales_drops")


def quarantine_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the drop files to a fresh warehouse's bronze layer and return the quarantined lines."""
    return _loaded_drops(spark, tables_dir).read_all("bronze", "sales_quarantine")


def _loaded_drops(spark: SparkSession, tables_dir: str) -> W.Warehouse:
    wh = W.Warehouse(spark, job_dir(spark, "warehouse"))
    W.load_drops(spark, wh, read_drop_lines(spark, tables_dir))
    return wh


def drop_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.drop_file_audit(read_drop_lines(spark, tables_dir))


def late_drop_lines(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    return D.late_drop_lines(D.ingest_sales_drops(read_drop_lines(spark, tables_dir)), max_days)


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.store_daily_sales(D.ingest_sales_drops(read_drop_lines(spark, tables_dir)))


def late_line_share(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    return D.late_line_share(D.ingest_sales_drops(read_drop_lines(spark, tables_dir)), max_days)


def feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each drop file's amounts, quantities and prices lie from those of earlier files."""
    return T.take_in(spark, W.Warehouse(spark, job_dir(spark, "warehouse")), read_drop_lines(spark, tables_dir))


def upsert_sales_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the drop files into the stored silver sales table and return it."""
    wh = W.Warehouse(spark, job_dir(spark, "warehouse"))
    W.load_sales(spark, wh, read_feed(spark, tables_dir, "crm_sales_details"))
    W.merge_sales_corrections(spark, wh, read_drop_lines(spark, tables_dir))
    return wh.read("silver", "crm_sales_details").select(*S.SALES_COLUMNS)


# ---- loads -----------------------------------------------------------------


def load_silver(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleanse the feed tables (the bronze rows) into a fresh warehouse's silver layer."""
    wh = W.Warehouse(spark, job_dir(spark, "warehouse"))
    return W.load_silver(spark, wh, as_of, bronze=read_feeds(spark, tables_dir))


def publish_gold(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish gold into a fresh warehouse from silver built over the feed tables."""
    wh = W.Warehouse(spark, job_dir(spark, "warehouse"))
    return W.publish_gold(spark, wh, as_of, silver=silver_tables(spark, tables_dir, as_of))


def _loaded_warehouse(spark: SparkSession, tables_dir: str, as_of: str) -> W.Warehouse:
    wh = W.Warehouse(spark, job_dir(spark, "warehouse"))
    W.load_silver(spark, wh, as_of, bronze=read_feeds(spark, tables_dir))
    W.publish_gold(spark, wh, as_of)
    return wh


def daily_warehouse_update(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Take all drop files into a loaded warehouse; lines and sales per month before and after."""
    return W.daily_update(spark, _loaded_warehouse(spark, tables_dir, as_of), read_drop_lines(spark, tables_dir), as_of)


def withdraw_sales_drop(
    spark: SparkSession, tables_dir: str, file_name: str | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Take one drop file (the first by default) back out of an updated warehouse; sales per month before and after."""
    wh = W.Warehouse(spark, job_dir(spark, "warehouse"))
    W.store_feeds(wh, read_feeds(spark, tables_dir))
    W.load_silver(spark, wh, as_of)
    W.publish_gold(spark, wh, as_of)
    W.daily_update(spark, wh, read_drop_lines(spark, tables_dir), as_of)
    return V.withdraw_drop(spark, wh, file_name, as_of)


def sales_change_ledger(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each drop file changed in the sales per month and category, and the totals after it."""
    wh = _loaded_warehouse(spark, tables_dir, as_of)
    L.take_in(spark, wh, read_drop_lines(spark, tables_dir), as_of)
    return wh.read("ledger", "sales_changes")


def run_quality_checks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Violations per quality check after a warehouse load."""
    return W.run_quality_checks(spark, _loaded_warehouse(spark, tables_dir, as_of), read_feeds(spark, tables_dir), as_of)


def published_gold_overview(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Headline measures and sorted breakdowns, answered from the stored gold tables."""
    g = W.published_gold(_loaded_warehouse(spark, tables_dir, as_of))
    return A.overview(g.fact, g.products, g.customers)


def gold_catalog(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publish gold, give its tables their names in SQL, and list their columns."""
    wh = _loaded_warehouse(spark, tables_dir, as_of)
    N.publish_names(wh)
    return N.gold_catalog(wh)


def sales_cube(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales and estimated customers by country, category and month with all subtotals, from stored cells."""
    return U.sales_cube(W.store_sales_cells(spark, _loaded_warehouse(spark, tables_dir, as_of)))


def customer_order_likelihood(spark: SparkSession, tables_dir: str, start: str = "2025-07-01") -> DataFrame:
    """How likely each customer is to order in the half-year from ``start`` on, tested on the one before."""
    return H.customer_order_likelihood(silver_sales(spark, tables_dir), start)


# ---- returns ---------------------------------------------------------------


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.returns_by_product(read_returns(spark, tables_dir))


def check_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.check_returns(read_returns(spark, tables_dir), read_feed(spark, tables_dir, "crm_sales_details"))
