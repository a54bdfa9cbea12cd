SELECT a.product_key, d.product_number, d.product_name, d.category, d.subcategory, d.cost,
       a.last_sale_date,
       CAST(12 * (2026 - year(a.last_sale_date)) + 1 - month(a.last_sale_date) AS INTEGER) AS recency_in_months,
       CASE WHEN a.total_sales >= 50000 THEN 'High-Performer'
            WHEN a.total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
       a.lifespan, a.total_orders, a.total_sales, a.total_quantity, a.total_customers,
       CAST(a.total_sales // nullif(a.total_quantity, 0) AS BIGINT) AS avg_selling_price,
       CAST(CASE WHEN a.total_orders = 0 THEN 0 ELSE a.total_sales // a.total_orders END AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN a.lifespan = 0 THEN a.total_sales ELSE a.total_sales // a.lifespan END AS BIGINT) AS avg_monthly_revenue
FROM (
    SELECT p.product_key,
           count(DISTINCT s.sls_ord_num) AS total_orders,
           count(DISTINCT s.sls_cust_id) AS total_customers,
           CAST(sum(s.sls_sales) AS BIGINT) AS total_sales,
           CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity,
           max(s.sls_order_dt) AS last_sale_date,
           CAST(12 * (year(max(s.sls_order_dt)) - year(min(s.sls_order_dt)))
                + month(max(s.sls_order_dt)) - month(min(s.sls_order_dt)) AS INTEGER) AS lifespan
    FROM silver_sales s
    LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
    WHERE s.sls_order_dt IS NOT NULL
    GROUP BY p.product_key
) a
LEFT JOIN dim_products d ON d.product_key = a.product_key
