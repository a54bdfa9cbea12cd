-- Reference definitions of the silver and gold layers, written independently
-- of the DataFrame code, for DuckDB over the raw feed tables registered under
-- their own names.  Every query file is appended to this WITH list.
-- The reference date is 2026-01-01.
WITH
silver_customers AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
           cst_create_date
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY cst_id
                   ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
                            cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                            cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ) ranked
    WHERE rn = 1
),
silver_products AS (
    SELECT prd_id,
           translate(substring(raw_key, 1, 5), '-', '_') AS cat_id,
           substring(raw_key, 7) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'ROAD'
                WHEN 'S' THEN 'Othr Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
           CAST(prd_start_dt AS DATE) AS prd_start_dt,
           CAST(lead(prd_start_dt) OVER (
                PARTITION BY raw_key
                ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
                         prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS DATE) - 1 AS prd_end_dt
    FROM (SELECT *, prd_key AS raw_key FROM crm_prd_info) p
),
silver_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           TRY_CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                          OR sls_sales != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                     THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                     ELSE sls_sales END AS INTEGER) AS sls_sales,
           sls_quantity,
           TRY_CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                     THEN sls_sales // nullif(sls_quantity, 0)
                     ELSE sls_price END AS INTEGER) AS sls_price
    FROM crm_sales_details
),
silver_demographics AS (
    SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS bdate,
           CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
                WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
                WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
                ELSE trim(cntry, ' ') END AS cntry
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
dim_customers AS (
    SELECT CAST(row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                        last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
                        gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
           *
    FROM (
        SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
               c.cst_firstname AS first_name, c.cst_lastname AS last_name,
               l.cntry AS country, c.cst_marital_status AS marital_status,
               CASE WHEN c.cst_gndr != 'N/A' THEN c.cst_gndr ELSE coalesce(a.gen, 'N/A') END AS gender,
               a.bdate AS birthdate, c.cst_create_date AS create_date
        FROM silver_customers c
        LEFT JOIN silver_demographics a ON upper(rtrim(a.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
        LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    ) joined
),
dim_products AS (
    SELECT CAST(row_number() OVER (
               ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                        product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                        subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
                        product_line NULLS FIRST) AS BIGINT) AS product_key,
           *
    FROM (
        SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
               p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory,
               c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
               p.prd_start_dt AS start_date
        FROM silver_products p
        LEFT JOIN silver_categories c ON upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' '))
        WHERE p.prd_end_dt IS NULL
    ) joined
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
    LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
),
customer_report AS (
    SELECT customer_key, customer_number, customer_name, age,
           CASE WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
                WHEN age < 50 THEN '40-49' ELSE '50 and above' END AS age_group,
           CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
                WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
           last_order_date,
           CAST(12 * (2026 - year(last_order_date)) + 1 - month(last_order_date) AS INTEGER) AS recency,
           total_orders, total_sales, total_products, lifespan,
           CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
           CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_spends
    FROM (
        SELECT a.customer_key, d.customer_number,
               concat(d.first_name, d.last_name) AS customer_name,
               CAST(2026 - year(d.birthdate) AS INTEGER) AS age,
               a.last_order_date, a.total_orders, a.total_sales, a.total_products,
               CAST(12 * (year(a.last_order_date) - year(a.first_order_date))
                    + month(a.last_order_date) - month(a.first_order_date) AS INTEGER) AS lifespan
        FROM (
            SELECT customer_key,
                   count(DISTINCT order_number) AS total_orders,
                   CAST(sum(sales_amount) AS BIGINT) AS total_sales,
                   count(DISTINCT product_key) AS total_products,
                   min(order_date) AS first_order_date,
                   max(order_date) AS last_order_date
            FROM fact_sales
            WHERE order_date IS NOT NULL
            GROUP BY customer_key
        ) a
        LEFT JOIN dim_customers d ON d.customer_key = a.customer_key
    ) r
)
