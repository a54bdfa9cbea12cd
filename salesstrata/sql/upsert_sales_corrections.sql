SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM silver_sales t
WHERE NOT EXISTS (
    SELECT 1 FROM drop_source s
    WHERE s.sls_ord_num IS NOT NULL AND s.sls_prd_key IS NOT NULL
      AND s.sls_ord_num = t.sls_ord_num AND s.sls_prd_key = t.sls_prd_key)
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM (
    SELECT *, rank() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY file_time DESC, file_name DESC) AS r
    FROM drop_source WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
) w
WHERE r = 1
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM drop_source WHERE sls_ord_num IS NULL OR sls_prd_key IS NULL
