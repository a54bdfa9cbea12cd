SELECT f[1] AS sls_ord_num, f[2] AS sls_prd_key,
       CAST(f[3] AS BIGINT) AS sls_cust_id, CAST(f[4] AS INTEGER) AS sls_order_dt, CAST(f[5] AS INTEGER) AS sls_ship_dt,
       CAST(f[6] AS INTEGER) AS sls_due_dt, CAST(f[7] AS INTEGER) AS sls_sales, CAST(f[8] AS INTEGER) AS sls_quantity,
       CAST(f[9] AS INTEGER) AS sls_price, file_name, line_no
FROM drop_lines_parsed WHERE valid
