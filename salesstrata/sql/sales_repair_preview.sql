SELECT DISTINCT sls_sales AS old_sales, sls_quantity, sls_price AS old_price,
       TRY_CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                      OR sls_sales != CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS sls_sales,
       TRY_CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price
