SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS row_count FROM silver_customers GROUP BY 3
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*) FROM silver_customers GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM silver_products GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM silver_demographics GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM silver_locations GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*) FROM silver_categories GROUP BY 3
