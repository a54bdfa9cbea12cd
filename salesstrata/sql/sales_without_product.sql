SELECT * FROM silver_sales s
WHERE NOT EXISTS (
    SELECT 1 FROM silver_products p
    WHERE p.prd_key IS NOT NULL AND upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
