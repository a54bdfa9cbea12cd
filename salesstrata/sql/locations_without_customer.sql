SELECT cid, cntry FROM silver_locations l
WHERE NOT EXISTS (
    SELECT 1 FROM silver_customers c
    WHERE c.cst_key IS NOT NULL AND upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
