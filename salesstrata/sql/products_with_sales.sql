SELECT prd_id, prd_key AS raw_prd_key,
       translate(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'ROAD'
            WHEN 'S' THEN 'Othr Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt, CAST(prd_end_dt AS DATE) AS prd_end_dt
FROM crm_prd_info p
WHERE upper(rtrim(substring(p.prd_key, 7), ' ')) IN (
    SELECT upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL)
