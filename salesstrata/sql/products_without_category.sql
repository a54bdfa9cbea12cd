SELECT prd_id, prd_key, translate(substring(prd_key, 1, 5), '-', '_') AS cat_id
FROM crm_prd_info p
WHERE NOT EXISTS (
    SELECT 1 FROM erp_px_cat_g1v2 c
    WHERE c.id IS NOT NULL
      AND upper(rtrim(c.id, ' ')) = upper(rtrim(translate(substring(p.prd_key, 1, 5), '-', '_'), ' ')))
