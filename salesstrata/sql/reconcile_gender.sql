SELECT DISTINCT c.cst_gndr AS crm_gender, a.gen AS erp_gender,
       CASE WHEN c.cst_gndr != 'N/A' THEN c.cst_gndr ELSE coalesce(a.gen, 'N/A') END AS new_gen
FROM silver_customers c
LEFT JOIN silver_demographics a ON upper(rtrim(a.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
