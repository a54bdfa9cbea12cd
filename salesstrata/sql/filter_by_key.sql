SELECT * FROM crm_cust_info
WHERE cst_id = (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
                GROUP BY cst_id ORDER BY count(*) DESC, cst_id LIMIT 1)
