SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales,
       v.cst_create_date, v.cst_lastname, v.cst_marital_status, v.cst_gndr
FROM silver_sales s
LEFT JOIN (
    SELECT *, lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) AS next_date
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY cst_id, cst_create_date
                   ORDER BY cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    ) t WHERE rn = 1
) v ON v.cst_id = s.sls_cust_id AND v.cst_create_date <= s.sls_order_dt
       AND (v.next_date IS NULL OR s.sls_order_dt < v.next_date)
