SELECT c.cat AS category, count(*) AS line_count,
       CAST(sum(v.sls_sales) AS BIGINT) AS total_revenue,
       CAST(sum(CAST(v.sls_quantity AS BIGINT) * v.prd_cost) AS BIGINT) AS total_cost,
       CAST(sum(CASE WHEN v.prd_cost IS NOT NULL AND v.sls_quantity IS NOT NULL
                     THEN v.sls_sales - CAST(v.sls_quantity AS BIGINT) * v.prd_cost END) AS BIGINT) AS gross_margin
FROM (
    SELECT s.sls_sales, s.sls_quantity, p.cat_id, p.prd_cost
    FROM silver_sales s
    LEFT JOIN silver_products p
      ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
     AND p.prd_start_dt <= s.sls_order_dt
     AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
) v
LEFT JOIN silver_categories c ON upper(rtrim(c.id, ' ')) = upper(rtrim(v.cat_id, ' '))
GROUP BY c.cat
