SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_date, r.customer_segment,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT f.customer_key) AS total_customers,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f
LEFT JOIN customer_report r ON r.customer_key IS NOT DISTINCT FROM f.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
