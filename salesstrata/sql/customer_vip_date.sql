SELECT f.customer_key, any_value(c.customer_id) AS customer_id, min(f.order_date) AS vip_date,
       CAST(arg_min(f.spending, f.order_date) AS BIGINT) AS spending
FROM (
    SELECT customer_key, order_date,
           sum(coalesce(sales_amount, 0)) OVER (PARTITION BY customer_key ORDER BY order_date) AS spending,
           min(order_date) OVER (PARTITION BY customer_key) AS first_date
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
) f
JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.spending > 5000
  AND 12 * (year(f.order_date) - year(f.first_date)) + month(f.order_date) - month(f.first_date) >= 12
GROUP BY f.customer_key
