SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       count(customer_key) AS total_customers
FROM (SELECT customer_key, sum(sales_amount) AS spending,
             12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS lifespan
      FROM fact_sales GROUP BY customer_key) g
GROUP BY 1
