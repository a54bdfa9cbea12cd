SELECT cohort_month, months_since, active_customers, cohort_size,
       CAST(active_customers AS DOUBLE) / cohort_size AS retention_rate
FROM (
    SELECT cohort_month, months_since, active_customers,
           max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT cohort_month,
               CAST(12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month) AS INTEGER) AS months_since,
               count(*) AS active_customers
        FROM (
            SELECT customer_key, order_month, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
            FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
                  FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL) m
        ) t
        GROUP BY 1, 2
    ) a
) r
