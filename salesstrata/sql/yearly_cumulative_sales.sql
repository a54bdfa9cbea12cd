SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER (ORDER BY order_date) // count(avg_price) OVER (ORDER BY order_date) AS BIGINT) AS moving_average
FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             sum(price) // count(price) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) y
