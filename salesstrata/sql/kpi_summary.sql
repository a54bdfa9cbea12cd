SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) // count(price) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total no. of Orders', count(order_number) FROM fact_sales
UNION ALL SELECT 'Total no. of Products', count(product_name) FROM dim_products
UNION ALL SELECT 'Total no. of Customers', count(customer_key) FROM dim_customers
