SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1 OR customer_key IS NULL
UNION ALL
SELECT 'dim_products', product_key, count(*)
FROM dim_products GROUP BY product_key HAVING count(*) > 1 OR product_key IS NULL
