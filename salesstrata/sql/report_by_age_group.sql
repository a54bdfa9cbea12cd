SELECT age_group, count(customer_number) AS total_customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM customer_report GROUP BY age_group
