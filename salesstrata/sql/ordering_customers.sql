SELECT count(customer_key) AS total_customers_placed_order FROM fact_sales
