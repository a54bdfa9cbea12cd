SELECT (SELECT count(product_name) FROM dim_products) AS total_product,
       (SELECT count(customer_key) FROM dim_customers) AS total_customer
