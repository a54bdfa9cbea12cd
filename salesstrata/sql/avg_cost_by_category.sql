SELECT category, CAST(sum(cost) // count(cost) AS BIGINT) AS average_costs FROM dim_products GROUP BY category
