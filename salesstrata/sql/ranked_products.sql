SELECT product_name, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS INTEGER) AS rank_products
FROM (SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
      FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
      GROUP BY p.product_name) r
QUALIFY rank_products <= 5
