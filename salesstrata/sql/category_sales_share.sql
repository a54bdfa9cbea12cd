SELECT category, total_sales, overall_sales,
       CASE WHEN total_sales IS NULL OR overall_sales IS NULL OR overall_sales = 0 THEN '%'
            ELSE (CASE WHEN total_sales * overall_sales < 0 AND h > 0 THEN '-' ELSE '' END)
                 || CAST(h // 100 AS VARCHAR)
                 || CASE WHEN h % 100 = 0 THEN ''
                         WHEN h % 10 = 0 THEN '.' || CAST((h % 100) // 10 AS VARCHAR)
                         ELSE '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') END
                 || '%' END AS per_of_total_sales
FROM (
    SELECT category, total_sales, overall_sales,
           (abs(CAST(total_sales AS HUGEINT)) * 20000 + abs(overall_sales)) // (2 * abs(nullif(overall_sales, 0))) AS h
    FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
                 CAST(sum(sum(f.sales_amount)) OVER () AS BIGINT) AS overall_sales
          FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
          GROUP BY p.category) c
) s
