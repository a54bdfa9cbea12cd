SELECT basket_size, count(*) AS orders
FROM (SELECT sls_ord_num, count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS basket_size
      FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num) o
GROUP BY basket_size
