, bought AS (
    SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p
    FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT p.product_a, p.product_b, p.orders_together, a.n AS orders_a, b.n AS orders_b,
    p.orders_together * (SELECT count(DISTINCT o) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM (
    SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together
    FROM bought x JOIN bought y ON x.o = y.o AND x.p < y.p
    GROUP BY ALL HAVING count(*) >= 10
) p
JOIN (SELECT p, count(*) AS n FROM bought GROUP BY p) a ON a.p = p.product_a
JOIN (SELECT p, count(*) AS n FROM bought GROUP BY p) b ON b.p = p.product_b
