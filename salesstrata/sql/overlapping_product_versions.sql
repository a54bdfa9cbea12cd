, versions AS (
    SELECT row_number() OVER () AS n, *, upper(rtrim(substring(prd_key, 7), ' ')) AS product_number,
           CAST(prd_start_dt AS DATE) AS first_day, coalesce(CAST(prd_end_dt AS DATE), DATE '9999-12-31') AS last_day
    FROM (SELECT DISTINCT * FROM crm_prd_info) p
    WHERE prd_start_dt IS NOT NULL AND length(prd_key) >= 7
)
SELECT a.prd_id, a.prd_key, a.prd_start_dt, a.prd_end_dt, count(*) AS overlaps
FROM versions a
JOIN versions b ON a.product_number = b.product_number AND a.n != b.n
               AND greatest(a.first_day, b.first_day) <= least(a.last_day, b.last_day)
               AND a.first_day <= a.last_day AND b.first_day <= b.last_day
GROUP BY a.n, a.prd_id, a.prd_key, a.prd_start_dt, a.prd_end_dt
