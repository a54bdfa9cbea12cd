-- Cleansed valid drop lines of first deliveries with their file's arrival time;
-- appended to the warehouse and drop WITH lists for the merge of corrections.
drop_source AS (
    SELECT f[1] AS sls_ord_num, f[2] AS sls_prd_key, CAST(f[3] AS BIGINT) AS sls_cust_id,
           CASE WHEN length(f[4]) = 8 THEN CAST(try_strptime(f[4], '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN length(f[5]) = 8 THEN CAST(try_strptime(f[5], '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN length(f[6]) = 8 THEN CAST(try_strptime(f[6], '%Y%m%d') AS DATE) END AS sls_due_dt,
           CAST(CASE WHEN s IS NULL OR s <= 0 OR s != CAST(q AS BIGINT) * abs(CAST(p AS BIGINT))
                     THEN CAST(q AS BIGINT) * abs(CAST(p AS BIGINT)) ELSE s END AS INTEGER) AS sls_sales,
           q AS sls_quantity,
           CAST(CASE WHEN p IS NULL OR p <= 0 THEN s // nullif(q, 0) ELSE p END AS INTEGER) AS sls_price,
           file_name, file_time
    FROM (
        SELECT x.*, d.file_time, CAST(f[7] AS INTEGER) AS s, CAST(f[8] AS INTEGER) AS q, CAST(f[9] AS INTEGER) AS p
        FROM drop_lines_parsed x JOIN first_delivery d USING (file_name)
        WHERE valid
    ) v
)
