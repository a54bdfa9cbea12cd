SELECT CAST(try_strptime(regexp_extract(file_name, 'sales_details_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date,
       regexp_extract(file_name, 'sales_details_[0-9]{8}_([^.]*)\.csv', 1) AS store,
       count(*) AS line_count,
       count(DISTINCT f[1]) AS orders,
       CAST(sum(CASE WHEN s IS NULL OR s <= 0 OR s != CAST(q AS BIGINT) * abs(CAST(p AS BIGINT))
                     THEN CAST(q AS BIGINT) * abs(CAST(p AS BIGINT)) ELSE s END) AS BIGINT) AS total_sales,
       CAST(sum(q) AS BIGINT) AS total_quantity
FROM (SELECT *, CAST(f[7] AS INTEGER) AS s, CAST(f[8] AS INTEGER) AS q, CAST(f[9] AS INTEGER) AS p
      FROM drop_lines_parsed WHERE valid) v
GROUP BY 1, 2
