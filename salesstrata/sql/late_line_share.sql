SELECT file_date, count(*) AS dated_lines,
       count(*) FILTER (WHERE file_date - order_date > 7) AS late_lines,
       CAST(count(*) FILTER (WHERE file_date - order_date > 7) AS DOUBLE) / count(*) AS late_share
FROM (SELECT CAST(try_strptime(regexp_extract(file_name, 'sales_details_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date,
             CASE WHEN length(f[4]) = 8 THEN CAST(try_strptime(f[4], '%Y%m%d') AS DATE) END AS order_date
      FROM drop_lines_parsed WHERE valid) v
WHERE order_date IS NOT NULL
GROUP BY file_date
