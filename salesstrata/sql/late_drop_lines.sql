SELECT file_name, line_no, sls_ord_num, order_date,
       CAST(CAST(strptime(substring(file_name, strpos(file_name, 'sales_details_') + 14, 8), '%Y%m%d') AS DATE) - order_date AS INTEGER) AS days_late
FROM (SELECT file_name, line_no, f[1] AS sls_ord_num,
             CASE WHEN length(f[4]) = 8 THEN CAST(try_strptime(f[4], '%Y%m%d') AS DATE) END AS order_date
      FROM drop_lines_parsed WHERE valid) v
WHERE order_date IS NOT NULL
  AND CAST(strptime(substring(file_name, strpos(file_name, 'sales_details_') + 14, 8), '%Y%m%d') AS DATE) - order_date > 7
