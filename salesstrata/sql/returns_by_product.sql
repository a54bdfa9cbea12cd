SELECT upper(rtrim(rtn_prd_key, ' ')) AS product_number, CAST(date_trunc('month', d) AS DATE) AS return_month,
       count(*) AS return_lines, CAST(sum(coalesce(rtn_quantity, 0)) AS BIGINT) AS returned_units,
       CAST(sum(coalesce(rtn_refund, 0)) AS BIGINT) AS refunds
FROM (SELECT *, CASE WHEN length(CAST(rtn_dt AS VARCHAR)) = 8
                     THEN CAST(try_strptime(CAST(rtn_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS d
      FROM crm_sales_returns) t
WHERE d IS NOT NULL GROUP BY 1, 2
