SELECT r.o AS order_number, r.p AS product_number, returned_units, sold_units, refunds
FROM (SELECT upper(rtrim(rtn_ord_num, ' ')) AS o, upper(rtrim(rtn_prd_key, ' ')) AS p,
             CAST(sum(coalesce(rtn_quantity, 0)) AS BIGINT) AS returned_units,
             CAST(sum(coalesce(rtn_refund, 0)) AS BIGINT) AS refunds
      FROM crm_sales_returns GROUP BY 1, 2) r
LEFT JOIN (SELECT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p,
                  CAST(sum(coalesce(sls_quantity, 0)) AS BIGINT) AS sold_units
           FROM crm_sales_details GROUP BY 1, 2) s ON r.o = s.o AND r.p = s.p
WHERE sold_units IS NULL OR returned_units > sold_units
