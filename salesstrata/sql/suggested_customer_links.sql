, customers AS (
    SELECT upper(rtrim(cst_key, ' ')) AS customer_number, cst_id AS customer_id FROM silver_customers WHERE cst_key IS NOT NULL
), ids AS (
    SELECT 'location' AS source, upper(rtrim(cid, ' ')) AS erp_id FROM silver_locations WHERE cid IS NOT NULL
    UNION
    SELECT 'demographics', upper(rtrim(cid, ' ')) FROM silver_demographics WHERE cid IS NOT NULL
)
SELECT source, erp_id, customer_number, customer_id, CAST(edits AS INTEGER) AS edits
FROM (
    SELECT *, min(edits) OVER (PARTITION BY source, erp_id) AS fewest
    FROM (
        SELECT i.source, i.erp_id, c.customer_number, c.customer_id, levenshtein(i.erp_id, c.customer_number) AS edits
        FROM ids i, customers c
        WHERE i.erp_id NOT IN (SELECT customer_number FROM customers)
    ) pairs
) near
WHERE edits = fewest AND edits <= 2
