-- Reference parse of the daily sales drops, for DuckDB over sales_feed_lines.
-- Data lines of each file's first delivery, copies taken once, split on commas and validated.
-- Every drop query file is appended to this WITH list.
WITH
first_delivery AS (
    SELECT file_name, min(file_time) AS file_time FROM sales_feed_lines GROUP BY file_name
),
drop_lines AS (
    SELECT DISTINCT l.file_name, l.line_no, l.line, regexp_replace(l.line, '\r$', '') AS text
    FROM sales_feed_lines l
    JOIN first_delivery d ON d.file_name = l.file_name AND d.file_time = l.file_time
    WHERE l.line_no != 1
),
drop_lines_split AS (
    SELECT file_name, line_no, line, raw, list_transform(raw, lambda x: nullif(x, '')) AS f
    FROM (SELECT *, string_split(text, ',') AS raw FROM drop_lines WHERE text != '') t
),
drop_lines_parsed AS (
    SELECT *,
           len(raw) = 9
           AND (f[3] IS NULL OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
           AND (f[4] IS NULL OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
           AND (f[5] IS NULL OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL))
           AND (f[6] IS NULL OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL))
           AND (f[7] IS NULL OR (regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL))
           AND (f[8] IS NULL OR (regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
           AND (f[9] IS NULL OR (regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))
           AS valid
    FROM drop_lines_split
)
