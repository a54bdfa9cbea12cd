SELECT d.file_name, d.deliveries, d.first_arrival,
       coalesce(p.data_lines, 0) AS data_lines, coalesce(p.valid_lines, 0) AS valid_lines,
       coalesce(p.quarantined_lines, 0) AS quarantined_lines
FROM (SELECT file_name, count(DISTINCT file_time) AS deliveries, min(file_time) AS first_arrival
      FROM sales_feed_lines GROUP BY file_name) d
LEFT JOIN (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE valid) AS valid_lines,
                  count(*) FILTER (WHERE NOT valid) AS quarantined_lines
           FROM drop_lines_parsed GROUP BY file_name) p ON p.file_name = d.file_name
