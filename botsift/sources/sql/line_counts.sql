SELECT path, count(*) AS physical_lines
FROM (SELECT path FROM account_lines UNION ALL SELECT path FROM post_lines)
GROUP BY path
