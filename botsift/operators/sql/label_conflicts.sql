SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS polluter_rows,
       count(*) FILTER (WHERE label = 0) AS legitimate_rows
FROM profiles GROUP BY user_id
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
