SELECT post_id, count(*) AS copies, count(DISTINCT user_id) AS users, count(DISTINCT text) AS texts
FROM post_log WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(*) > 1
