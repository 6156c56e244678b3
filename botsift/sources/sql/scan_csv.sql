SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(post_id AS VARCHAR) AS post_id, nullif(text, '') AS text,
       nullif(created_at, '') AS created_at, CAST(label AS VARCHAR) AS label
FROM post_log
