SELECT user_id, post_id,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(created_at AS TIMESTAMP) END AS created_at
FROM post_log
