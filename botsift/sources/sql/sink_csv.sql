SELECT CAST(user_id AS VARCHAR) AS user_id, nullif(created_at, '') AS created_at, nullif(collected_at, '') AS collected_at,
       nullif(followings, '') AS followings, nullif(followers, '') AS followers, nullif(post_count, '') AS post_count,
       CAST(screen_name_length AS VARCHAR) AS screen_name_length, CAST(description_length AS VARCHAR) AS description_length,
       CAST(label AS VARCHAR) AS label
FROM profiles
