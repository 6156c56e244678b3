WITH parsed AS (
  SELECT user_id, post_id, text, label,
         regexp_replace(created_at, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g') AS ts_text
  FROM post_log
  WHERE text IS NOT NULL
), valid0 AS (
  SELECT user_id, post_id, text, label,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS created_at
  FROM parsed
), valid AS (
  SELECT * FROM valid0 WHERE created_at IS NOT NULL
), clean AS (
  SELECT user_id, post_id,
         regexp_replace(regexp_replace(text, '(http|www)[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g'),
                        '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g') AS clean_text
  FROM valid
), groups AS (
  SELECT user_id, clean_text, count(*) AS n FROM clean GROUP BY user_id, clean_text
), totals AS (
  SELECT user_id, sum(n)::BIGINT AS n_posts, sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS repeated
  FROM groups GROUP BY user_id
), ratio AS (
  SELECT user_id, round_even(repeated / n_posts * 1000, 0) / 1000 AS repetition_ratio FROM totals
)
SELECT user_id, n_posts, repeated FROM totals
