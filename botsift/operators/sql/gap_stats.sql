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
), gaps AS (
  SELECT user_id, post_id, created_at,
         (epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, post_id NULLS FIRST))) / 1e6 AS gap_s
  FROM valid
), gap_stats AS (
  SELECT user_id,
         CASE WHEN count(*) > 1 THEN (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / (count(*) - 1) END AS mean_gap_s,
         max(gap_s) AS max_gap_s
  FROM gaps GROUP BY user_id
)
SELECT user_id, mean_gap_s, max_gap_s FROM gap_stats
