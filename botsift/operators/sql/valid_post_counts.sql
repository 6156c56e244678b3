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
)
SELECT (SELECT count(*) FROM post_log) AS rows_before, (SELECT count(*) FROM valid) AS rows_after,
       (SELECT count(*) FROM post_log) - (SELECT count(*) FROM valid) AS dropped
