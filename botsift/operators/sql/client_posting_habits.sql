WITH parsed AS (
  SELECT user_id, client, text, label, post_id,
         regexp_replace(created_at, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g') AS ts_text
  FROM tagged_posts
  WHERE text IS NOT NULL
), valid0 AS (
  SELECT user_id, client, text, label, post_id,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS created_at
  FROM parsed
), valid AS (
  SELECT * FROM valid0 WHERE created_at IS NOT NULL
), posts AS (
  SELECT user_id, client, label,
         list_filter(regexp_extract_all(text, '[^\t-\r\x1c-\x20\x85\p{Z}]+'),
                     lambda t: NOT regexp_matches(t, '^[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-zA-Z]{2,}')) AS toks,
         count(*) OVER (PARTITION BY user_id, client, regexp_replace(regexp_replace(text, '(http|www)[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g'),
                        '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g')) AS copies,
         (epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY user_id, client ORDER BY created_at))) / 1e6 AS gap_s
  FROM valid
)
SELECT client, count(*) AS posts, count(DISTINCT user_id) AS accounts,
       count(*) FILTER (label = 1) / count(*) AS polluter_share,
       avg(CASE WHEN len(toks) = 0 THEN 0.0 ELSE len(list_filter(toks, lambda t: contains(t, 'http'))) / len(toks) END) AS url_share,
       count(*) FILTER (copies > 1) / count(*) AS repeated_share, median(gap_s) AS median_gap_s
FROM posts GROUP BY client
