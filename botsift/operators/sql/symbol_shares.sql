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
), tok AS (
  SELECT user_id, post_id, created_at,
         list_filter(regexp_extract_all(text, '[^\t-\r\x1c-\x20\x85\p{Z}]+'),
                     lambda t: NOT regexp_matches(t, '^[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-zA-Z]{2,}')) AS toks
  FROM valid
), shares AS (
  SELECT user_id, post_id,
         CASE WHEN len(toks) = 0 THEN 0.0 ELSE len(list_filter(toks, lambda t: contains(t, 'http'))) / len(toks) END AS url_share,
         CASE WHEN len(toks) = 0 THEN 0.0 ELSE len(list_filter(toks, lambda t: contains(t, '@'))) / len(toks) END AS mention_share,
         CASE WHEN len(toks) = 0 THEN 0.0 ELSE len(list_filter(toks, lambda t: contains(t, '#'))) / len(toks) END AS hashtag_share
  FROM tok
)
SELECT user_id, post_id, url_share, mention_share, hashtag_share FROM shares
