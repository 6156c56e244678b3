WITH RECURSIVE parsed AS (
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
), clean AS (
  SELECT DISTINCT user_id, created_at, regexp_replace(regexp_replace(text, '(http|www)[^\t-\r\x1c-\x20\x85\p{Z}]+', '', 'g'),
                        '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g') AS text
  FROM valid
), links AS (
  SELECT a.user_id AS a, b.user_id AS b
  FROM clean a JOIN clean b ON a.text = b.text AND a.user_id <> b.user_id
   AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 60000000
  WHERE a.text <> '' GROUP BY ALL HAVING count(DISTINCT a.text) >= 2
), reach AS (
  SELECT DISTINCT a AS user_id, a AS other FROM links
  UNION
  SELECT r.user_id, l.b FROM reach r JOIN links l ON l.a = r.other
), groups AS (
  SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
)
SELECT user_id, group_id, group_size, (SELECT count(*) FROM links WHERE a = user_id) AS partners
FROM groups
