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
), pt AS (
  SELECT user_id, post_id, text, row_number() OVER () AS rid FROM valid
), n AS (
  SELECT user_id, count(*) AS n FROM pt GROUP BY user_id
), toks AS (
  SELECT rid, user_id, post_id, unnest(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{2,}')) AS term FROM pt
), tf AS (
  SELECT rid, user_id, post_id, term, count(*) AS tf FROM toks GROUP BY ALL
), dfs AS (
  SELECT user_id, term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total DESC, term) AS rank FROM dfs
), raw AS (
  SELECT tf.rid, tf.user_id, tf.post_id, tf.term, tf.tf, r.rank,
         tf.tf * (ln((1 + n.n) / (1 + r.df)) + 1) AS w
  FROM tf JOIN ranked r USING (user_id, term) JOIN n USING (user_id)
), weights AS (
  SELECT rid, user_id, post_id, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY rid)) AS weight FROM raw
), capped AS (
  SELECT rid, user_id, post_id, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY rid)) AS weight FROM raw WHERE rank <= 5000
), pairs AS (
  SELECT a.user_id, sum(a.weight * b.weight) AS cos_sum
  FROM weights a JOIN weights b ON a.user_id = b.user_id AND a.term = b.term AND a.rid < b.rid
  GROUP BY a.user_id
), has_terms AS (
  SELECT DISTINCT user_id FROM weights
)
SELECT n.user_id,
       CASE WHEN n.n >= 2 AND h.user_id IS NOT NULL THEN coalesce(p.cos_sum, 0) / (n.n * (n.n - 1) / 2) END AS similarity
FROM n LEFT JOIN pairs p USING (user_id) LEFT JOIN has_terms h USING (user_id)
