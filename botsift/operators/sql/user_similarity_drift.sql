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
  SELECT (user_id, date_trunc('month', created_at)::DATE) AS user_id, post_id, text, row_number() OVER () AS rid FROM valid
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
  SELECT rid, user_id, post_id, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY rid)) AS weight FROM raw
), texted AS (
  SELECT DISTINCT rid FROM capped
), counts AS (
  SELECT pt.user_id, count(*) AS n, count(t.rid) AS n_texted, count(*) - count(t.rid) AS n_zero
  FROM pt LEFT JOIN texted t USING (rid) GROUP BY pt.user_id
), dots AS (
  SELECT a.rid, max(d) AS best FROM (
    SELECT a.rid, b.rid AS rid2, sum(a.weight * b.weight) AS d
    FROM capped a JOIN capped b ON a.user_id = b.user_id AND a.term = b.term AND a.rid <> b.rid
    GROUP BY a.rid, b.rid) a
  GROUP BY a.rid
), nearest AS (
  SELECT pt.user_id, pt.post_id, pt.rid,
         CASE WHEN t.rid IS NULL THEN CASE WHEN c.n_zero >= 2 THEN 0.0 ELSE 1.0 END
              ELSE least(CASE WHEN d.best IS NOT NULL THEN greatest(0.0, 2 - 2 * d.best) WHEN c.n_texted >= 2 THEN 2.0 END,
                         CASE WHEN c.n_zero > 0 THEN 1.0 END) END AS nearest_sq_dist
  FROM pt JOIN counts c USING (user_id) LEFT JOIN texted t USING (rid) LEFT JOIN dots d USING (rid)
  WHERE c.n >= 2 AND c.n_texted > 0
), months AS (
  SELECT n.user_id[1] AS user_id, n.user_id[2] AS month, avg(1 - x.nearest_sq_dist) AS similarity
  FROM n LEFT JOIN nearest x USING (user_id) GROUP BY n.user_id
)
SELECT user_id, month, similarity,
       similarity - last_value(similarity IGNORE NULLS) OVER (
         PARTITION BY user_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change
FROM months
