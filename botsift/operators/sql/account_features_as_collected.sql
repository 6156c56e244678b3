WITH trimmed AS (
  SELECT *,
         regexp_replace(created_at, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g') AS c_text,
         regexp_replace(collected_at, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g') AS k_text
  FROM profiles
), prof AS (
  SELECT user_id, label, screen_name_length, description_length,
         CASE WHEN regexp_full_match(c_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(replace(c_text, 'T', ' ') AS TIMESTAMP) END AS created_ts,
         CASE WHEN regexp_full_match(k_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(replace(k_text, 'T', ' ') AS TIMESTAMP) END AS collected_ts,
         CASE WHEN regexp_full_match(followings, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN trunc(try_cast(followings AS DOUBLE))::BIGINT ELSE 0 END AS followings,
         CASE WHEN regexp_full_match(followers, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN trunc(try_cast(followers AS DOUBLE))::BIGINT ELSE 0 END AS followers,
         CASE WHEN regexp_full_match(post_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN trunc(try_cast(post_count AS DOUBLE))::BIGINT ELSE 0 END AS post_count
  FROM trimmed
), aged AS (
  SELECT *,
         CASE WHEN created_ts IS NULL THEN 0
              ELSE greatest((epoch_us(TIMESTAMP '2011-02-01 00:00:00') - epoch_us(created_ts)) // 86400000000, 1) END::BIGINT AS account_age_days,
         CASE WHEN created_ts IS NULL OR collected_ts IS NULL THEN 0
              ELSE greatest((epoch_us(collected_ts) - epoch_us(created_ts)) // 86400000000, 1) END::BIGINT AS age_at_collection
  FROM prof
), acct AS (
  SELECT *,
         CASE WHEN followers > 0 THEN cast(printf('%.3f', followings / (followers + 1)) AS DOUBLE) ELSE 0.0 END AS follow_ratio,
         CASE WHEN post_count > 0 AND account_age_days > 0
              THEN cast(printf('%.2f', post_count / account_age_days) AS DOUBLE) ELSE 0.0 END AS posts_per_day,
         CASE WHEN post_count > 0 AND age_at_collection > 0
              THEN cast(printf('%.2f', post_count / age_at_collection) AS DOUBLE) ELSE 0.0 END AS posts_per_day_at_collection
  FROM aged
), parsed AS (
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
), means AS (
  SELECT user_id, avg(url_share) AS url_share, avg(mention_share) AS mention_share, avg(hashtag_share) AS hashtag_share
  FROM shares GROUP BY user_id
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
), gaps AS (
  SELECT user_id, post_id, created_at,
         (epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, post_id NULLS FIRST))) / 1e6 AS gap_s
  FROM valid
), gap_stats AS (
  SELECT user_id,
         CASE WHEN count(*) > 1 THEN (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 / (count(*) - 1) END AS mean_gap_s,
         max(gap_s) AS max_gap_s
  FROM gaps GROUP BY user_id
), stats AS (
  SELECT m.user_id, m.url_share, m.mention_share, m.hashtag_share, r.repetition_ratio, g.mean_gap_s, g.max_gap_s
  FROM means m JOIN ratio r USING (user_id) JOIN gap_stats g USING (user_id)
)
SELECT a.user_id, (1 - a.label)::INTEGER AS source_rank, a.screen_name_length, a.description_length,
       a.age_at_collection AS account_age_days, a.followings, a.followers, a.follow_ratio, a.posts_per_day_at_collection AS posts_per_day,
       coalesce(s.url_share, 0) AS url_share, round_even(coalesce(s.mention_share, 0) * 1000, 0) / 1000 AS mention_share,
       coalesce(s.hashtag_share, 0) AS hashtag_share, coalesce(s.mean_gap_s, 0) AS mean_gap_s,
       coalesce(s.max_gap_s, 0) AS max_gap_s, coalesce(s.repetition_ratio, 0) AS repetition_ratio,
       a.post_count, a.label
FROM acct a LEFT JOIN stats s USING (user_id)
