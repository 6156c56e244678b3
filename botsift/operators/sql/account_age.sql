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
)
SELECT user_id, created_ts AS created_at, account_age_days FROM acct
