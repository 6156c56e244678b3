WITH st AS (SELECT
  avg(screen_name_length::DOUBLE) AS m_screen_name_length, stddev_pop(screen_name_length::DOUBLE) AS s_screen_name_length, min(screen_name_length) = max(screen_name_length) AS k_screen_name_length,
  avg(description_length::DOUBLE) AS m_description_length, stddev_pop(description_length::DOUBLE) AS s_description_length, min(description_length) = max(description_length) AS k_description_length,
  avg(account_age_days::DOUBLE) AS m_account_age_days, stddev_pop(account_age_days::DOUBLE) AS s_account_age_days, min(account_age_days) = max(account_age_days) AS k_account_age_days,
  avg(followings::DOUBLE) AS m_followings, stddev_pop(followings::DOUBLE) AS s_followings, min(followings) = max(followings) AS k_followings,
  avg(followers::DOUBLE) AS m_followers, stddev_pop(followers::DOUBLE) AS s_followers, min(followers) = max(followers) AS k_followers,
  avg(follow_ratio::DOUBLE) AS m_follow_ratio, stddev_pop(follow_ratio::DOUBLE) AS s_follow_ratio, min(follow_ratio) = max(follow_ratio) AS k_follow_ratio,
  avg(posts_per_day::DOUBLE) AS m_posts_per_day, stddev_pop(posts_per_day::DOUBLE) AS s_posts_per_day, min(posts_per_day) = max(posts_per_day) AS k_posts_per_day,
  avg(url_share::DOUBLE) AS m_url_share, stddev_pop(url_share::DOUBLE) AS s_url_share, min(url_share) = max(url_share) AS k_url_share,
  avg(mention_share::DOUBLE) AS m_mention_share, stddev_pop(mention_share::DOUBLE) AS s_mention_share, min(mention_share) = max(mention_share) AS k_mention_share,
  avg(hashtag_share::DOUBLE) AS m_hashtag_share, stddev_pop(hashtag_share::DOUBLE) AS s_hashtag_share, min(hashtag_share) = max(hashtag_share) AS k_hashtag_share,
  avg(mean_gap_s::DOUBLE) AS m_mean_gap_s, stddev_pop(mean_gap_s::DOUBLE) AS s_mean_gap_s, min(mean_gap_s) = max(mean_gap_s) AS k_mean_gap_s,
  avg(max_gap_s::DOUBLE) AS m_max_gap_s, stddev_pop(max_gap_s::DOUBLE) AS s_max_gap_s, min(max_gap_s) = max(max_gap_s) AS k_max_gap_s,
  avg(repetition_ratio::DOUBLE) AS m_repetition_ratio, stddev_pop(repetition_ratio::DOUBLE) AS s_repetition_ratio, min(repetition_ratio) = max(repetition_ratio) AS k_repetition_ratio,
  avg(post_count::DOUBLE) AS m_post_count, stddev_pop(post_count::DOUBLE) AS s_post_count, min(post_count) = max(post_count) AS k_post_count
FROM feature_rows)
SELECT user_id, source_rank,
  CASE WHEN screen_name_length IS NULL THEN NULL WHEN k_screen_name_length THEN 0.0 ELSE (screen_name_length::DOUBLE - m_screen_name_length) / s_screen_name_length END AS screen_name_length,
  CASE WHEN description_length IS NULL THEN NULL WHEN k_description_length THEN 0.0 ELSE (description_length::DOUBLE - m_description_length) / s_description_length END AS description_length,
  CASE WHEN account_age_days IS NULL THEN NULL WHEN k_account_age_days THEN 0.0 ELSE (account_age_days::DOUBLE - m_account_age_days) / s_account_age_days END AS account_age_days,
  CASE WHEN followings IS NULL THEN NULL WHEN k_followings THEN 0.0 ELSE (followings::DOUBLE - m_followings) / s_followings END AS followings,
  CASE WHEN followers IS NULL THEN NULL WHEN k_followers THEN 0.0 ELSE (followers::DOUBLE - m_followers) / s_followers END AS followers,
  CASE WHEN follow_ratio IS NULL THEN NULL WHEN k_follow_ratio THEN 0.0 ELSE (follow_ratio::DOUBLE - m_follow_ratio) / s_follow_ratio END AS follow_ratio,
  CASE WHEN posts_per_day IS NULL THEN NULL WHEN k_posts_per_day THEN 0.0 ELSE (posts_per_day::DOUBLE - m_posts_per_day) / s_posts_per_day END AS posts_per_day,
  CASE WHEN url_share IS NULL THEN NULL WHEN k_url_share THEN 0.0 ELSE (url_share::DOUBLE - m_url_share) / s_url_share END AS url_share,
  CASE WHEN mention_share IS NULL THEN NULL WHEN k_mention_share THEN 0.0 ELSE (mention_share::DOUBLE - m_mention_share) / s_mention_share END AS mention_share,
  CASE WHEN hashtag_share IS NULL THEN NULL WHEN k_hashtag_share THEN 0.0 ELSE (hashtag_share::DOUBLE - m_hashtag_share) / s_hashtag_share END AS hashtag_share,
  CASE WHEN mean_gap_s IS NULL THEN NULL WHEN k_mean_gap_s THEN 0.0 ELSE (mean_gap_s::DOUBLE - m_mean_gap_s) / s_mean_gap_s END AS mean_gap_s,
  CASE WHEN max_gap_s IS NULL THEN NULL WHEN k_max_gap_s THEN 0.0 ELSE (max_gap_s::DOUBLE - m_max_gap_s) / s_max_gap_s END AS max_gap_s,
  CASE WHEN repetition_ratio IS NULL THEN NULL WHEN k_repetition_ratio THEN 0.0 ELSE (repetition_ratio::DOUBLE - m_repetition_ratio) / s_repetition_ratio END AS repetition_ratio,
  CASE WHEN post_count IS NULL THEN NULL WHEN k_post_count THEN 0.0 ELSE (post_count::DOUBLE - m_post_count) / s_post_count END AS post_count,
  label
FROM feature_rows, st
