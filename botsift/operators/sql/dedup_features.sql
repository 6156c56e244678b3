SELECT user_id, source_rank, screen_name_length, description_length, account_age_days, followings, followers, follow_ratio, posts_per_day, url_share, mention_share, hashtag_share, mean_gap_s, max_gap_s, repetition_ratio, post_count, label FROM (
  SELECT *, row_number() OVER (PARTITION BY screen_name_length, description_length, account_age_days, followings, followers, follow_ratio, posts_per_day, url_share, mention_share, hashtag_share, mean_gap_s, max_gap_s, repetition_ratio, post_count ORDER BY source_rank, user_id, label) AS pos FROM feature_rows
) WHERE pos = 1
