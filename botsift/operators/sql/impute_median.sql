SELECT user_id, source_rank,
  coalesce(screen_name_length::DOUBLE, (SELECT median(screen_name_length::DOUBLE) FROM feature_rows)) AS screen_name_length,
  coalesce(description_length::DOUBLE, (SELECT median(description_length::DOUBLE) FROM feature_rows)) AS description_length,
  coalesce(account_age_days, (SELECT median(account_age_days) FROM feature_rows)::BIGINT) AS account_age_days,
  coalesce(followings, (SELECT median(followings) FROM feature_rows)::BIGINT) AS followings,
  coalesce(followers, (SELECT median(followers) FROM feature_rows)::BIGINT) AS followers,
  coalesce(follow_ratio, (SELECT median(follow_ratio) FROM feature_rows)::DOUBLE) AS follow_ratio,
  coalesce(posts_per_day, (SELECT median(posts_per_day) FROM feature_rows)::DOUBLE) AS posts_per_day,
  coalesce(url_share, (SELECT median(url_share) FROM feature_rows)::DOUBLE) AS url_share,
  coalesce(mention_share, (SELECT median(mention_share) FROM feature_rows)::DOUBLE) AS mention_share,
  coalesce(hashtag_share, (SELECT median(hashtag_share) FROM feature_rows)::DOUBLE) AS hashtag_share,
  coalesce(mean_gap_s, (SELECT median(mean_gap_s) FROM feature_rows)::DOUBLE) AS mean_gap_s,
  coalesce(max_gap_s, (SELECT median(max_gap_s) FROM feature_rows)::DOUBLE) AS max_gap_s,
  coalesce(repetition_ratio, (SELECT median(repetition_ratio) FROM feature_rows)::DOUBLE) AS repetition_ratio,
  coalesce(post_count, (SELECT median(post_count) FROM feature_rows)::BIGINT) AS post_count,
  label
FROM feature_rows
