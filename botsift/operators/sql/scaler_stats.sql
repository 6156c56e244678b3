SELECT 'screen_name_length' AS feature, count(screen_name_length) AS non_null, avg(screen_name_length::DOUBLE) AS mean, stddev_pop(screen_name_length::DOUBLE) AS std, min(screen_name_length)::DOUBLE AS min, max(screen_name_length)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'description_length' AS feature, count(description_length) AS non_null, avg(description_length::DOUBLE) AS mean, stddev_pop(description_length::DOUBLE) AS std, min(description_length)::DOUBLE AS min, max(description_length)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'account_age_days' AS feature, count(account_age_days) AS non_null, avg(account_age_days::DOUBLE) AS mean, stddev_pop(account_age_days::DOUBLE) AS std, min(account_age_days)::DOUBLE AS min, max(account_age_days)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'followings' AS feature, count(followings) AS non_null, avg(followings::DOUBLE) AS mean, stddev_pop(followings::DOUBLE) AS std, min(followings)::DOUBLE AS min, max(followings)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'followers' AS feature, count(followers) AS non_null, avg(followers::DOUBLE) AS mean, stddev_pop(followers::DOUBLE) AS std, min(followers)::DOUBLE AS min, max(followers)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'follow_ratio' AS feature, count(follow_ratio) AS non_null, avg(follow_ratio::DOUBLE) AS mean, stddev_pop(follow_ratio::DOUBLE) AS std, min(follow_ratio)::DOUBLE AS min, max(follow_ratio)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'posts_per_day' AS feature, count(posts_per_day) AS non_null, avg(posts_per_day::DOUBLE) AS mean, stddev_pop(posts_per_day::DOUBLE) AS std, min(posts_per_day)::DOUBLE AS min, max(posts_per_day)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'url_share' AS feature, count(url_share) AS non_null, avg(url_share::DOUBLE) AS mean, stddev_pop(url_share::DOUBLE) AS std, min(url_share)::DOUBLE AS min, max(url_share)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'mention_share' AS feature, count(mention_share) AS non_null, avg(mention_share::DOUBLE) AS mean, stddev_pop(mention_share::DOUBLE) AS std, min(mention_share)::DOUBLE AS min, max(mention_share)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'hashtag_share' AS feature, count(hashtag_share) AS non_null, avg(hashtag_share::DOUBLE) AS mean, stddev_pop(hashtag_share::DOUBLE) AS std, min(hashtag_share)::DOUBLE AS min, max(hashtag_share)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'mean_gap_s' AS feature, count(mean_gap_s) AS non_null, avg(mean_gap_s::DOUBLE) AS mean, stddev_pop(mean_gap_s::DOUBLE) AS std, min(mean_gap_s)::DOUBLE AS min, max(mean_gap_s)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'max_gap_s' AS feature, count(max_gap_s) AS non_null, avg(max_gap_s::DOUBLE) AS mean, stddev_pop(max_gap_s::DOUBLE) AS std, min(max_gap_s)::DOUBLE AS min, max(max_gap_s)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'repetition_ratio' AS feature, count(repetition_ratio) AS non_null, avg(repetition_ratio::DOUBLE) AS mean, stddev_pop(repetition_ratio::DOUBLE) AS std, min(repetition_ratio)::DOUBLE AS min, max(repetition_ratio)::DOUBLE AS max FROM feature_rows
UNION ALL
SELECT 'post_count' AS feature, count(post_count) AS non_null, avg(post_count::DOUBLE) AS mean, stddev_pop(post_count::DOUBLE) AS std, min(post_count)::DOUBLE AS min, max(post_count)::DOUBLE AS max FROM feature_rows
