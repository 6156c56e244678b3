SELECT 'screen_name_length' AS feature, median(screen_name_length::DOUBLE) AS median, count(screen_name_length) AS non_null FROM feature_rows
UNION ALL
SELECT 'description_length' AS feature, median(description_length::DOUBLE) AS median, count(description_length) AS non_null FROM feature_rows
UNION ALL
SELECT 'account_age_days' AS feature, median(account_age_days::DOUBLE) AS median, count(account_age_days) AS non_null FROM feature_rows
UNION ALL
SELECT 'followings' AS feature, median(followings::DOUBLE) AS median, count(followings) AS non_null FROM feature_rows
UNION ALL
SELECT 'followers' AS feature, median(followers::DOUBLE) AS median, count(followers) AS non_null FROM feature_rows
UNION ALL
SELECT 'follow_ratio' AS feature, median(follow_ratio::DOUBLE) AS median, count(follow_ratio) AS non_null FROM feature_rows
UNION ALL
SELECT 'posts_per_day' AS feature, median(posts_per_day::DOUBLE) AS median, count(posts_per_day) AS non_null FROM feature_rows
UNION ALL
SELECT 'url_share' AS feature, median(url_share::DOUBLE) AS median, count(url_share) AS non_null FROM feature_rows
UNION ALL
SELECT 'mention_share' AS feature, median(mention_share::DOUBLE) AS median, count(mention_share) AS non_null FROM feature_rows
UNION ALL
SELECT 'hashtag_share' AS feature, median(hashtag_share::DOUBLE) AS median, count(hashtag_share) AS non_null FROM feature_rows
UNION ALL
SELECT 'mean_gap_s' AS feature, median(mean_gap_s::DOUBLE) AS median, count(mean_gap_s) AS non_null FROM feature_rows
UNION ALL
SELECT 'max_gap_s' AS feature, median(max_gap_s::DOUBLE) AS median, count(max_gap_s) AS non_null FROM feature_rows
UNION ALL
SELECT 'repetition_ratio' AS feature, median(repetition_ratio::DOUBLE) AS median, count(repetition_ratio) AS non_null FROM feature_rows
UNION ALL
SELECT 'post_count' AS feature, median(post_count::DOUBLE) AS median, count(post_count) AS non_null FROM feature_rows
