"""Small hand-made tables for the golden tests. All rows are made up for the tests."""

POST_SCHEMA = "user_id bigint, post_id bigint, text string, created_at string, label int"

# Golden posts: e-mail exclusion, repeats that differ by URL, a null text, a bad time, tied
# times, a termless post and URL-only posts.
GOLDEN_POSTS = [
    (1, 1, "buy now http://a.example/1", "2010-01-01 00:00:00", 1),
    (1, 2, "buy now http://a.example/2", "2010-01-01 00:01:00", 1),
    (1, 3, "@bob #deal mail me@x.com", "2010-01-01 00:04:00", 1),
    (2, 4, "hello world", "2010-01-02 00:00:00", 0),
    (2, 5, None, "2010-01-02 01:00:00", 0),
    (2, 6, "late", "not-a-date", 0),
    (3, 7, "aa bb", "2010-01-03 00:00:00", 0),
    (3, 8, "aa cc", "2010-01-03 00:00:00", 0),
    (4, 9, "aa bb", "2010-01-04 00:00:00", 0),
    (4, 10, "cc dd", "2010-01-04 00:00:10", 0),
    (4, 11, "!", "2010-01-04 00:00:30", 0),
    (5, 12, "http://a.example", "2010-01-05 00:00:00", 1),
    (5, 13, "www.b.test", "2010-01-06 00:00:00", 1),
]

# user -> (url, mention, hashtag, repetition, mean gap, max gap, pairwise, nearest)
GOLDEN_POST_STATS = {
    1: (2 / 9, 1 / 9, 1 / 9, 0.667, 120.0, 180.0, 1 / 3, 1 / 3),
    2: (0.0, 0.0, 0.0, 0.0, None, None, None, None),
    3: (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.336097, -0.327806),
    4: (0.0, 0.0, 0.0, 0.0, 15.0, 20.0, 0.0, 0.0),
    5: (0.5, 0.0, 0.0, 1.0, 86400.0, 86400.0, 0.0, -1.0),
}

PROFILE_SCHEMA = (
    "user_id bigint, created_at string, collected_at string, followings string, followers string, "
    "post_count string, screen_name_length bigint, description_length bigint, label int"
)

# Golden accounts with as_of = 2010-01-11 00:00:00:
# (user, created, followings, followers, post_count) -> (age, follow ratio, posts per day)
GOLDEN_ACCOUNTS = [
    ((1, "2010-01-01 00:00:00", "100", "9", "25"), (10, 10.0, 2.5)),
    ((2, "2010-01-07 23:00:00", "50", "0", "10"), (3, 0.0, 3.33)),
    ((3, "not-a-date", "abc", "4", "7"), (0, 0.0, 0.0)),
    ((4, "2010-02-01 00:00:00", "1", "15", "3"), (1, 0.062, 3.0)),
    ((5, "2010-01-10 12:00:00", "1", "79", "0"), (1, 0.013, 0.0)),
    ((6, "2009-01-11 00:00:00", "12.7", "2", "365"), (365, 4.0, 1.0)),
]

# A raw post file with a quote at a field start, a too-wide line, a short line, a blank line
# and a missing-value marker.
MALFORMED_POST_LINES = [
    "1\t1\tok\t2010-01-01 00:00:00",
    '1\t2\t"open quote\t2010-01-01 00:01:00',
    '1\t3\tclose" quote\t2010-01-01 00:02:00',
    "1\t4\ttoo\tmany\t2010-01-01 00:03:00",
    "1\t5\tshort",
    "",
    "1\t6\tNA\t2010-01-01 00:05:00",
]
