from botsift.operators import posts as po
from botsift.operators.coordination import coordinated_accounts
from tests.data import POST_SCHEMA


def groups_of(spark, posts, folder):
    rows = [(user, k, text, at, 0) for k, (user, text, at) in enumerate(posts)]
    valid = po.valid_posts(spark.createDataFrame(rows, POST_SCHEMA))
    return {r.user_id: tuple(r)[1:] for r in coordinated_accounts(valid, folder).collect()}


def test_accounts_need_two_texts_within_a_minute(spark, workdir):
    posts = [
        # One and two share two texts, one of them exactly a minute apart and across a slot's end.
        (1, "deal http://a.example", "2010-01-01 00:00:30"), (2, "deal http://b.example", "2010-01-01 00:01:30"),
        (1, "sale", "2010-01-02 00:00:00"), (2, "sale", "2010-01-02 00:00:00"),
        # Three meets two in two texts, and so joins the group of one.
        (3, "news", "2010-01-03 00:00:10"), (2, "news", "2010-01-03 00:00:05"), (3, "sale", "2010-01-02 00:00:59"),
        # Four is a second too late with its second text, five only repeats one text.
        (4, "sale", "2010-01-02 00:00:10"), (4, "deal", "2010-01-01 00:02:31"),
        (5, "sale", "2010-01-02 00:00:10"), (5, "sale", "2010-01-02 00:00:11"),
        # Texts of nothing but addresses don't count.
        (6, "http://a.example", "2010-01-01 00:00:00"), (7, "http://b.example", "2010-01-01 00:00:00"),
        (6, "www.c.example", "2010-01-02 00:00:00"), (7, "www.d.example", "2010-01-02 00:00:00"),
        (6, "sale", "2010-01-09 00:00:00"), (7, "sale", "2010-01-09 00:00:00"),
    ]
    expected = {1: (1, 3, 1), 2: (1, 3, 2), 3: (1, 3, 1)}
    assert groups_of(spark, posts, f"{workdir}/one") == expected
    assert groups_of(spark, posts[::-1] * 2, f"{workdir}/two") == expected


def test_no_posts_give_no_groups(spark, workdir):
    assert coordinated_accounts(po.valid_posts(spark.createDataFrame([], POST_SCHEMA)), workdir).isEmpty()
