import datetime as dt

import pytest
from pyspark.sql import functions as F

from botsift.functions import numeric, parse, text


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_exact_matches_python_round(spark):
    values = [i / 80 for i in range(0, 400)] + [1 / 16, 2.675, 0.0005, 1.0005]
    got = one_column(spark, values, lambda c: numeric.round_exact(c, 3), "double")
    assert got == [round(v, 3) for v in values]


def test_round_scaled_rounds_halves_to_even(spark):
    got = one_column(spark, [1 / 80, 0.0625, 2 / 3], lambda c: numeric.round_scaled(c, 3), "double")
    assert got == [0.012, 0.062, 0.667]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2010-01-02 03:04:05", dt.datetime(2010, 1, 2, 3, 4, 5)),
        ("2010-01-02T03:04:05", dt.datetime(2010, 1, 2, 3, 4, 5)),
        ("  2010-01-02 03:04:05 ", dt.datetime(2010, 1, 2, 3, 4, 5)),
        ("2010-01-02", dt.datetime(2010, 1, 2)),
        ("2010-02-30 00:00:00", None),
        ("2010-01-01 24:00:00", None),
        ("Sat Mar 06 10:11:12 +0000 2010", None),
        ("2010", None),
        ("NA", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_time(spark, raw, expected):
    assert one_column(spark, [raw], parse.parse_time) == [expected]


def test_parse_time_strict_rejects_other_layouts(spark):
    values = ["2010-01-02 03:04:05", "2010-01-02", "2010-01-02T03:04:05", " 2010-01-02 03:04:05",
              "2010-01-02 03:04:05\n"]
    got = one_column(spark, values, parse.parse_time_strict)
    assert got == [dt.datetime(2010, 1, 2, 3, 4, 5), None, None, None, None]


def test_parse_count(spark):
    values = ["12", "12.7", "12.0", "1e3", "-3.9", "+4", ".5", "NA", "", None, "oops", "7d", "Infinity",
              "123456789012345678"]
    got = one_column(spark, values, parse.parse_count)
    assert got == [12, 12, 12, 1000, -3, 4, 0, 0, 0, 0, 0, 0, 0, 123456789012345678]


def test_parse_int(spark):
    got = one_column(spark, ["42", "-7", " 42", "4.0", "99999999999999999999", None], parse.parse_int)
    assert got == [42, -7, None, None, None, None]


def test_tokens_and_shares(spark):
    df = spark.createDataFrame(
        [("@bob #deal mail me@x.com",), ("(me@x.com) a　b",), ("",), ("me@x.com, http#@",)], "t string"
    )
    tokens = df.select(text.tokens_without_emails(F.col("t")).alias("k"))
    shares = tokens.select(*[c.alias(n) for n, c in text.symbol_share_columns(F.col("k")).items()])
    rows = [tuple(r) for r in shares.collect()]
    assert rows[0] == pytest.approx((0.0, 1 / 3, 1 / 3))
    assert rows[1] == pytest.approx((0.0, 1 / 3, 0.0))  # bracketed address is not an e-mail
    assert rows[2] == (0.0, 0.0, 0.0)
    assert rows[3] == (1.0, 1.0, 1.0)  # "me@x.com," starts like an e-mail and is left out


def test_strip_urls(spark):
    values = ["buy now http://a.example/1", "awwww.x rest", "bare http here", "HTTP://KEEP.me",
              "  www.only.test  ", "x http://y "]
    got = one_column(spark, values, text.strip_urls)
    assert got == ["buy now", "a rest", "bare http here", "HTTP://KEEP.me", "", "x"]


def test_terms_use_full_unicode_lowercase(spark):
    got = one_column(spark, ["ΟΔΟΣ Hello_World x 42 ΣΑΣ"], text.post_terms)
    assert got == [["οδος", "hello_world", "42", "σας"]]
