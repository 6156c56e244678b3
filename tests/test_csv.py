from botsift.sources import csv


def test_round_trip_keeps_awkward_text(spark, workdir):
    # made-up texts with quotes, tabs, newlines, edge spaces and non-ASCII characters
    texts = ['say "hi"', "tab\there", "two\nlines", "  padded  ", "naïve ΟΔΟΣ 塔 😀", "\"", "a,b", "cr\r\nlf", None]
    df = csv.as_text(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string"))
    csv.write_csv(df, f"{workdir}/out")
    back = csv.read_csv_strings(spark, f"{workdir}/out", ["id", "text"])
    got = {int(r.id): r.text for r in back.collect()}
    assert got == {i: t for i, t in enumerate(texts)}


def test_empty_string_may_read_back_as_null(spark, workdir):
    df = spark.createDataFrame([("1", "")], "id string, text string")
    csv.write_csv(df, f"{workdir}/e")
    assert csv.read_csv_strings(spark, f"{workdir}/e", ["id", "text"]).collect()[0].text in ("", None)
