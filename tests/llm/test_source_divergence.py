"""Distances between sources against their SQL statement."""

import random

import duckdb

from botsift.llm.queries import SOURCE_DIVERGENCE_SQL
from botsift.llm.source_divergence import source_divergence

COLUMNS = "text string, lang string, source string, item int"


def statement_rows(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR, item INTEGER)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    return sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def test_matches_the_statement(spark):
    rng = random.Random(9)
    vocabulary = ["the", "The", "Öl", "öl", "été", "data", "spark", "x9y", "语言", "rare", "a_b"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = []
    for k in range(600):
        source = "hot" if k % 3 else f"s{k % 7}"
        rows.append((" ".join(rng.choices(vocabulary, k=rng.randrange(30))), rng.choice(["en", "de", None]), source, k))
    rows += [(None, None, None, 1), ("", "en", "silent", 2), ("...", "xx", "one", 3), ("word", "xx", "two", 4)]
    rows += [("long " * 50_000, "en", "s1", 5)] + [("copy of a text", "de", "copies", 6)] * 40
    found = source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(5))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == statement_rows(rows)


def test_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).collect() == []
