"""Operators on single texts and on pairs of texts, against plain versions.

All texts, credentials and addresses here are made up for the tests.
"""

import glob
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.llm import decontamination, licenses, near_duplicates, secrets, target_likeness, token_shards, url_filter
from tests.llm import brute

SCHEMA = "doc_id long, text string, n_words string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = "The of and to in is für été que password = token: AKIA% 中文 a\u00a0b x\ty".split(" ")
    some = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(40)]
    some += [s + " and more" for s in some[:15]]
    some += [
        None, "", "   \n\t", "one", "a b", "same " * 3000, "line\nline\n\nline\n", "é" * 70,
        "password='hunter22x' TOKEN : abcdefgh secret=abc", "AKIA" + "Q7" * 9 + " AKIA12",
        "deadbeef" * 4 + "z" + "0" * 23, "api_key=api_key=abcdef123 é passwd:\"x/y+z=1\"",
    ]
    return list(enumerate(some + some[-3:]))


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


def test_near_duplicates(table, texts):
    found = near_duplicates.near_duplicates(table, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.near_duplicates(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_benchmark_hits_and_removal(spark, table, texts):
    items = [(1, texts[0][1]), (2, "a b"), (3, None), (4, "  "), (5, texts[60][1]), (5, texts[3][1]), (None, texts[7][1])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_words in (2_000_000, 5):
        found = decontamination.benchmark_hits(table, benchmark, block_words=block_words).collect()
        for r in found:
            hit = sum(b - a for a, b in zip(r["hits"][::2], r["hits"][1::2]))
            assert (r.n_words, hit, r["items"]) == brute.benchmark_hits(r.text, items)
        clean = {r.doc_id for r in decontamination.without_benchmark(table, benchmark, block_words=block_words).collect()}
        assert clean == {r.doc_id for r in found if not r["hits"]}


def test_secrets(table, texts):
    known = dict(texts)
    for r in secrets.find_secrets(table).collect():
        base = [tuple(s) for s in r.spans if s.kind in ("assign", "access", "hex")]
        assert base == brute.base_secrets(known[r.doc_id])


def test_text_counts(table, texts):
    known = dict(texts)
    for r in target_likeness.judge_quality(table, [0] * 64, 0.0).collect():
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == brute.base_counts(known[r.doc_id])
        assert r.kept == (not r.base_failed)


def test_license_notices(spark):
    mit = licenses.TEMPLATES[3][1]
    rows = [
        (1, "Über uns. Released under the MIT License. Text. released under the  MIT license"),
        (2, "start " + mit.replace("person", "human") + " end"),
        (3, "A licence to sing, and the GNU is an animal."),
        (4, None),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    notices = {r.doc_id: [(dict(rows)[r.doc_id][n.start : n.end], n.license) for n in r.notices] for r in found}
    assert notices[1] == [("Released under the MIT License", "MIT"), ("released under the  MIT license", "MIT")]
    assert len(notices[2]) == 1 and notices[2][0][1] == "MIT" and notices[3] == notices[4] == []


def named(text):
    return [(text[start:end], name) for start, end, name, _ in licenses.scanner(licenses.TEMPLATES, 0.8)(text)]


@pytest.mark.parametrize("first", ["Licensed", "Distributed", "Released"])
def test_a_notice_may_differ_in_its_first_word(first):
    assert [name for _, name in named(f"Some prose. {first} under the MIT License.")] == ["MIT"]


@pytest.mark.parametrize(
    "text, name",
    [
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY-NC-SA 3.0.", "CC-BY-NC-SA-3.0"),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
            "CC-BY-NC-4.0",
        ),
        ("Licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.", "CC-BY-SA-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("Licensed under the GNU General Public License v3.0.", "GPL-3.0"),
        ("Distributed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("Licensed under GPLv2.", "GPL-2.0"),
        ("Licensed under the Mozilla Public License, version 2.0.", "MPL-2.0"),
        ("Licensed under the ISC License.", "ISC"),
        ("Released under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("Licensed under CC0 1.0.", "CC0-1.0"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ],
)
def test_variants_and_versions_are_told_apart(text, name):
    assert [n for _, n in named(f"Some prose. {text} More prose.")] == [name]


def test_every_template_is_its_own_licence():
    scan = licenses.scanner(licenses.TEMPLATES, 0.8)
    assert [n for _, t in licenses.TEMPLATES for *_, n, _ in scan(t)] == [n for n, _ in licenses.TEMPLATES]


@pytest.mark.parametrize("text", [licenses.TEMPLATES[2][1], licenses.TEMPLATES[3][1]])
@pytest.mark.parametrize("copies", [2, 3, 5])
def test_each_of_several_notices_in_a_row_is_found(text, copies):
    whole = "Some prose comes first.\n" + f"{text}\n" * copies + "More prose."
    assert named(whole) == [(text.rstrip("."), "MIT")] * copies


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(size):
    assert sorted(token_shards.permute(np.arange(size), size, 9).tolist()) == list(range(size))


def test_shards_give_back_the_texts(spark, table, texts):
    import base64

    ranks = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))
    shards = token_shards.write_shards(table.repartition(3), ranks, length=64, per_shard=32)
    files = sorted(glob.glob(shards.folder.removeprefix("file:") + "/part-*"))
    stored = [token_shards.read_shard(open(f, "rb").read(), 64) for f in files]
    assert [len(s) for s in stored[:-1]] == [32] * (len(stored) - 1) and sum(map(len, stored)) == shards.count
    assert sorted(r.slot for r in shards.index.collect()) == list(range(shards.count))
    joined, known = {}, dict(texts)
    for r in shards.index.collect():
        ids = stored[r.shard][r.record][: r.n_tokens].tolist()
        for doc_id in r.doc_ids:
            end = ids.index(256) if 256 in ids else len(ids)
            joined[doc_id] = joined.get(doc_id, 0) + end
            ids = ids[end + 1 :]
    assert joined == {i: len(t.encode()) for i, t in known.items() if t}


def test_url_verdicts(spark):
    urls = [
        None, "no address", "http://A.Example.NET/en/1?x", "https://shop.net", "x://example.com/de/1#a",
        "x://badexample.com/de/1", "https://www.cheap-pills.example.org/en/3", "https://museum-garden.example.org/en/3",
    ]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_filter.judge_urls(pages, url_filter.labelled_urls(spark), rules).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in found] == [brute.host_and_path(u) for u in urls]
    assert [r.rule for r in found] == [None, None, "example.net/en/", None, "example.com/de/", None, None, None]
    assert [found[k].verdict for k in (2, 4, 6, 7)] == ["allow", "block", "block", "allow"]


def test_empty_tables(spark, table):
    none = table.where(F.lit(False))
    assert near_duplicates.near_duplicates(none).count() == secrets.find_secrets(none).count() == 0
    assert licenses.find_licenses(none).count() == 0
