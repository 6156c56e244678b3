import random

import numpy as np
import pytest

from botsift.llm import repeated_passages as passages
from botsift.llm.repeated_passages import repeated_passages
from botsift.llm.words import shingles, word_list

SCHEMA = "doc_id long, text string, copy_of string"


def words(rng, n):
    return " ".join(f"w{rng.randrange(10**7)}" for _ in range(n))


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(3)
    one, two, three = words(rng, 60), words(rng, 51), words(rng, 50)
    changed = one.split()
    changed[30] = "other"
    short = words(rng, 40)
    phrase = words(rng, 5)
    rows = [
        (1, f"{words(rng, 100)} {one} {words(rng, 30)}"),
        (2, f"{words(rng, 20)} {one}"),
        (3, f"{' '.join(changed)} {words(rng, 80)}"),
        (4, words(rng, 300)),
        (5, None),
        (6, ""),
        (7, "just three words"),
        (8, f"{words(rng, 40)} {two.upper()}"),
        (9, f"{two} {words(rng, 2000)}"),
        (10, f"{words(rng, 20)} {short} {words(rng, 60)}"),
        (11, f"{words(rng, 40)} {short} {words(rng, 60)}"),
        (None, one),
        (20, three),
        (21, three),
        (21, three),
        # One phrase in many surroundings ties documents that share nothing else.
        *[(100 + k, f"{words(rng, 60)} {phrase} {words(rng, 60)}") for k in range(40)],
        *[(200 + k, f"{words(rng, 10)} {one} {phrase}") for k in range(40)],
    ]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    result = repeated_passages(table).collect()
    assert len(result) == len(rows) - 1
    return {r.doc_id: r for r in result}


def test_exact_repeats_are_found_where_they_stand(found):
    assert [tuple(p) for p in found[2].passages] == [(20, 80)]
    assert [tuple(p) for p in found[9].passages] == [(0, 51)]
    assert [tuple(p) for p in found[21].passages] == [(0, 50)]
    assert all([tuple(p) for p in found[200 + k].passages][0][:1] == (10,) for k in range(40))


def test_a_changed_word_does_not_hide_a_repeat(found):
    assert found[3].component_id == 1 and [tuple(p) for p in found[3].passages] == [(0, 60)]


def test_first_copies_and_clean_documents_have_no_passages(found):
    for i in (1, 4, 5, 6, 7, 8, 10, 11, 20, *range(100, 140)):
        assert found[i].passages == [] and found[i].component_id == i and found[i].copy_of == []


def edited(text, rng, every):
    """The text with one word in each run of ``every`` words replaced."""
    out = text.split()
    for k in range(rng.randrange(every), len(out), every):
        out[k] = f"x{rng.randrange(10**7)}"
    return " ".join(out)


def test_nearly_all_near_repeats_share_a_signature():
    rng = random.Random(11)
    hits = 0
    for _ in range(600):
        hashes = shingles(word_list(words(rng, 50)), 5)
        # Of 46 shingles each, 41 in common make a similarity of 0.804.
        other = np.append(hashes[:41], shingles(word_list(words(rng, 9)), 5))
        one, two = (set(passages.compact_windows(h, 46)[0].tolist()) for h in (hashes, other))
        hits += bool(one & two)
    assert hits >= 0.98 * 600


def test_near_repeats_are_found_behind_a_first_document_with_another_passage(spark, monkeypatch):
    # One signature for all stretches: every document is tied to the first one, which has nothing in common.
    def one_window(hashes, least):
        return np.array([1]), np.array([0]), np.array([len(hashes) - least])

    monkeypatch.setattr(passages, "compact_windows", one_window)
    rng = random.Random(12)
    families = [words(rng, 120) for _ in range(5)]
    rows = [(0, words(rng, 120))]
    # A word changes in each run of 45, so no exact stretch of 50 words is left.
    rows += [(1 + k, families[k % 5] if k < 5 else edited(families[k % 5], rng, 45)) for k in range(15)]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].component_id for i in range(16)] == [0, *[1 + k % 5 for k in range(15)]]


def test_a_document_ties_two_earlier_ones_that_are_not_similar(spark):
    rng = random.Random(13)
    rows = []
    for k in range(0, 90, 3):
        whole = words(rng, 50).split()
        one, two = whole.copy(), whole.copy()
        one[12], two[37] = "one", "two"
        rows += [(k + n, f"{words(rng, 30)} {' '.join(text)} {words(rng, 30)}") for n, text in enumerate((one, two, whole))]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].component_id for i in range(90)] == [i - i % 3 for i in range(90)]
    assert all(found[k + 2].copy_of == [k, k + 1] for k in range(0, 90, 3))


def test_every_similar_pair_is_tied(spark):
    rng = random.Random(14)
    families = [words(rng, 90) for _ in range(4)]
    rows = [(i, edited(families[i % 4], rng, 20 + i)) for i in range(60)]
    hashes = [shingles(word_list(text), 5) for _, text in rows]
    component = list(range(60))
    for i in range(60):
        for j in range(i):
            if passages.shared_passages(hashes[i], hashes[j], 46, 0.8):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].component_id for i in range(60)] == component
    assert len(set(component)) > 4


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_alike_around_a_common_run_are_compared_once(spark, monkeypatch):
    compared, counts = passages._compared, []
    monkeypatch.setattr(passages, "_compared", lambda texts, pairs, *rest: counts.append(pairs.count()) or compared(texts, pairs, *rest))
    totals = []
    for n in (12, 24):
        # Made up: n documents hold one long passage, and n others quote 30 words of it, each from another place.
        rng, counts[:] = random.Random(n), []
        own = lambda count: [f"w{rng.randrange(10**9)}" for _ in range(count)]
        passage = own(30 * n)
        texts = [own(60) + passage + own(60) for _ in range(n)] + [own(60) + passage[30 * k : 30 * k + 30] + own(60) for k in range(n)]
        rows = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
        found = {r.doc_id: r.component_id for r in passages.repeated_passages(rows).collect()}
        assert found == {k: 0 if k < n else k for k in range(2 * n)}
        totals.append(sum(counts))
    assert totals[1] < 2.5 * totals[0]
