"""Ingest from text files at listed paths."""

from pathlib import Path

import pytest

from botsift.plans.ingest import NoAcceptedFileError, ingest_from_paths

# Made-up accounts and posts.
POSTS = "1\t10\thello\t2010-01-01 00:00:00\n1\t10\thello\t2010-01-01 00:00:00\r\n\r\n2\tx\tNA\t2010-01-02 00:00:00\r"
ACCOUNT = "1\t2009-01-01 00:00:00\t2010-01-01 00:00:00\t1\t2\t3\t4\t5\n"
MANIFEST = [
    ("in/bad {users}.txt", "accounts", 1, 0), ("in/gone.txt", "accounts", 0, 1),
    ("in/posts 100%.txt", "posts", 1, 0), ("in/narrow.txt", "posts", 0, 1), ("in/missing.txt", "posts", 0, 2),
]


@pytest.fixture()
def manifest(spark, workdir):
    files = {MANIFEST[0][0]: ACCOUNT, MANIFEST[2][0]: POSTS, "in/narrow.txt": "a\tb\tc\n", "in/unlisted.txt": POSTS}
    Path(workdir, "in").mkdir()
    for name, text in files.items():
        Path(workdir, name).write_bytes(text.encode())
    return spark.createDataFrame(MANIFEST, "path string, kind string, label int, source_rank int")


def test_loads_present_files_and_reports_the_others(spark, manifest, workdir):
    tables = ingest_from_paths(spark, manifest, workdir, f"{workdir}/out")
    posts = sorted(((r.user_id, r.post_id, r.text, r.path, r.label) for r in tables["posts"].collect()), key=str)
    path = "in/posts 100%.txt"
    assert posts == [(1, 10, "hello", path, 1)] * 2 + [(2, None, None, path, 1)]
    assert [(r.user_id, r.path, r.source_rank) for r in tables["accounts"].collect()] == [(1, "in/bad {users}.txt", 0)]
    audit = lambda name: spark.read.parquet(f"{workdir}/out/audit/{name}").collect()
    assert {r.path: r.status for r in audit("gate")} == {
        "in/bad {users}.txt": "accepted", "in/gone.txt": "no_data", path: "accepted",
        "in/narrow.txt": "wrong_width", "in/missing.txt": "no_data",
    }
    assert {r.path for r in audit("absent")} == {"in/gone.txt", "in/missing.txt"}
    counts = {r.path: (r.physical_lines, r.loaded_lines, r.missing_lines) for r in audit("reconciliation")}
    assert counts[path] == (4, 3, 1) and counts["in/gone.txt"] == (0, 0, 0)


def test_fails_without_an_accepted_file_of_a_kind(spark, manifest, workdir):
    with pytest.raises(NoAcceptedFileError):
        ingest_from_paths(spark, manifest.where("path not like '%100%'"), workdir, f"{workdir}/out")
    assert spark.read.parquet(f"{workdir}/out/audit/gate").count() == 4
