import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from meterhouse.llm import urls
from meterhouse.llm.capture_index import (
    archive_and_index,
    build_capture_histories,
    loser_tree_merge,
)
from meterhouse.llm.warc import read_archives, write_archives
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import to_multiset, rows

PAGES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz, html string"
NOON = datetime(2024, 3, 10, 12)


def sha1_base32(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_of_edge_case_pages(spark, tmp_path):
    # The HTML and URL that mimic WARC headers are synthetic test data.
    pages = [
        (5, "http://a.test/", NOON, "<p>é😀\0</p>"),
        (3, "http://b.test/", datetime(2024, 3, 10, 2, 30, 0, 120), "<p>é😀\0</p>"),
        (6, "http://c.test/ x\r\nWARC-Type: revisit", NOON, "\r\n\r\nWARC/1.1\r\n\r\n"),
        (7, None, None, None),
        (8, "", NOON, ""),
        (8, "", NOON, ""),
        (None, "http://d.test/", NOON, ""),
        (9, "http://e.test/", NOON, "x" * 2**24),
    ]
    archive_dir = str(tmp_path / "crawl")
    write_archives(
        add_conflicting_columns(
            table(spark, pages, PAGES_SCHEMA), "text sha1 date original"
        ),
        archive_dir,
    )
    records = read_archives(spark, archive_dir)
    refers_to = {5: 3, 8: 7}
    assert to_multiset(
        records, "page_id", "payload_bytes", "payload_digest", "refers_to"
    ) == Counter(
        (i, len((html or "").encode()), sha1_base32(html), refers_to.get(i))
        for i, _, _, html in pages
    )
    by_page_id = {record.page_id: record for record in records.collect()}
    assert (by_page_id[3].fetched_at, by_page_id[3].payload) == (
        pages[1][2],
        pages[1][3].encode(),
    )
    assert (by_page_id[5].record_type, by_page_id[5].payload) == ("revisit", None)
    assert by_page_id[6].url == "http://c.test/%20x%0D%0AWARC-Type:%20revisit"

    archive_data = Path(by_page_id[5].archive.removeprefix("file:")).read_bytes()
    revisit = gzip.decompress(
        archive_data[by_page_id[5].offset :][: by_page_id[5].length]
    ).decode()
    assert (
        revisit.startswith("WARC/1.1\r\n")
        and f"WARC-Refers-To: {by_page_id[3].record_id}" in revisit
    )


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = table(
        spark, [(i, "u", NOON, "abc"[: 2 + i // 2]) for i in range(4)], PAGES_SCHEMA
    )
    index = archive_and_index(pages, str(tmp_path / "crawl"), min_revisit_bytes=3)
    assert dict(rows(index, "page_id", "refers_to")) == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


def test_histories_are_ordered_across_ranges_and_archives(spark, tmp_path, rng):
    hosts = ["hot.test"] * 10 + [
        "www.HOT.test",
        "a.test",
        "é.test",
        "😀.test",
        "￮.test",
    ]
    pages = [
        (
            i,
            f"http://{rng.choice(hosts)}/",
            NOON + timedelta(rng.randrange(90)),
            str(i % 50),
        )
        for i in range(600)
    ]
    write_archives(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path / "crawl"), archive_bytes=20_000
    )
    captures = read_archives(spark, str(tmp_path / "crawl"))
    index = (
        build_capture_histories(captures, captures_per_task=70)
        .orderBy("position")
        .collect()
    )
    assert len({row.archive for row in index}) > 6
    assert [row.position for row in index] == sorted(row.page_id for row in index)
    sort_keys = [(row.url_key, row.fetched_at, row.record_id) for row in index]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter(row.url_key for row in index).values()
    assert [row.capture_no for row in index] == [
        i + 1 for n in capture_counts for i in range(n)
    ]


def test_merges_existing_index_with_new_captures(spark):
    schema = "url string, fetched_at timestamp_ntz, record_id string, capture_no int, position int"
    existing_rows = [("a.test", NOON, "old a", 1, 0), ("b.test", NOON, "old b", 1, 1)]
    new_rows = [("a.test", NOON - timedelta(1), "new a", None, None)]
    captures = add_conflicting_columns(
        table(spark, existing_rows + new_rows, schema), "run rank before open_key note"
    )
    index = build_capture_histories(captures)
    assert sorted(rows(index, "position", "record_id", "capture_no", "note")) == [
        (0, "new a", 1, "mine"),
        (1, "old a", 2, "mine"),
        (2, "old b", 1, "mine"),
    ]


@pytest.mark.parametrize("fault", ["ends inside", "does not match"])
def test_corrupt_archive_raises(spark, tmp_path, fault):
    write_archives(
        table(spark, [(1, "u", NOON, "payload")], PAGES_SCHEMA), str(tmp_path / "crawl")
    )
    (archive,) = (tmp_path / "crawl").rglob("*.warc.gz")
    # Deliberately corrupt the archive for the test.
    corrupted = gzip.compress(
        gzip.decompress(archive.read_bytes()).replace(b"payload", b"PAYLOAD")
    )
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad/a.warc.gz").write_bytes(
        corrupted[:-9] if fault == "ends inside" else corrupted
    )
    with pytest.raises(PythonException, match=fault):
        read_archives(spark, str(tmp_path / "bad")).collect()


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert (
        archive_and_index(
            table(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl")
        ).count()
        == 0
    )


def test_url_keys(spark):
    expected_keys = {
        "HTTPS://user@www.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.com.:8080": "com,example,m:8080)/",
        "http://10.0.0.1/x": "10.0.0.1)/x",
        None: "-",
    }
    df = table(spark, zip(expected_keys), "url string")
    assert dict(rows(df.withColumn("key", urls.sort_key(col("url"))))) == expected_keys


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge([sorted(run) for run in runs])) == sorted(
        sum(runs, [])
    )
