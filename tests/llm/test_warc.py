"""Test WARC round trips and archives from other writers. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from holdfast import cli
from holdfast.llm.warc import (
    find_archives,
    normalise_archives,
    read_records,
    write_archives,
)
from holdfast.runtime import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"

# Synthetic test data: a page that looks like a WARC record, and a URL attempting header injection.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    (1, "http://a.example/é x\r\nPage-ID: 99", "<p>größe</p>"),
    (2, None, "<p>größe</p>"),
    (None, "http://b.example", "<p>größe</p>"),
    (3, "http://c.example", None),
    (4, "http://c.example", ""),
    (5, "http://d.example", FAKE_WARC_RECORD),
    (5, "http://d.example", FAKE_WARC_RECORD),
    (-6, "http://e.example", generate_text(1, 300_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def build_warc_record(content: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: {len(content)}\r\n\r\n"
    )
    return header.encode() + content + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("min_bytes", "originals"), [(0, {1: 2, None: 2, 3: 4}), (1, {1: 2, None: 2})]
)
def test_round_trip_stores_duplicates_as_revisits_of_largest_page_id(
    spread_spark, out_dir, min_bytes, originals
):
    pages = with_conflicting_columns(
        create_small_df(spread_spark, PAGES, SCHEMA), "sha1", "payload", "n"
    )
    archives = write_archives(
        pages, f"file://{out_dir}/whole", min_bytes, archive_bytes=900
    )
    normalised = normalise_archives(archives, f"{out_dir}/members")
    actual = [
        (
            r.page_id,
            r.record_type,
            r.refers_to,
            r.payload_bytes,
            r.payload_digest,
            r.payload,
        )
        for r in read_records(normalised, split_bytes=100_000).collect()
    ]
    expected = [
        (
            (page_id, "revisit", originals[page_id], len(payload), digest(html), None)
            if page_id in originals
            else (page_id, "response", None, len(payload), digest(html), payload)
        )
        for page_id, _, html in PAGES
        for payload in [(html or "").encode()]
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    records = [
        build_warc_record(b""),
        build_warc_record(bytes(range(256)) * 9000),
        build_warc_record(b"x"),
    ]
    for folder in ("a", "b"):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "crawl 1.warc.gz").write_bytes(
            gzip.compress(b"".join(records))
        )
    archives = find_archives(spark, str(tmp_path / "in"))
    normalised = normalise_archives(archives.union(archives), str(tmp_path / "out"))

    results = normalised.collect()
    assert len({result.path for result in results}) == len(results) == 2
    for result in results:
        archive = Path(result.path).read_bytes()
        entries = [
            json.loads(line) for line in Path(result["index"]).read_text().splitlines()
        ]
        members = [archive[entry["offset"] :][: entry["length"]] for entry in entries]
        assert b"".join(members) == archive
        assert [zlib.decompress(member, 31) for member in members] == records
        assert (result.n_records, result.n_bytes, result.error) == (
            3,
            len(archive),
            None,
        )
    assert read_records(normalised, split_bytes=3000).count() == 6


def test_recovers_records_before_corruption(spark, tmp_path):
    valid_record = build_warc_record(b"whole")
    # Deliberately corrupted for the test.
    files = {
        "cut": gzip.compress(
            valid_record + build_warc_record(generate_text(2, 50_000).encode())
        )[:-5000],
        "short": gzip.compress(valid_record + build_warc_record(b"0123456789")[:-9]),
        "junk": gzip.compress(valid_record + b"<html>\r\n\r\n"),
        "unsized": gzip.compress(
            valid_record + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"
        ),
        "plain": valid_record,
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths = create_small_df(
        spark, [(None,), *((str(tmp_path / name),) for name in files)], "path string"
    )
    results = normalise_archives(paths, str(tmp_path / "out")).collect()
    actual = {
        Path(row.original).name: (row.n_records, bool(row.error)) for row in results
    }
    assert actual == dict.fromkeys(files, (1, True)) | {
        "plain": (0, True),
        "empty": (0, False),
    }


def test_cli_normalises_archives_in_a_folder(spark, tmp_path, out_dir):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(build_warc_record(b"a") + build_warc_record(b"b"))
    )
    cli.main(
        ["run", "seekable_archives", str(tmp_path), "--out", out_dir], ["holdfast.llm"]
    )
    manifest = spark.read.parquet(f"{out_dir}/results/seekable_archives")
    assert [row.payload for row in read_records(manifest).collect()] == [b"a", b"b"]


def test_empty_input_produces_no_records(spark, out_dir):
    archives = write_archives(create_small_df(spark, [], SCHEMA), out_dir)
    assert read_records(normalise_archives(archives, out_dir)).collect() == []
