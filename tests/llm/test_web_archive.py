"""Packages are written and read back; the result is compared with the pages themselves."""

from __future__ import annotations

import base64
import hashlib
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from formcast.llm.web_archive import (INDEX, RECORDS, archive_pages, archived_pages, parse_record, read_packages,
                                      stored_members, warc_record)
from formcast.sources.tables import read_table

PAGES = "page_id bigint, url string, html string"


def expected(rows, least=0):
    payloads = [((html or "").encode(), key) for key, _, html in rows]
    first = {}
    for payload, key in payloads:
        if key is not None:
            first[payload] = min(key, first.get(payload, key))
    out = Counter()
    for payload, key in payloads:
        later = key is not None and len(payload) >= least and key > first[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out[key, len(payload), digest, "revisit" if later else "response", first[payload] if later else None] += 1
    return out


def test_whole_table(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.page_id, r.url, r.html) for r in read_table(spark, folder, "pages").collect()]
        assert Counter(tuple(r) for r in archived_pages(spark, folder).collect()) == expected(rows)


def test_odd_pages(spark):
    html = "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>"
    rows = [(5, "u", html), (3, "u\r\nX: y", html), (3, None, html), (None, "u", html), (7, "u", None), (8, "u", ""),
            (9, "ü", "é漢" * 400_000), (10, "u", "a"), (11, "u", "a")]
    pages = spark.createDataFrame(rows, PAGES)
    for least in (0, 2):
        got = read_packages(archive_pages(pages, least)).collect()
        assert Counter(tuple(r) for r in got) == expected(rows, least)


def test_no_pages(spark):
    assert read_packages(archive_pages(spark.createDataFrame([], PAGES))).count() == 0


def test_packages_are_plain_zip_files_of_stored_members(spark):
    packages = archive_pages(spark.createDataFrame([(1, "u", "hello")], PAGES)).collect()
    path = packages[0].package.removeprefix("file:")
    with zipfile.ZipFile(path) as package, pa.OSFile(path) as file:
        members = stored_members(file)
        assert set(members) == set(package.namelist()) == {INDEX, RECORDS}
        for name, member in members.items():
            assert file.read_at(member.size, member.start) == package.read(name)


def test_zip64_directory(tmp_path, monkeypatch):
    """Small files written as if they were past the limits of the plain format."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = str(tmp_path / "wide.zip")
    with zipfile.ZipFile(path, "w") as package:
        for k in range(3):
            package.writestr(f"{k}.txt", f"number {k} " * 10)
        package.writestr("packed.txt", "a" * 100, zipfile.ZIP_DEFLATED)
    with pa.OSFile(path) as file:
        members = stored_members(file)
        assert set(members) == {"0.txt", "1.txt", "2.txt"}
        assert file.read_at(members["2.txt"].size, members["2.txt"].start) == b"number 2 " * 10


def test_directory_marks_inside_a_member(tmp_path):
    path = str(tmp_path / "marks.zip")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("a.bin", b"PK\x06\x07" + b"\xff" * 40)
    with pa.OSFile(path) as file:
        member = stored_members(file)["a.bin"]
        assert file.read_at(member.size, member.start) == b"PK\x06\x07" + b"\xff" * 40


def test_record_round_trip():
    record = parse_record(warc_record(4, "http://a/", b"x\r\n\r\ny", "D", None))
    assert (record["payload"], record["payload_bytes"], record["X-Page-ID"]) == (b"x\r\n\r\ny", 6, "4")
    with pytest.raises(KeyError):
        parse_record(b"WARC/1.1\r\n\r\n")
