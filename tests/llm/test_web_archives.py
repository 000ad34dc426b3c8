"""Pages written to WARC archives and read back, against plain rules over the same rows."""

from __future__ import annotations

import base64
import gzip
import hashlib

from kiln.llm import web_archives as archives

DATE = "2026-01-31T00:00:00Z"
SCHEMA = "page_id bigint, url string, html string, payload string, record_type string"


def test_round_trip_with_odd_pages(spark, tmp_path):
    # Made-up pages: nulls, empty pages, one that looks like a record, a long one, repeats and clashing columns.
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x", 6: "WARC/1.1\r\n\r\n" * 5, 7: "y" * (17 << 20), 8: "\0\r\n\r\n"}
    rows = [(i, None if i == 5 else f"http://a.example/ {i}", h, "p", "t") for i, h in html.items()] + [(None, None, "x", "p", "t"), (8, "u", html[8], "", "")]
    pages = archives.page_records(spark.createDataFrame(rows, SCHEMA))
    archives.write_archives(archives.resolve_revisits(pages, "page_id"), str(tmp_path / "w"), DATE)
    got = archives.read_archives(spark, str(tmp_path / "w")).collect()
    assert len(got) == len(rows)
    kept = {(h or ""): max(i for i, x in html.items() if (x or "") == (h or "")) for h in html.values()}
    for r in got:
        page = int(r.record_id.removeprefix("urn:page:") or 5)
        text = html[page] or ""
        own = kept[text] == page and r.record_id != "urn:page:"
        assert r.record_type == ("response" if own else "revisit")
        assert r.refers_to == (None if own else f"urn:page:{kept[text]}")
        assert r.payload == (bytearray(text.encode()) if own else None)
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_records_stand_in_gzip_members_and_small_payloads_stay(spark, tmp_path):
    pages = archives.page_records(spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id bigint, url string, html string"))
    archives.write_archives(archives.resolve_revisits(pages, "page_id", least_bytes=5).coalesce(1), str(tmp_path / "w"), DATE)
    data = b"".join(p.read_bytes() for p in (tmp_path / "w").glob("part-*"))
    assert data.count(b"\x1f\x8b\x08") == 2
    assert gzip.decompress(data).count(b"WARC-Type: response\r\n") == 2


def test_revisits_of_older_archives_find_the_new_original(spark, tmp_path):
    pages = archives.page_records(spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id bigint, url string, html string"))
    archives.write_archives(archives.resolve_revisits(pages, "page_id"), str(tmp_path / "old"), DATE)
    old = archives.read_archives(spark, str(tmp_path / "old")).select("record_id", "uri", "payload", "payload_digest", "payload_bytes")
    newer = archives.page_records(spark.createDataFrame([(3, "v", "same")], "page_id bigint, url string, html string")).select(*old.columns)
    got = {r.record_id: (r.record_type, r.refers_to) for r in archives.resolve_revisits(old.union(newer), "record_id").collect()}
    assert got == {"urn:page:1": ("revisit", "urn:page:3"), "urn:page:2": ("revisit", "urn:page:3"), "urn:page:3": ("response", None)}
    lost = archives.resolve_revisits(old.where("payload is null"), "record_id").first()
    assert (lost.record_type, lost.refers_to) == ("revisit", None)


def test_no_pages(spark, tmp_path):
    none = archives.resolve_revisits(archives.page_records(spark.createDataFrame([], SCHEMA)), "page_id")
    archives.write_archives(none, str(tmp_path / "w"), DATE)
    assert archives.read_archives(spark, str(tmp_path / "w")).count() == 0
