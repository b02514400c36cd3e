"""Archives written, read back and filtered; odd pages, foreign and damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from scanlake.llm import warc

PAGES = [
    (1, "http://a.org/", "<p>same</p>"), (2, "http://b.org/", "<p>same</p>"), (7, None, "<p>same</p>"), (3, "http://c.org/x\r\ny: z", None),
    (4, "", ""), (5, "http://é.org/", "é\r\n\r\nWARC/1.1\r\n\r\n😀"), (6, "http://d.org/", "x\n" * 300_000), (8, "http://e.org/", "tie"), (8, "http://e.org/", "tie"),
    (None, "http://f.org/", "<p>same</p>"), (None, "http://f.org/", "no id"),
]


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write(spark, folder, pages, least_bytes=0):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as payload", "3 as kept")
    warc.write_pages(warc.with_revisits(table, least_bytes), folder)
    return warc.read_archives(spark, folder)


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, tmp_dir):
    got = sorted((r.warc_record_id, r.warc_type, r.warc_refers_to, r.warc_payload_digest, bytes(r.payload)) for r in _write(spark, f"{tmp_dir}/a", PAGES).collect())
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        kept = max((i for i, _, h in PAGES if (h or "") == (html or "") and i is not None), default=None)
        refers_to = None if page_id == kept else f"<urn:page:{kept}>"
        want.append((f"<urn:page:{'' if page_id is None else page_id}>", "revisit" if refers_to else "response", refers_to, _digest(payload), b"" if refers_to else payload))
    assert got == sorted(want, key=lambda r: (r[0], r[1], r[2] or ""))


def test_small_payloads_are_always_stored(spark, tmp_dir):
    found = _write(spark, f"{tmp_dir}/a", [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], least_bytes=3)
    assert sorted((r.warc_record_id, r.warc_type) for r in found.collect()) == [
        ("<urn:page:1>", "response"), ("<urn:page:2>", "response"), ("<urn:page:3>", "revisit"), ("<urn:page:4>", "response"),
    ]
    assert _write(spark, f"{tmp_dir}/none", []).isEmpty()


def test_filters_skip_blocks_unread(spark, tmp_path):
    # made-up records; the second one's block is shorter than stated, which only reading it would reveal
    records = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nX-Note: first\r\n line\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <b>\r\nContent-Length: 99\r\n\r\nshort\r\n\r\n"
    )
    (tmp_path / "one.warc").write_bytes(records)
    columns = "warc_record_id string, x_note string, payload binary"
    for where in ({"warc_type": "warcinfo"}, {"warc_type": "warcinfo|request", "x_note": "first.*"}, {"x_note": ".*"}):
        found = warc.read_archives(spark, str(tmp_path), columns, where)
        assert [(r.warc_record_id, r.x_note, bytes(r.payload)) for r in found.collect()] == [("<a>", "first line", b"info")]
    assert warc.read_archives(spark, str(tmp_path), columns, {"warc_type": "info"}).isEmpty()
    assert warc.read_archives(spark, str(tmp_path), "warc_record_id string").count() == 2
    with pytest.raises(Exception, match="ends inside a record's block"):
        warc.read_archives(spark, str(tmp_path), columns).collect()


def test_archives_with_a_gzip_member_for_each_record(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{}>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "two.warc.gz").write_bytes(b"".join(gzip.compress(record.format(i).encode()) for i in range(50)))
    found = warc.read_archives(spark, str(tmp_path / "two.warc.gz"), where={"warc_record_id": "<(?!7>).*"})
    assert {(r.warc_record_id, bytes(r.payload)) for r in found.collect()} == {(f"<{i}>", b"abc") for i in range(50) if i != 7}
