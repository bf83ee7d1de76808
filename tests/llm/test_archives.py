"""Web archives: round trip, revisits, dictionaries and damaged records. All pages are made up."""

import hashlib
import struct

import pytest
import zstandard

from shelfcast.llm import warc

LONG = "<p>" + "Maßstab une fois " * 100 + "</p>"
ROWS = [(1, "http://a.example/x y", LONG), (2, "http://b.example", LONG), (7, None, LONG), (3, "http://c.example", "short"),
        (4, "http://d.example", "short"), (5, "http://e.example", None), (6, "http://f.example", ""), (None, "http://g.example", LONG),
        (8, "http://h.example", "é" * 2_000_000), (9, "u\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n" * 90), (9, "again", "\r\n\r\nWARC/1.1\r\n" * 90)]


def archive(spark, rows, partitions=2):
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, payload string")
    path = warc.scratch_path(spark, "test-archives")
    warc.write_archives(warc.page_records(pages).repartition(partitions), path)
    return path


def test_pages_come_back_whole(spark):
    got = warc.read_archives(spark, archive(spark, ROWS)).collect()
    assert len(got) == len(ROWS) and {r.problem for r in got} == {None}
    pages = {f"urn:page:{'' if i is None else i}": (html or "").encode() for i, _, html in ROWS}
    assert all(r.payload_digest == hashlib.sha1(pages[r.record_id]).hexdigest() and r.payload_bytes == len(pages[r.record_id]) for r in got)
    assert all(bytes(r.payload) == pages[r.record_id] for r in got if r.type == "response")
    assert {r.record_id: r.refers_to for r in got if r.type == "revisit"} == {"urn:page:1": "urn:page:7", "urn:page:2": "urn:page:7"}
    assert {r.payload for r in got if r.type == "revisit"} == {None}


def test_many_pages_share_a_dictionary(spark):
    rows = [(k, f"http://x.example/{k}", f"<html><title>{k}</title>" + " ".join(f"word{(k * j) % 977}" for j in range(200))) for k in range(400)]
    path = archive(spark, rows, partitions=1)
    files = spark.read.format("binaryFile").load(path).collect()
    assert [struct.unpack_from("<I", f.content)[0] for f in files] == [warc.DICTIONARY_FRAME]
    assert {r.record_id: bytes(r.payload).decode() for r in warc.read_archives(spark, path).collect()} == {f"urn:page:{k}": html for k, _, html in rows}


def test_empty_table_gives_no_records(spark):
    assert warc.read_archives(spark, archive(spark, [])).count() == 0


@pytest.mark.parametrize("change, problem", [
    (lambda r: r.replace(b"WARC/1.1", b"XARC/1.1"), "no WARC header"),
    (lambda r: r.replace(b"WARC-Date", b"Other"), "header incomplete"),
    (lambda r: r.replace(b"text body", b"text bod"), "length differs from header"),
    (lambda r: r.replace(b"text body", b"next body"), "payload differs from its digest"),
    (lambda r: r, None)])
def test_damaged_records_are_named(change, problem):
    record = warc.warc_record("urn:page:1", "http://a.example", b"text body")
    assert warc.parse_record(change(record))[-1] == problem


def test_unreadable_frames_end_an_archive():
    record = warc.warc_record("urn:page:1", "http://a.example", b"text body")
    frame = zstandard.compress(record)
    assert list(warc.archive_records(frame + frame)) == [record, record]
    assert list(warc.archive_records(frame + frame[:-3])) == [record, "archive ends within a record"]
    assert list(warc.archive_records(frame + b"no frame at all")) == [record, "frame not readable"]


def test_compressed_dictionary_is_loaded():
    records = [warc.warc_record(f"urn:page:{k}", "http://a.example", b"number %d " % k * 40) for k in range(300)]
    words = zstandard.train_dictionary(4096, records, k=200, d=8)
    packer = zstandard.ZstdCompressor(dict_data=words)
    packed = zstandard.compress(words.as_bytes())
    data = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + b"".join(map(packer.compress, records))
    assert list(warc.archive_records(data)) == records
