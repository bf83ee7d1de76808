"""Web archives of Zstandard frames: written from page tables and read back record by record.

An archive starts with a skippable frame that holds a dictionary, followed by one compressed
frame for each WARC record. A reader loads the dictionary first and can then decode any record by
itself. Spark's text writer stores the frames, so archives go to any file system that Spark can
write, and a repeated task replaces its own file. What it puts after each row is an empty
skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table, text_bytes, text_slices
from shelfcast.session import scratch_path, staged

#: Skippable frames: the number that marks a dictionary, and an empty frame of another number.
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
ZSTD_DICTIONARY, ZSTD_FRAME = b"\x37\xa4\x30\xec", b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 32 << 10
STEP = 16 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, problem string")


def warc_record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """An HTTP response, or a revisit of the record ``refers_to`` that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", re.sub(r"\s", "%20", uri)),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records`` (``record_id``, ``uri``, ``payload``, ``refers_to``) as archives below
    ``path``, one for each partition. Each has a dictionary trained on its own first records, if
    they are enough to train one."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in text_slices(batches, "payload"):
            made = [warc_record(*row) for row in zip(*(batch[c].to_pylist() for c in ("record_id", "uri", "payload", "refers_to")))]
            frames = []
            if packer is None:
                try:
                    words = zstandard.train_dictionary(DICTIONARY_BYTES, made, k=200, d=8)
                    frames.append(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
                except zstandard.ZstdError:
                    words = None
                packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
            frames += map(packer.compress, made)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    (records.select("record_id", "uri", "payload", "refers_to").mapInArrow(compress, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path))


def archive_records(archive: bytes) -> Iterator[bytes | str]:
    """The decompressed records of an archive; a text in place of what can't be decoded."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        kind, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if kind >> 4 == DICTIONARY_FRAME >> 4:
            if at == 0 and kind == DICTIONARY_FRAME:
                words = bytes(view[8:8 + size])
                if words[:4] == ZSTD_FRAME:
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                if words[:4] != ZSTD_DICTIONARY:
                    yield "dictionary not readable"
                    return
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        try:
            while not frame.eof:
                if at >= len(view):
                    yield "archive ends within a record"
                    return
                piece = view[at:at + STEP]
                parts.append(frame.decompress(piece))
                at += len(piece)
            at -= len(frame.unused_data)
        except zstandard.ZstdError:
            # Without its end, the next frame has no known place.
            yield "frame not readable"
            return
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")[1:]
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes | str) -> tuple:
    """The columns of ``RECORD``. ``problem`` says what is wrong with a record and is null for a sound one."""
    if isinstance(record, str):
        return (None,) * 7 + (record,)
    head, end, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind, length = fields.get("warc-type"), fields.get("content-length", "")
    block, problem = rest[:-4], None
    if not (head.startswith(b"WARC/1.") and end):
        problem = "no WARC header"
    elif not (kind and fields.get("warc-record-id") and fields.get("warc-date")):
        problem = "header incomplete"
    elif not length.isdecimal() or int(length) != len(block) or rest[-4:] != b"\r\n\r\n":
        problem = "length differs from header"
    http, payload = block.partition(b"\r\n\r\n")[::2] if fields.get("content-type", "").startswith("application/http") else (b"", block)
    size = _fields(http).get("content-length", "") if http else ""
    scheme, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if scheme.lower() != "sha1":
        digest = ""
    elif len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    if kind == "revisit":
        n_bytes, payload = int(size) if size.isdecimal() else None, None
    else:
        n_bytes, actual = len(payload), hashlib.sha1(payload).hexdigest()
        if not problem and size.isdecimal() and int(size) != n_bytes:
            problem = "payload length differs from header"
        elif not problem and digest and digest.lower() != actual:
            problem = "payload differs from its digest"
        digest = digest or actual
    link = [fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to")]
    return link[0], kind, fields.get("warc-target-uri"), link[1], digest.lower() or None, n_bytes, payload, problem


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, one row each: ``record_id``, ``type``,
    ``target_uri``, ``refers_to``, ``payload_digest`` (lowercase hex SHA-1), ``payload_bytes``,
    ``payload`` and ``problem``.

    ``problem`` is null for a sound record. It names a missing header field, a length or digest
    that differs, or an archive that can't be read further; the records before that point stay. A
    revisit has no payload; its size and digest are those of the full one. An archive is held by
    one task while it is read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for row in map(parse_record, archive_records(archive.as_py())):
                    rows.append(row)
                    held += len(row[6] or b"") + 500
                    if held > STEP << 7:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def page_records(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Records for ``pages`` (``page_id``, ``url``, ``html``). Of equal payloads of at least
    ``least`` bytes, the one with the largest id is a response and the others revisit it. Null html
    is an empty payload. Pages without an id are responses that nothing refers to; rows that repeat
    the largest id are all responses."""
    payload = text_bytes(F.col("html"))
    size, digest = F.octet_length(payload), F.sha2(payload, 256)
    known = pages.where(F.col("page_id").isNotNull() & (size >= least)).select("page_id", digest.alias("sum"))
    # Only copies are looked up again, and by id and digest, so that a page copied a million times is no hot key.
    known = staged(known.distinct(), "page-digests")
    first = known.groupBy("sum").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    most = first.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * 1000 > most  # at most a thousand digests
    revisits = (known.join(F.broadcast(first.where(common)), "sum").unionByName(
        known.join(first.where(~common), "sum")).where("page_id != kept_id").select("page_id", "sum", "kept_id"))
    return (pages.select("page_id", "url", payload.alias("payload"), digest.alias("sum")).join(revisits, ["page_id", "sum"], "left")
            .select(_record_id("page_id").alias("record_id"), F.coalesce("url", F.lit("")).alias("uri"), "payload",
                    F.when(F.col("kept_id").isNotNull(), _record_id("kept_id")).alias("refers_to")))


def _record_id(page_id: str):
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``pages`` table to archives, read these back and describe each record."""
    path = scratch_path(spark, "archives")
    write_archives(page_records(read_corpus_table(spark, data_dir, "pages")), path)
    records = read_archives(spark, path)
    page = [F.regexp_extract(c, "^urn:page:(.+)$", 1).try_cast("long").alias(name) for c, name in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return records.select(page[0], "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page[1], "problem")
