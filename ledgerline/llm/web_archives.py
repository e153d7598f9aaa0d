"""Web pages in WARC archives that can be read from any record.

An archive is a Zstandard file in the seekable format: records are grouped into frames that can be decompressed on
their own, and a seek table at the end lists the sizes of all frames. An index maps every record to its archive, its frame's
place and its offset inside the frame, so reading one page means one short read. Any Zstandard
tool can still unpack the whole file.

Pages with the same content of at least ``LEAST_SHARED_BYTES`` are stored once: the one with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.files import new_file, read_file
from ledgerline.session import shared_folder, stored
from ledgerline.sources.tables import read_table

LEAST_SHARED_BYTES = 100
FRAME_BYTES = 1 << 20  # uncompressed; a larger record has a frame of its own
ARCHIVE_BYTES = 1 << 30  # compressed

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and of its last bytes
PAGE_URN = "urn:page:"
NO_PAGE = "none"
INDEX = "record_id string, archive string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None) -> str:
    return f"<{PAGE_URN}{NO_PAGE if page_id is None else page_id}>"


def _page_id(record: str | None) -> int | None:
    value = (record or NO_PAGE).strip("<>").removeprefix(PAGE_URN)
    return None if value == NO_PAGE else int(value)


def to_record(page: dict, date: str) -> bytes:
    """One WARC record; ``page`` has page_id, url, payload, digest and first_id (the page it repeats, or None)."""
    repeats = page["first_id"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = http if repeats else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if repeats else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~")
    if repeats:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(page["first_id"])
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """WARC fields, HTTP fields and payload of the record at ``start``, and where the next one begins."""
    split = data.index(b"\r\n\r\n", start)
    fields = _fields(data[start:split])
    end = split + 4 + int(fields["Content-Length"])
    body = data.index(b"\r\n\r\n", split + 4, end)
    return fields, _fields(data[split + 4 : body]), data[body + 4 : end], end + 4


class Archive:
    """An archive being written; ``places`` lists the finished records as rows of ``INDEX``."""

    def __init__(self, folder: str):
        self.name, self.file = new_file(folder, ".warc.zst")
        self.coder = zstandard.ZstdCompressor(level=3)
        self.size, self.frames, self.places = 0, [], []
        self.waiting, self.waiting_bytes = [], 0

    def add(self, record: str, data: bytes) -> None:
        if self.waiting and self.waiting_bytes + len(data) > FRAME_BYTES:
            self.end_frame()
        self.waiting.append((record, data))
        self.waiting_bytes += len(data)

    def end_frame(self) -> None:
        frame = self.coder.compress(b"".join(data for _, data in self.waiting))
        self.file.write(frame)
        start = 0
        for record, data in self.waiting:
            self.places.append((record, self.name, self.size, len(frame), start, len(data)))
            start += len(data)
        self.frames.append((len(frame), start))
        self.size += len(frame)
        self.waiting, self.waiting_bytes = [], 0

    def close(self) -> None:
        if self.waiting:
            self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def _writer(folder: str, date: str):
    names = [c.split()[0] for c in INDEX.split(", ")]

    def rows(places: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for page in batch.to_pylist():
                archive = archive or Archive(folder)
                archive.add(record_id(page["page_id"]), to_record(page, date))
                if archive.size >= ARCHIVE_BYTES:
                    archive.close()
                    yield rows(archive.places)
                    archive = None
        if archive:
            archive.close()
            yield rows(archive.places)

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to ``folder``; returns the index of all records.

    A null html is an empty page. Rows that repeat the smallest page_id of equal pages are all responses.
    ``date`` is the time of the crawl.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = digested.filter(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    shared = stored(shared.filter("n > 1").drop("n"))
    first = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("first_id")
    records = digested.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", first)
    return stored(records.mapInArrow(_writer(folder, date), INDEX))


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Compressed and uncompressed size of every frame of an open archive."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    return list(struct.iter_unpack("<II", file.read_at(8 * count, end - 9 - 8 * count)))


def read_record(folder: str, place: dict) -> bytes:
    """The record that a row of the index points to, read without the rest of its archive."""
    with read_file(folder, place["archive"]) as file:
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(place["frame_bytes"], place["frame_start"]))
    return frame[place["record_start"] : place["record_start"] + place["record_bytes"]]


def _described(data: bytes) -> Iterator[tuple]:
    start = 0
    while start < len(data):
        fields, http, payload, start = parse_record(data, start)
        digest, repeats = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
        if not repeats and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        refers_to = _page_id(fields.get("WARC-Refers-To")) if repeats else None
        yield _page_id(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, fields["WARC-Type"], refers_to


def _reader(folder: str):
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with read_file(folder, name) as file:
                    at = 0
                    for size, whole in seek_table(file):
                        data = zstandard.ZstdDecompressor().decompress(file.read_at(size, at), max_output_size=whole)
                        at += size
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*_described(data)), kinds)], names)

    return run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Page, payload size and digest, kind and reference of every record in the archives of ``index``."""
    archives = index.select("archive").distinct()
    # A number of partitions, or Spark would merge the few names of archives into one.
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(_reader(folder), RECORDS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table as archives and describe each page from them."""
    folder = shared_folder(spark, "warc")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
