"""Token sequences in length-delimited binary records, with an index for shuffled reads.

A data file is a row of records; each is

    8 bytes   length of the payload, little-endian
    4 bytes   masked CRC-32 of these 8 bytes
    payload   8 bytes document id, then the token ids, 2 or 4 bytes each, little-endian
    4 bytes   masked CRC-32 of the payload

A checksum is masked (rotated, plus a constant) because payloads that hold checksums themselves would
weaken it. Ids take 2 bytes when the vocabulary has at most 65,536 entries. Beside each data file
lies an index file with the start of every record, 8 bytes each, so a training job
can read records in any order. Documents are in ascending order of their ids over all files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.files import new_file, read_file
from ledgerline.llm.tokens import shared_encoder, tokenizer_json
from ledgerline.session import shared_folder, stored
from ledgerline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
NO_ID = -(2**63)  # stands for a null document id
ENCODED_AT_ONCE = 1000  # documents
FILES = "part int, file string, width int, n_records long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_record(file: pa.NativeFile) -> bytes | None:
    """The payload of the record at the file's position; None at the end. Raises ``ValueError`` on damage."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or masked(body[:size]) != struct.unpack("<I", body[size:])[0]:
        raise ValueError("damaged record")
    return body[:size]


def _writer(json: str, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(json), np.array([END_ID], np.uint32)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 65_536 else 4
        name, out = new_file(folder, ".tokens")
        at, tokens, starts_of_records = 0, 0, []
        with out:
            for batch in batches:
                for first in range(0, batch.num_rows, ENCODED_AT_ONCE):
                    part = batch.slice(first, ENCODED_AT_ONCE)
                    ids, starts = encoder.encode(part["text"])
                    for doc, a, b in zip(part["doc_id"].to_pylist(), starts, starts[1:]):
                        whole = np.append(ids[a:b], end).astype(f"<u{width}")
                        record = framed(struct.pack("<q", NO_ID if doc is None else doc) + whole.tobytes())
                        out.write(record)
                        starts_of_records.append(at)
                        at, tokens = at + len(record), tokens + len(whole)
        _write_index(folder, name, starts_of_records)
        row = (TaskContext.get().partitionId(), name, width, len(starts_of_records), tokens)
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "file", "width", "n_records", "n_tokens"), row))])

    return run


def _write_index(folder: str, name: str, starts: list[int]) -> None:
    from ledgerline.llm.files import opened

    system, path = opened(folder)
    with system.open_output_stream(f"{path}/{name}.index") as out:
        out.write(np.array(starts, "<u8").tobytes())


def write_tokens(docs: DataFrame, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text) to ``folder``; one row per file, in the order of ``part``.

    A null text has only the end id. Rows that repeat a doc_id follow each other; rows without one come first.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = stored(in_order.mapInArrow(_writer(tokenizer_json(TOKENIZER, tokenizer_dir), folder), FILES.replace("int", "long")))
    return files.filter("n_records > 0")


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.to_pylist():
                rows, start = [], source["before"]
                with read_file(folder, source["file"]) as file:
                    for _ in range(source["n_records"]):
                        payload = read_record(file)
                        if payload is None:
                            raise ValueError(f"{source['file']} ends early")
                        doc = struct.unpack("<q", payload[:8])[0]
                        ids = np.frombuffer(payload, f"<u{source['width']}", offset=8).astype("<u4")
                        rows.append((None if doc == NO_ID else doc, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                names = [c.split()[0] for c in DOCUMENTS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return run


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record; ``start`` counts the ids of all records before it."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    # A number of partitions, or Spark would merge the few names of files into one.
    return placed.repartition(max(1, files.count()), "file").mapInArrow(_reader(folder), DOCUMENTS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as token records and describe each document from the files."""
    folder = shared_folder(spark, "tokens")
    return read_tokens(write_tokens(read_table(spark, data_dir, "documents"), folder), folder)
