"""Packing token sequences of documents into as few training sequences as possible.

Documents are tokenised and closed with an end id; only documents longer than a sequence are
cut. The pieces are dealt over partitions, and each partition packs its own by best fit, longest
first. How good that is follows from lower bounds: a dual-feasible function
rounds piece lengths so that no sequence can hold more than 1 in rounded lengths,
hence the rounded lengths of all pieces add up to no more than the number of
sequences any packing needs. While the partitions together use more sequences than
the bound, sequences with room in them are exchanged: their pieces meet those of other
partitions and are packed again. The result is kept where it needs fewer
sequences. The exchange ends when the bound is reached or no sequence was saved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import shared_encoder, tokenizer_json
from ledgerline.session import stored
from ledgerline.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
TOKENIZER = "word_bpe_49k.json"
PIECES_PER_PARTITION = 100_000
ENCODED_AT_ONCE = 1000  # documents

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE = "sequence_id long, offset long, roomy boolean"


def _cut(json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(json), np.array([END_ID], np.uint32)
        for batch in batches:
            for first in range(0, batch.num_rows, ENCODED_AT_ONCE):
                part = batch.slice(first, ENCODED_AT_ONCE)
                ids, starts = encoder.encode(part["text"])
                rows = []
                for doc, a, b in zip(part["doc_id"].to_pylist(), starts, starts[1:]):
                    whole = np.append(ids[a:b], end).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), CAPACITY)):
                        own = whole[start : start + CAPACITY]
                        rows.append((doc, piece, start, len(own), zlib.crc32(own.tobytes())))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], [c.split()[0] for c in PIECE.split(", ")]
                )

    return run


def best_fit(lengths: list[int], capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence and offset of every piece, and the room left in each sequence; longest pieces first.

    ``rooms`` has one bit per amount of room that some sequence has, so the tightest fit is one look-up.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        left[at] = room - size
        with_room[left[at]].append(at)
        rooms |= 1 << left[at]
    return sequence, offset, left


def fewest_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below; ``counts[n]`` is the number of pieces of length n.

    Takes the best of two families of dual-feasible functions: one counts pieces too long to share a
    sequence with any piece of at least some length as whole sequences and
    ignores shorter ones, the other rounds lengths to multiples of 1/k.
    """
    counts = counts.astype(object)  # exact whole numbers of any size
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1).astype(object)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    best = -(-total[-1] // capacity)
    for least in range(1, capacity // 2 + 1):
        middle = total[capacity - least] - total[least - 1]
        best = max(best, number[-1] - number[capacity - least] - (-middle // capacity))
    for k in range(1, 31):
        exact = sizes * (k + 1) % capacity == 0
        fine = (counts * sizes)[exact].sum() * k + (counts * (sizes * (k + 1) // capacity))[~exact].sum() * capacity
        best = max(best, -(-fine // (capacity * k)))
    return int(best)


def _packed(turn: int):
    """Packs a partition; pieces that come with a place keep it unless packing anew saves a sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        sequence, offset, left = best_fit(table["length"].to_pylist())
        fresh = len(left) < len(set(table["sequence_id"].to_pylist())) if "sequence_id" in table.column_names else True
        if fresh:
            first = (turn << 56) + (TaskContext.get().partitionId() << 32)
            places = [first + sequence, offset, np.array(left)[sequence] > 0]
            table = table.select([c.split()[0] for c in PIECE.split(", ")])
            for name, values in zip(("sequence_id", "offset", "roomy"), places):
                table = table.append_column(name, pa.array(values))
        yield from table.to_batches(max_chunksize=10_000)

    return run


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` (the columns of ``PIECE``) with ``sequence_id`` and ``offset``; lengths are 1 to ``CAPACITY``."""
    sizes = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # CAPACITY rows at most
    counts = np.zeros(CAPACITY + 1, np.int64)
    for row in sizes:
        counts[row.length] = row.n
    bound = fewest_sequences(counts)
    dealt = lambda df, *keys: df.repartition(max(1, -(-df.count() // PIECES_PER_PARTITION)), F.xxhash64(*keys))

    placed = stored(dealt(pieces, "doc_id", "piece", "ids_crc32").mapInArrow(_packed(0), f"{PIECE}, {PLACE}"))
    used = lambda df: df.filter("offset = 0").count()
    done, used_now, turn = [], used(placed), 0
    while used_now > bound:
        turn += 1
        roomy = placed.filter("roomy")
        again = stored(dealt(roomy, F.lit(turn), "sequence_id").mapInArrow(_packed(turn), f"{PIECE}, {PLACE}"))
        saved = used(roomy) - used(again)
        done.append(placed.filter("not roomy"))
        placed, used_now = again, used_now - saved
        if not saved:
            break
    for part in done:
        placed = placed.unionByName(part)
    return placed.drop("roomy")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of every row of ``docs`` (doc_id, text; other columns are ignored) with its place.

    A null or empty text is a piece that holds only the end id. Rows that repeat a doc_id are packed one by one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return pack(stored(texts.mapInArrow(_cut(tokenizer_json(TOKENIZER, tokenizer_dir)), PIECE)))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return packed_documents(read_table(spark, data_dir, "documents"))
