"""Conversations as ordered streams of turns.

A conversation is never gathered: its turns meet in one task, sorted, and pass one by one, so a
conversation may be longer than a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 4096


def turn_order() -> list[Column]:
    """Sort keys of turns within a conversation: by turn, nulls first, then by role and text.

    Of the text only the first characters and a hash take part, so tables without the whole text sort alike.
    """
    text = F.coalesce("text", F.lit(""))
    keys = {"turn": F.col("turn"), "_role": F.coalesce("role", F.lit("")), "_start": F.left(text, F.lit(40)), "_hash": F.xxhash64(text)}
    return [column.alias(name) for name, column in keys.items()]


ORDER = ("turn", "_role", "_start", "_hash")


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows in one partition, by ``first`` and then in the order of :func:`turn_order`."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *ORDER)


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns))


def batched(found: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    found = iter(found)
    while part := list(islice(found, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), schema.types)], schema=schema)
