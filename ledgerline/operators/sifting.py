"""Telling apart rows that surely stand alone from those that may have company.

Most keys of a large table are often unique, or most rows have no match in another table. Sorting and shuffling whole
rows to find this out moves the whole table. Here only 64-bit hashes of keys are shuffled. Those looked for are marked
in a field of ``PLACES`` bits, which is broadcast and has the same size however large the tables are. A row whose bit is not set has no
match for certain. Rows whose bit is set are a superset of the matches, so an exact step has to follow on them alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 26  # 8 MB of bits


def sift(df: DataFrame, key: Column, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` (a 64-bit hash) is surely not in ``marked``, and those whose key may be.

    ``marked`` has the hashes looked for as its only column; they can repeat. A row without a key is among those that may be.
    """
    place = lambda hashed: F.pmod(hashed, F.lit(PLACES))
    word, bit = lambda hashed: F.shiftright(place(hashed), 6), lambda hashed: place(hashed).bitwiseAND(63).cast("int")
    one = F.col(f"`{marked.columns[0]}`")
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), bit(one))
    words = F.broadcast(marked.groupBy(word(one).alias("_word")).agg(F.bit_or(bits).alias("_bits")))
    tagged = df.withColumns({"_word": word(key), "_bit": bit(key)}).join(words, "_word", "left")
    found = F.coalesce(F.call_function("bit_get", F.col("_bits"), F.col("_bit")) == 1, F.col("_bit").isNull())
    return tuple(tagged.filter(side).select(*(F.col(f"`{c}`") for c in df.columns)) for side in (~found, found))


def sift_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` surely occurs once, and all others; rows of one key are never parted."""
    hashed = F.xxhash64(key)
    repeated = df.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    return sift(df, hashed, repeated)
