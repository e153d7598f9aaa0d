"""Equi-joins that stay balanced when a few keys own a large share of the rows.

A sort-merge join sends every row of a key to one task. When one customer owns
a tenth (or a third) of all transactions, that task does a tenth (or a third)
of the whole job. :func:`skew_join` finds such hot keys with one sketch of the key
column per side, spreads the larger side of each hot key over several salt
buckets, and replicates the other side's rows of that key into every bucket.
Cold keys join as usual. Which join algorithm runs is left to Spark: the dimension side
is never forced into a broadcast, because customer tables grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of one side's rows, or more than an
# average shuffle partition if that is less. So the broadcast list of hot keys has no more
# entries per side than the larger of 1 / HOT_SHARE and the number of partitions.
HOT_SHARE = 0.001
# Keys that a frequent-items sketch holds, a few MB per task: at least and at most.
LEAST_TRACKED, MOST_TRACKED = 1 << 16, 1_000_000


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, or 200 when it is not a plain number."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    try:
        return max(int(value), 1)
    except ValueError:
        return 200


def _frequent(df: DataFrame, key: str, share: float, rows: str) -> DataFrame:
    """The most frequent keys of one side with their estimated ``rows`` and the side's ``_total``.

    One aggregate over the key column alone: each task keeps a frequent-items sketch of fixed size, and only sketches
    are shuffled. No key above ``share`` is missed, and an estimate is off by less than half of ``share``.
    """
    most = math.ceil(1 / share)
    tracked = min(max(8 * most, LEAST_TRACKED), MOST_TRACKED)
    top = F.call_function("approx_top_k", F.col(key), F.lit(min(most, tracked)), F.lit(tracked))
    found = df.agg(top.alias("_top"), F.count(F.lit(1)).alias("_total")).select(F.explode("_top").alias("_top"), "_total")
    return found.select(F.col("_top.item").alias(key), F.col("_top.count").alias(rows), "_total").dropna(subset=[key])


def hot_keys(fact: DataFrame, key: str, hot_share: float | None = None, dim: DataFrame | None = None) -> DataFrame:
    """Keys holding more than ``hot_share`` of a side's rows, with a salt count and the side to split.

    A hot key gets as many salt buckets as its share of the shuffle partitions, so each bucket carries about one
    partition of rows. With ``dim`` given, keys hot on the dimension side are found too; the
    larger side of a key is the one split (``_split_dim``).
    """
    partitions = shuffle_partitions(fact)
    hot_share = hot_share or min(HOT_SHARE, 1 / partitions)
    share = lambda rows: F.col(rows) / F.col("_total")
    sides = _frequent(fact, key, hot_share, "_rows").select(key, "_rows", share("_rows").alias("_share"), F.lit(0).alias("_dim_rows"), F.lit(0.0).alias("_dim_share"))
    if dim is not None:
        other = _frequent(dim, key, hot_share, "_dim_rows")
        sides = sides.unionByName(other.select(key, "_dim_rows", share("_dim_rows").alias("_dim_share")), allowMissingColumns=True)
        sides = sides.groupBy(key).agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("_rows", "_share", "_dim_rows", "_dim_share")))
    split_dim = (F.col("_dim_share") > hot_share) & (F.col("_dim_rows") > F.col("_rows"))
    salts = F.ceil(F.when(split_dim, F.col("_dim_share")).otherwise(F.col("_share")) * partitions)
    return sides.filter((F.col("_share") > hot_share) | (F.col("_dim_share") > hot_share)).select(
        key, F.greatest(F.lit(2), salts).cast("int").alias("_salts"), split_dim.alias("_split_dim")
    )


def split_hot(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary keys, few enough for one task to take a whole key, and rows of hot keys.

    The list of hot keys is short and fetched once, so that both sides go by the same list.
    """
    hot = df.sparkSession.createDataFrame(hot_keys(df, key).select(key).collect(), df.select(key).schema)
    return tuple(df.join(F.broadcast(hot), key, how).select(*df.columns) for how in ("left_anti", "left_semi"))


def _salted(df: DataFrame, hot: DataFrame, key: str, split: bool, seed: int) -> DataFrame:
    """Rows of one side with a ``_salt``: from the row's hash for keys split on this side, all salts otherwise.

    A hash, unlike a random number, gives a retried task the same salts. Null
    keys match nothing, so on the fact side their rows go to any salt.
    """
    row = F.xxhash64(F.lit(seed), *(F.col(f"`{name}`") for name in df.columns))
    anywhere = F.array(F.pmod(row, F.lit(shuffle_partitions(df))).cast("int"))
    tagged = df.join(hot, key, "left")
    mine = F.col("_split_dim") == F.lit(split)
    salt = (
        F.when(F.col(key).isNull() & F.lit(not split), anywhere)
        .when(F.col("_salts").isNull(), F.array(F.lit(0)))
        .when(mine, F.array(F.pmod(row, F.col("_salts")).cast("int")))
        .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return tagged.withColumn("_salt", F.explode(salt)).drop("_salts", "_split_dim")


def skew_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float | None = None,
    seed: int = 17,
    unique_dim: bool = False,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key``, splitting hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Output
    equals ``fact.join(dim, key, how)``: every fact row meets every dimension
    row of its key exactly once, because for a hot key one side's rows are
    spread over salt buckets and the other side's rows are copied into each
    bucket. Inner joins split whichever side is larger for the key; the other
    kinds must keep each fact row once, so they split only the fact side.
    ``unique_dim`` says that ``dim`` has a key once at most, which saves looking for its hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("skew_join supports inner, left, left_semi and left_anti joins")
    hot = F.broadcast(hot_keys(fact, key, hot_share, dim if how == "inner" and not unique_dim else None))
    salted_fact = _salted(fact, hot, key, split=False, seed=seed)
    salted_dim = _salted(dim, hot, key, split=True, seed=seed + 1)
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
