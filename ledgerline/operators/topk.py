"""Exact top-k rows per group without one task holding a whole group.

A window partitioned by the group alone sends all of a group's rows to one
task. Here each group is first split into salt buckets (a hash of the row's
identifying column); each bucket keeps only its own k best rows; a second,
small window then picks the k best among those candidates. Every row of the
true top k is in its bucket's top k, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import shuffle_partitions


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_by: str,
    buckets: int | None = None,
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (a total order), with ``rank``.

    ``spread_by`` names a column that separates a group's rows (for example
    the merchant name); ``buckets`` defaults to the shuffle partition count.
    """
    if buckets is None:
        buckets = shuffle_partitions(df)
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = salted.withColumn("_local_rank", F.row_number().over(local)).filter(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank, F.row_number().over(final).cast("int"))
        .filter(F.col(rank) <= k)
        .drop("_bucket", "_local_rank")
    )
