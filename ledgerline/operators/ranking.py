"""Exact global positions, tiles and quantiles without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Here the
rows are instead range-partitioned and sorted by Spark (``orderBy``), each
task numbers its own rows, and a tiny table of per-partition row counts (one
row per partition, a proven bound) turns local numbers into global positions.

The sorted, numbered rows are checkpointed to the session's checkpoint
directory before they are counted: both the counts and the numbering must
see the very same range partitions, and a recomputed sort could draw other
range boundaries. The checkpoint also cuts the lineage, so the (expensive)
input is computed once. The order must be total - end it with a unique
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import equal_count_tile
from ledgerline.session import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add the exact 1-based position of every row in ``order``, and ``_total`` rows.

    ``order`` must be a total order. The work is spread over range partitions;
    only one row per partition is broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_local": F.monotonically_increasing_id()}
    )
    # monotonically_increasing_id puts the partition index in the upper bits.
    ordered = ordered.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(everything).alias("_total"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )


def equal_count_tiles(
    df: DataFrame, order: Sequence[Column], tiles: int, tile: str = "tile"
) -> DataFrame:
    """Cut rows, in ``order``, into ``tiles`` consecutive groups like SQL ``ntile``."""
    ranked = with_global_position(df, order, "_position")
    return ranked.withColumn(tile, equal_count_tile("_position", "_total", tiles)).drop("_position", "_total")


def group_positions(df: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """Ascending 1-based position of ``value`` inside each ``group``, plus group size ``_n``.

    Groups may be as large as the whole table: positions come from one global
    range-partitioned sort over (group, value, tiebreak), minus the number of
    rows in earlier groups. NULL values are dropped.
    """
    present = df.filter(F.col(value).isNotNull())
    ranked = with_global_position(
        present,
        [F.asc_nulls_last(group), F.asc(value), F.asc(tiebreak)],
        "_global",
    ).drop("_total")
    sizes = present.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.asc_nulls_last(group)).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return (
        ranked.join(F.broadcast(starts), ranked[group].eqNullSafe(starts[group]))
        .drop(starts[group])
        .withColumn("_pos", F.col("_global") - F.col("_start"))
        .drop("_global", "_start")
    )


def exact_group_quantiles(
    df: DataFrame, group: str, value: str, tiebreak: str, probabilities: Sequence[float]
) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per ``group``, exactly.

    Quantile ``p`` sits at 0-based position ``(n - 1) * p`` of the sorted
    values, interpolating between the two neighbours (the rule of SQL
    ``percentile_cont``). No group's values are held in one task's memory:
    only the two rows around each quantile position are picked out.
    Returns ``group``, ``n`` and one double column ``q<index>`` per probability.
    The number of groups must be small (it is broadcast); group sizes need not be.
    """
    positioned = group_positions(df, group, value, tiebreak)
    n = F.col("_n")

    def bounds(p: float):
        exact = (n - 1).cast("decimal(20,0)") * F.lit(p).cast("decimal(10,6)")
        return F.floor(exact).cast("long") + 1, F.ceil(exact).cast("long") + 1, exact - F.floor(exact)

    wanted = None
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probabilities):
        low, high, _ = bounds(p)
        hit = (F.col("_pos") == low) | (F.col("_pos") == high)
        wanted = hit if wanted is None else wanted | hit
        aggs.append(F.max(F.when(F.col("_pos") == low, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_pos") == high, F.col(value))).alias(f"_hi{i}"))
    picked = positioned.filter(wanted).groupBy(group).agg(*aggs)
    out = [group, "n"]
    for i, p in enumerate(probabilities):
        _, _, frac = bounds(p)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo + (hi - lo) * frac.cast("decimal(38,6)")).cast("double").alias(f"q{i}"))
    return picked.withColumnRenamed("n", "_n").withColumn("n", F.col("_n")).select(*out)
