"""Global positions and tiles agree with a single-partition window on many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import equal_count_tiles, exact_group_quantiles, with_global_position


def _data(spark, n=5000):
    # Many ties on value, broken by id; a few NULL values.
    return spark.range(n).select(
        F.format_string("K%06d", "id").alias("k"),
        F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") * 7919 % 113).alias("v"),
        (F.col("id") % 3).cast("string").alias("g"),
    )


def test_positions_match_row_number_across_many_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _data(spark).repartition(13)
        order = [F.desc_nulls_last("v"), F.asc("k")]
        got = {r["k"]: r["position"] for r in with_global_position(df, order).collect()}
        want = {r["k"]: r["rn"] for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
        assert got == want
        tiles = {r["k"]: r["t"] for r in equal_count_tiles(df, order, 10, "t").collect()}
        ntile = {r["k"]: r["t"] for r in df.select("k", F.ntile(10).over(Window.orderBy(*order)).alias("t")).collect()}
        assert tiles == ntile
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_group_quantiles_match_percentile(spark):
    df = _data(spark, 3001).repartition(11)
    got = {r["g"]: (r["n"], r["q0"], r["q1"], r["q2"]) for r in exact_group_quantiles(df, "g", "v", "k", [0.25, 0.5, 0.75]).collect()}
    want = {
        r["g"]: (r["n"], r["a"], r["b"], r["c"])
        for r in df.filter(F.col("v").isNotNull()).groupBy("g").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile("v", 0.25).alias("a"),
            F.percentile("v", 0.5).alias("b"),
            F.percentile("v", 0.75).alias("c"),
        ).collect()
    }
    assert got == want
