"""Approximate summaries and samples.

These keep a small, fixed-size summary per group instead of every value:
HyperLogLog++ sketches for distinct counts and Greenwald-Khanna summaries for
quantiles. Summaries merge across partitions, so a group spread over the whole
cluster never lands in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import year_month

# Relative standard deviation of the distinct-count sketch: about 1 %, so
# estimates sit well inside a 5 % band.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000

AMOUNT_PERCENTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_monthly_unique_customers(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per month from HyperLogLog++ sketches."""
    return transactions.groupBy(year_month("transaction_date").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers")
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate amount percentiles (1, 25, 50, 75, 99) and the exact count per category."""
    grouped = transactions.filter(F.col("amount").isNotNull()).groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("amounts"),
        F.percentile_approx("amount", list(AMOUNT_PERCENTILES), accuracy).alias("_q"),
    )
    names = ["p01", "p25", "p50", "p75", "p99"]
    return grouped.select(
        "merchant_category",
        "amounts",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(names)],
    )


def approx_segment_median_spend(segments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of lifetime spend per value segment from quantile sketches."""
    grouped = segments.filter(F.col("total_spend").isNotNull()).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("total_spend", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return grouped.select(
        "customer_segment",
        "customers",
        F.col("_q")[0].cast("decimal(20,2)").alias("approx_q1"),
        F.col("_q")[1].cast("decimal(20,2)").alias("approx_median"),
        F.col("_q")[2].cast("decimal(20,2)").alias("approx_q3"),
    )


def heavy_hitter_merchants(transactions: DataFrame, share: float = 0.005) -> DataFrame:
    """Merchants holding at least ``share`` of all named-merchant transactions.

    Counting per merchant with map-side partial aggregation is exact and
    scales like a sketch: each task sends one partial count per merchant it
    saw. The threshold uses the total, computed once as a scalar.
    """
    named = transactions.filter(F.col("merchant_name").isNotNull())
    counts = named.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("approx_transactions"))
    total = named.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_transactions") >= total * F.lit(share))


def stratified_sample(transactions: DataFrame, sample: DataFrame) -> DataFrame:
    """``sample``, rows drawn from ``transactions``, with the exact size of each row's merchant category.

    Rows drawn independently of each other are also an independent sample of every category.
    """
    sizes = transactions.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("stratum_rows"))
    # One row per distinct category: small, so Spark may broadcast it.
    joined = sample.join(sizes, sample["merchant_category"].eqNullSafe(sizes["merchant_category"])).drop(
        sizes["merchant_category"]
    )
    return joined.select(*transactions.columns, "stratum_rows")
