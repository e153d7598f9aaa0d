"""Dashboard report tables computed from the marts.

Each report is a small table (a few rows) derived where the marts lie: the
per-customer mart is summarised by aggregates and exact distributed
quantiles, never collected to one process. Windows without a partition run
only over tables with one row per month, category or segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import ACCOUNT_TYPES, format_metric, segment_position
from ledgerline.operators.ranking import exact_group_quantiles


def kpi_summary(monthly: DataFrame, segments: DataFrame) -> DataFrame:
    """One row: total spend and transactions, unweighted mean monthly fraud rate, customers."""
    from_months = monthly.agg(
        F.sum("total_spend").cast("decimal(30,2)").alias("total_spend"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.avg("fraud_rate_pct").alias("avg_fraud_rate_pct"),
        F.lit(None).cast("long").alias("unique_customers"),
    )
    from_segments = segments.agg(
        F.lit(None).cast("decimal(30,2)").alias("total_spend"),
        F.lit(None).cast("long").alias("total_transactions"),
        F.lit(None).cast("double").alias("avg_fraud_rate_pct"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    both = from_months.unionByName(from_segments)
    return both.agg(
        F.max("total_spend").alias("total_spend"),
        F.max("total_transactions").alias("total_transactions"),
        F.max("avg_fraud_rate_pct").alias("avg_fraud_rate_pct"),
        F.max("unique_customers").alias("unique_customers"),
    )


def kpi_display(kpis: DataFrame) -> DataFrame:
    """The headline figures as display text, as the dashboard shows them."""
    return kpis.select(
        format_metric("total_spend", "money").alias("total_spend"),
        format_metric("total_transactions", "count").alias("total_transactions"),
        format_metric("avg_fraud_rate_pct", "percent").alias("avg_fraud_rate_pct"),
        format_metric("unique_customers", "count").alias("unique_customers"),
    )


def kpi_lines(kpis: DataFrame) -> DataFrame:
    """The headline figures one per row, in display order: position, label and text.

    Half a pound rounds to the even pound.
    """
    pounds = kpis.withColumn("total_spend", F.bround("total_spend", 0))
    texts = kpi_display(pounds).select(F.explode(F.array(
        F.struct(F.lit(1).alias("position"), F.lit("Total Spend").alias("label"), F.col("total_spend").alias("display_text")),
        F.struct(F.lit(2).alias("position"), F.lit("Transactions").alias("label"), F.col("total_transactions").alias("display_text")),
        F.struct(F.lit(3).alias("position"), F.lit("Avg Fraud Rate").alias("label"), F.col("avg_fraud_rate_pct").alias("display_text")),
        F.struct(F.lit(4).alias("position"), F.lit("Customers").alias("label"), F.col("unique_customers").alias("display_text")),
    )).alias("line"))
    return texts.select(F.col("line.position").cast("long").alias("position"), "line.label", "line.display_text")


def spend_fraud_series(monthly: DataFrame) -> DataFrame:
    """Month, spend and fraud rate numbered in month order, the NULL month last."""
    order = Window.orderBy(F.asc_nulls_last("year_month"))
    return monthly.select(
        F.row_number().over(order).cast("long").alias("position"), "year_month", "total_spend", "fraud_rate_pct"
    )


def category_ranking_by_spend(categories: DataFrame) -> DataFrame:
    """Categories numbered by total spend descending (NULL last), ties by name."""
    order = Window.orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("merchant_category"))
    return categories.select(
        F.row_number().over(order).cast("long").alias("position"), "merchant_category", "total_spend"
    )


def category_ranking_by_fraud_rate(categories: DataFrame) -> DataFrame:
    """Categories numbered by fraud rate ascending, ties by name (NULL last)."""
    order = Window.orderBy(F.asc_nulls_last("fraud_rate_pct"), F.asc_nulls_last("merchant_category"))
    return categories.select(
        F.row_number().over(order).cast("long").alias("position"), "merchant_category", "fraud_rate_pct"
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per value segment and the segment's unrounded share, high to low."""
    counts = segments.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        segment_position("customer_segment").cast("long").alias("position"),
        "customer_segment",
        "customers",
        (F.col("customers") * 100.0 / F.sum("customers").over(everything)).alias("share_pct"),
    )


def _spend_values(segments: DataFrame) -> DataFrame:
    return segments.select("customer_segment", "customer_id", "total_spend").filter(
        F.col("total_spend").isNotNull()
    )


def segment_spend_stats(segments: DataFrame) -> DataFrame:
    """Unrounded mean and exact median of lifetime spend per segment."""
    values = _spend_values(segments)
    means = values.groupBy("customer_segment").agg(
        (F.sum("total_spend").cast("double") / F.count(F.lit(1))).alias("mean_spend")
    )
    medians = exact_group_quantiles(values, "customer_segment", "total_spend", "customer_id", [0.5]).select(
        "customer_segment", F.col("q0").alias("median_spend")
    )
    joined = means.join(medians, means["customer_segment"].eqNullSafe(medians["customer_segment"])).drop(
        medians["customer_segment"]
    )
    return joined.select(
        segment_position("customer_segment").cast("long").alias("position"),
        "customer_segment",
        "mean_spend",
        "median_spend",
    )


def segment_spend_distribution(segments: DataFrame) -> DataFrame:
    """Box-plot figures per segment: quartiles, 1.5 IQR whiskers and outlier count."""
    values = _spend_values(segments)
    quartiles = exact_group_quantiles(values, "customer_segment", "total_spend", "customer_id", [0.25, 0.5, 0.75])
    fences = quartiles.select(
        "customer_segment",
        F.col("n").alias("customers"),
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
    ).withColumns(
        {
            "_low_fence": F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5,
            "_high_fence": F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5,
        }
    )
    # One row per segment: a broadcast whose size is bounded by the segment labels.
    # A value lies outside the whiskers exactly when it lies outside the fences,
    # so whiskers and outliers come from one aggregate.
    spend = F.col("total_spend").cast("double")
    tagged = values.join(F.broadcast(fences), "customer_segment")
    beyond = (spend < F.col("_low_fence")) | (spend > F.col("_high_fence"))
    whiskers = tagged.groupBy("customer_segment").agg(
        F.min(F.when(spend >= F.col("_low_fence"), spend)).alias("lower_whisker"),
        F.max(F.when(spend <= F.col("_high_fence"), spend)).alias("upper_whisker"),
        F.count_if(beyond).alias("outliers"),
    )
    return fences.join(whiskers, "customer_segment").select(
        segment_position("customer_segment").cast("long").alias("position"),
        "customer_segment",
        "customers",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def fraud_rate_matrix(fraud: DataFrame) -> DataFrame:
    """Merchant categories as rows, the three account types as columns, fraud rate in cells."""
    return (
        fraud.groupBy("merchant_category")
        .pivot("account_type", list(ACCOUNT_TYPES))
        .agg(F.max("fraud_rate_pct"))
        .select("merchant_category", *[F.col(a).cast("double").alias(a) for a in ACCOUNT_TYPES])
    )
