"""Full runs: rebuild the stored marts, then refresh the stored dashboard reports.

Staged transactions and customers feed all four marts, so a build persists
them once (memory, spilling to disk) and releases them at the end; a lost
executor only means its cached blocks are recomputed from the raw tables.
Each mart is replaced in full, so a run after the input changed keeps
nothing from the earlier input.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import marts, reports, staging
from ledgerline.sources.sinks import read_stored, store_table, stored_row_counts

MART_NAMES = ("mart_category_analysis", "mart_customer_segments", "mart_monthly_trends", "mart_fraud_analysis")

REPORT_NAMES = (
    "kpi_summary",
    "spend_fraud_series",
    "category_ranking_by_spend",
    "category_ranking_by_fraud_rate",
    "segment_counts",
    "segment_spend_stats",
    "segment_spend_distribution",
    "fraud_rate_matrix",
)


def marts_root(root: str) -> str:
    return posixpath.join(root.rstrip("/"), "marts")


def reports_root(root: str) -> str:
    return posixpath.join(root.rstrip("/"), "reports")


def marts_stored(spark: SparkSession, root: str) -> bool:
    """True when all four marts have been stored under ``root``."""
    try:
        for name in MART_NAMES:
            read_stored(spark, marts_root(root), name).schema
    except Exception as err:  # a mart folder is missing
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def build_marts(raw_transactions: DataFrame, raw_customers: DataFrame, root: str) -> DataFrame:
    """Rebuild and store the four marts under ``root``; one row per mart with its row count."""
    spark = raw_transactions.sparkSession
    txns = staging.clean_transactions(raw_transactions).persist(StorageLevel.MEMORY_AND_DISK)
    custs = staging.clean_customers(raw_customers).persist(StorageLevel.MEMORY_AND_DISK)
    target = marts_root(root)
    try:
        store_table(marts.category_analysis(txns), target, "mart_category_analysis")
        store_table(marts.customer_segments(txns, custs), target, "mart_customer_segments")
        store_table(marts.monthly_trends(txns), target, "mart_monthly_trends")
        store_table(marts.fraud_analysis(txns, custs), target, "mart_fraud_analysis")
    finally:
        txns.unpersist()
        custs.unpersist()
    return stored_row_counts(spark, target, MART_NAMES, "mart_name")


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every report from the stored marts and store each; one row per report."""
    source = marts_root(root)
    categories = read_stored(spark, source, "mart_category_analysis")
    segments = read_stored(spark, source, "mart_customer_segments")
    monthly = read_stored(spark, source, "mart_monthly_trends")
    fraud = read_stored(spark, source, "mart_fraud_analysis")
    built = {
        "kpi_summary": reports.kpi_summary(monthly, segments),
        "spend_fraud_series": reports.spend_fraud_series(monthly),
        "category_ranking_by_spend": reports.category_ranking_by_spend(categories),
        "category_ranking_by_fraud_rate": reports.category_ranking_by_fraud_rate(categories),
        "segment_counts": reports.segment_counts(segments),
        "segment_spend_stats": reports.segment_spend_stats(segments),
        "segment_spend_distribution": reports.segment_spend_distribution(segments),
        "fraud_rate_matrix": reports.fraud_rate_matrix(fraud),
    }
    target = reports_root(root)
    for name in REPORT_NAMES:
        store_table(built[name], target, name)
    return stored_row_counts(spark, target, REPORT_NAMES, "report_name")


def register_views(raw_transactions: DataFrame, raw_customers: DataFrame) -> list[str]:
    """Publish the staged and enriched models and the four marts as temporary views.

    Views are lazy - nothing is stored until a query reads them, e.g.
    ``spark.sql("select * from mart_category_analysis")`` - except that the
    segments mart ranks its customers (a checkpointed sort) when registered.
    """
    txns = staging.clean_transactions(raw_transactions)
    custs = staging.clean_customers(raw_customers)
    views = {
        "stg_transactions": txns,
        "stg_customers": custs,
        "int_customer_transactions": staging.enrich_transactions(txns, custs),
        "mart_category_analysis": marts.category_analysis(txns),
        "mart_customer_segments": marts.customer_segments(txns, custs),
        "mart_monthly_trends": marts.monthly_trends(txns),
        "mart_fraud_analysis": marts.fraud_analysis(txns, custs),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return list(views)


def mart_scan(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Run a read-only SQL query over the stored marts (registered as views) and cache the result."""
    for name in MART_NAMES:
        read_stored(spark, marts_root(root), name).createOrReplaceTempView(name)
    return spark.sql(query).cache()
