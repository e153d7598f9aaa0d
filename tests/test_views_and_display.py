"""Models published as views, SQL over stored marts, display text of headline figures."""

from __future__ import annotations

import os

from ledgerline.plans import marts, pipeline, reports, staging
from ledgerline.sources import tables


def test_views_answer_sql(spark, small_dir):
    names = pipeline.register_views(tables.raw_transactions(spark, small_dir), tables.raw_customers(spark, small_dir))
    assert "mart_category_analysis" in names
    via_sql = spark.sql("select merchant_category, total_spend from mart_category_analysis")
    direct = marts.category_analysis(staging.clean_transactions(tables.raw_transactions(spark, small_dir)))
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, direct.select("merchant_category", "total_spend").collect()))


def test_mart_scan_reads_stored_marts(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    counts = {r[0]: r[1] for r in pipeline.build_marts(
        tables.raw_transactions(spark, small_dir), tables.raw_customers(spark, small_dir), root).collect()}
    scanned = pipeline.mart_scan(spark, root, "select count(*) as n from mart_customer_segments")
    assert scanned.first()["n"] == counts["mart_customer_segments"]


def test_kpi_display_text(spark):
    kpis = spark.createDataFrame(
        [(1234567.5, 8000, 0.932, 2319)], "total_spend double, total_transactions long, avg_fraud_rate_pct double, unique_customers long"
    )
    row = reports.kpi_display(kpis).first()
    assert row["total_spend"] == "£1,234,568"
    assert row["total_transactions"] == "8,000"
    assert row["avg_fraud_rate_pct"] == "0.93%"
    assert row["unique_customers"] == "2,319"


def test_headline_lines(spark):
    kpis = spark.sql("select cast(-1234566.50 as decimal(30,2)) total_spend, 8000L total_transactions, 0.9d avg_fraud_rate_pct, 19L unique_customers")
    lines = [tuple(r) for r in reports.kpi_lines(kpis).orderBy("position").collect()]
    assert lines == [
        (1, "Total Spend", "£-1,234,566"),
        (2, "Transactions", "8,000"),
        (3, "Avg Fraud Rate", "0.90%"),
        (4, "Customers", "19"),
    ]
