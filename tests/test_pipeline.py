"""Stored marts are replaced in full; stored reports equal the reports computed directly."""

from __future__ import annotations

import os

from ledgerline.plans import marts, pipeline, reports, staging
from ledgerline.sources import sinks, tables
from tests.compare import assert_same_rows


def _build(spark, data_dir, root):
    return {r["mart_name"]: r["row_count"] for r in pipeline.build_marts(
        tables.raw_transactions(spark, data_dir), tables.raw_customers(spark, data_dir), root).collect()}


def test_rebuild_on_new_input_keeps_nothing_from_the_old(spark, small_dir, odd_dir, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    first = _build(spark, small_dir, root)
    second = _build(spark, odd_dir, root)
    txns = staging.clean_transactions(tables.raw_transactions(spark, odd_dir))
    custs = staging.clean_customers(tables.raw_customers(spark, odd_dir))
    stored = sinks.read_stored(spark, pipeline.marts_root(root), "mart_category_analysis")
    assert_same_rows(stored, marts.category_analysis(txns).toPandas())
    assert second["mart_customer_segments"] == marts.customer_metrics(txns, custs).count()
    assert first != second
    again = _build(spark, odd_dir, root)
    assert again == second


def test_stored_reports_equal_direct_reports(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    _build(spark, small_dir, root)
    counts = {r["report_name"]: r["row_count"] for r in pipeline.refresh_dashboard(spark, root).collect()}
    assert set(counts) == set(pipeline.REPORT_NAMES)
    txns = staging.clean_transactions(tables.raw_transactions(spark, small_dir))
    custs = staging.clean_customers(tables.raw_customers(spark, small_dir))
    segments = marts.customer_segments(txns, custs)
    direct = {
        "kpi_summary": reports.kpi_summary(marts.monthly_trends(txns), segments),
        "segment_spend_distribution": reports.segment_spend_distribution(segments),
        "fraud_rate_matrix": reports.fraud_rate_matrix(marts.fraud_analysis(txns, custs)),
        "category_ranking_by_spend": reports.category_ranking_by_spend(marts.category_analysis(txns)),
    }
    for name, frame in direct.items():
        stored = sinks.read_stored(spark, pipeline.reports_root(root), name)
        assert stored.count() == counts[name]
        assert_same_rows(stored, frame.toPandas())
