"""Every job copes with raw tables that hold no rows."""

from __future__ import annotations

import os

import pytest

from ledgerline import jobs
from ledgerline.sources import tables

# Jobs that need data to learn from or to forecast, checked elsewhere.
NEEDS_ROWS = {"fraud_score_model", "inactive_customer_model", "customer_kmeans_segments"}

JOBS = [
    "clean_transactions", "clean_customers", "enrich_transactions", "category_analysis", "customer_segments",
    "monthly_trends", "fraud_analysis", "build_marts", "quality_report", "check_not_null", "check_unique",
    "check_accepted_values", "check_relationships", "transaction_cast_rejects", "customer_cast_rejects",
    "kpi_summary", "spend_fraud_series", "category_ranking_by_spend", "category_ranking_by_fraud_rate",
    "segment_counts", "segment_spend_stats", "segment_spend_distribution", "fraud_rate_matrix", "dashboard_refresh",
    "customer_monthly_spend", "category_monthly_trends", "monthly_category_share", "year_over_year_growth",
    "daily_rolling_spend", "late_arrival_report", "amount_band_fraud", "hourly_fraud_profile",
    "weekday_spend_profile", "top_merchants_by_category", "top_customers_by_category", "customer_category_mix",
    "account_type_monthly_fraud", "credit_band_fraud", "home_city_mismatch", "signup_cohort_activity",
    "first_transaction_lag", "transaction_gap_stats", "customer_amount_outliers", "customer_spend_deciles",
    "decile_spend_share", "credit_band_segment_matrix", "income_band_spend", "rfm_scores", "mart_reconciliation",
    "duplicate_transactions", "pre_signup_transactions", "customers_without_transactions", "customer_profile_merge",
    "raw_column_profile", "approx_monthly_unique_customers", "approx_amount_quantiles",
    "approx_segment_median_spend", "heavy_hitter_merchants", "stratified_transaction_sample",
    "customer_identity_clusters", "fraud_merchant_components", "monthly_spend_forecast", "raw_csv_roundtrip",
    "transaction_upsert", "incremental_monthly_trends", "category_account_spend_matrix", "transaction_velocity_24h",
    "merchant_fraud_exposure", "pending_resolution_report", "customer_churn_cohorts", "streaming_transaction_staging",
    "streaming_category_spend", "streaming_transaction_dedup", "streaming_fraud_alerts",
    "streaming_hourly_spend_windows", "streaming_customer_running_spend",
]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("bank_transactions", "bank_customers"):
        source = tables.read_table(spark, small_dir, name)
        source.limit(0).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    tables.read_table(spark, small_dir, "check_rules").coalesce(1).write.parquet(os.path.join(folder, "check_rules.parquet"))
    return folder


@pytest.mark.parametrize("name", [j for j in JOBS if j not in NEEDS_ROWS])
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    result = getattr(jobs, name)(spark, empty_dir)
    rows = result.collect()
    if name in ("kpi_summary",):
        assert len(rows) == 1
    elif name in ("build_marts",):
        assert sorted(r["row_count"] for r in rows) == [0, 0, 0, 0]
    elif name == "quality_report":
        assert len(rows) == 56 and all(r["failures"] == 0 for r in rows)
    elif name == "mart_reconciliation":
        assert len(rows) == 5 and all(r["matches"] for r in rows)
    elif name == "raw_column_profile":
        assert len(rows) == 20 and all(r["row_count"] == 0 for r in rows)
    elif name == "dashboard_refresh":
        assert len(rows) == 8
    else:
        assert rows == []
