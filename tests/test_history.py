"""Earlier states of the data compared with the current one, on small rows made up for the tests."""

from __future__ import annotations

from ledgerline.plans import analytics, history, staging
from ledgerline.sources.tables import RAW_TRANSACTION_COLUMNS, quality_history, raw_transactions


def raw(spark, *rows):
    """Landed records from (id, date, amount, status, fraud, landing time)."""
    full = [(i, "CUST_1", day, "12:00:00", amount, "travel", "shop", "town", fraud, status, at) for i, day, amount, status, fraud, at in rows]
    texts = ", ".join(f"{c} string" for c in RAW_TRANSACTION_COLUMNS)
    return spark.createDataFrame(full, texts).selectExpr(
        *RAW_TRANSACTION_COLUMNS[:-1], "cast(loaded_at as timestamp_ntz) loaded_at"
    )


def test_records_after_the_close_leave_closed_figures(spark):
    early = [("a", "2023-01-05", "10.00", "pending", "False", "2023-01-05 13:00:00"),
             ("b", "2023-01-31", "5.00", "completed", "False", "2023-01-31 23:59:59")]
    late = [("a", "2023-01-05", "10.00", "failed", "False", "2023-02-01 00:00:00"),
            ("c", "2023-01-09", "7.50", "completed", "False", "2023-03-01 00:00:00")]
    before = history.month_close_restatement(raw(spark, *early)).first()
    after = history.month_close_restatement(raw(spark, *early, *late)).first()
    assert before["closed_transactions"] == after["closed_transactions"] == 2
    assert float(before["closed_spend"]) == float(after["closed_spend"]) == 15.0
    assert (after["current_transactions"], float(after["current_spend"]), after["change_pct"]) == (2, 12.5, -16.67)


def test_failed_fraud_is_known_but_not_alerted(spark):
    row = history.weekly_fraud_alert_rate(raw(
        spark,
        ("a", "2023-01-02", "10.00", "completed", "True", "2023-01-02 13:00:00"),
        ("b", "2023-01-08", "10.00", "failed", "True", "2023-01-08 13:00:00"),
    )).first()
    assert (str(row["week_start"]), row["alerts"], row["known_fraud"], row["alerted_fraud"], row["coverage_pct"]) == ("2023-01-02", 1, 2, 1, 50.0)


def test_only_spend_beyond_the_multiple_is_an_outlier(spark):
    quiet = [(f"t{d}", f"2023-01-{d:02d}", "1.00", "completed", "False", f"2023-01-{d:02d} 13:00:00") for d in range(1, 8, 2)]
    for amount, outliers in (("20.00", 0), ("20.01", 1)):
        rows = raw(spark, *quiet, ("big", "2023-01-20", amount, "completed", "False", "2023-01-20 13:00:00"))
        assert analytics.spend_velocity_outliers(staging.clean_transactions(rows)).count() == outliers


def test_unfinished_checks_are_passed_over(spark):
    results = spark.createDataFrame(
        [(1, 7, "2023-01-01 10:00:00", 4), (2, 7, "2023-01-01 11:00:00", None), (3, 7, "2023-01-05 10:00:00", 9), (3, 7, "2023-01-05 10:00:00", 9)],
        "run_id long, rule_id long, checked_at string, failures long",
    ).selectExpr("run_id", "rule_id", "cast(checked_at as timestamp_ntz) checked_at", "'m' model_name", "'c' column_name", "'not_null' check_name", "failures")
    found = {r["run_id"]: (r["previous_failures"], r["change"]) for r in history.quality_trend(results).collect()}
    assert found == {1: (None, None), 2: (4, None), 3: (4, 5)}


def test_tables_without_rows_give_no_rows(spark, small_dir):
    landed = raw_transactions(spark, small_dir).limit(0)
    assert history.month_close_restatement(landed).count() == 0
    assert history.weekly_fraud_alert_rate(landed).count() == 0
    assert analytics.spend_velocity_outliers(staging.clean_transactions(landed)).count() == 0
    assert history.quality_trend(quality_history(spark, small_dir).limit(0)).count() == 0
