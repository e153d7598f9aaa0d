"""Hand-checked expectations on a tiny raw export with the awkward cases.

The rows below are made up for the test: mixed case, a NULL flag, an orphan
customer, a failed row in another case, a missing name and score, a shared
e-mail, two customers tied on spend across a segment boundary, and a month
without rows.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import marts, quality, reports, staging
from ledgerline.sources import tables

CUSTOMERS = [
    ("CUST_00001", "Ada", "Stone", "Ada@Example.com", "Leeds", "Premium", "2022-12-31", "750", "52000.50", "True"),
    ("CUST_00002", "Bo", "Reed", "ada@example.com", "York", "current", "2023-03-01", "749", "-1200.00", "True"),
    ("CUST_00003", "Cy", None, "cy@example.com", "Bath", "savings", "2020-02-29", "580", "30000.00", "False"),
    ("CUST_00004", "Di", "Frost", "di@example.com", "Hull", "current", "2021-06-15", None, "41000.00", "True"),
    ("CUST_00005", "Ed", "Lake", "ed@example.com", "Ely", "current", "2021-01-01", "670", "28000.00", "True"),
]

TRANSACTIONS = [
    ("TXN_0000001", "CUST_00001", "2023-01-01", "00:00:00", "1000.00", "TRAVEL", 'Hill, Dale and "Co"', "Leeds", "True", "Completed"),
    ("TXN_0000002", "CUST_00001", "2023-01-31", "23:59:59", "10.00", "groceries", "Shop A", "Leeds", "False", "completed"),
    ("TXN_0000003", "CUST_00001", "2023-02-10", "12:00:00", "10.01", "groceries", "Shop A", "York", "False", "pending"),
    ("TXN_0000004", "CUST_00002", "2023-02-11", "08:30:00", "50.00", "transport", "Rail B", "York", "False", "completed"),
    ("TXN_0000005", "CUST_00002", "2023-04-01", "09:00:00", "50.00", "shopping", "Shop C", "York", "True", "completed"),
    ("TXN_0000006", "CUST_00003", "2023-04-02", "10:00:00", "100.00", "shopping", "Shop C", "Bath", "False", "FAILED"),
    ("TXN_0000007", "CUST_00004", "2023-04-03", "11:00:00", "20.00", "transport", "Rail B", "Hull", None, "completed"),
    ("TXN_0000008", "CUST_99999", "2023-04-04", "12:00:00", "5.00", "crypto", "Shop D", "Ely", "True", "completed"),
    ("TXN_0000009", "CUST_00005", "2023-04-05", "13:00:00", "70.00", "utilities", "Power E", "Ely", "False", "failed"),
    ("TXN_0000010", "CUST_00005", "2023-04-06", "14:00:00", "80.00", "utilities", "Power E", "Ely", "False", None),
]


@pytest.fixture(scope="module")
def staged(spark):
    loaded = datetime.datetime(2023, 5, 1)
    schema = T.StructType(list(tables.RAW_TRANSACTION_TEXT_SCHEMA.fields) + [T.StructField("loaded_at", T.TimestampNTZType())])
    raw_t = spark.createDataFrame([r + (loaded,) for r in TRANSACTIONS], schema)
    raw_c = spark.createDataFrame(CUSTOMERS, tables.RAW_CUSTOMER_SCHEMA)
    return staging.clean_transactions(raw_t), staging.clean_customers(raw_c)


def test_staging_and_enrichment(staged):
    txns, custs = staged
    rows = {r["transaction_id"]: r for r in txns.collect()}
    assert len(rows) == 8 and "TXN_0000009" not in rows and "TXN_0000010" not in rows
    assert rows["TXN_0000006"]["status"] == "failed"
    assert {r["customer_id"]: r["full_name"] for r in custs.collect()}["CUST_00003"] is None
    enriched = {r["transaction_id"]: r for r in staging.enrich_transactions(txns, custs).collect()}
    assert len(enriched) == 7 and "TXN_0000008" not in enriched
    assert enriched["TXN_0000004"]["days_since_signup"] == -18


def test_category_analysis(staged):
    txns, _ = staged
    got = {r[0]: tuple(r[1:]) for r in marts.category_analysis(txns).collect()}
    assert got == {
        "travel": (1, Decimal("1000.00"), 1000.0, 1, 100.0),
        "shopping": (2, Decimal("150.00"), 75.0, 1, 50.0),
        "transport": (2, Decimal("70.00"), 35.0, 0, 0.0),
        "groceries": (2, Decimal("20.01"), 10.01, 0, 0.0),
        "crypto": (1, Decimal("5.00"), 5.0, 1, 100.0),
    }


def test_customer_segments(staged):
    txns, custs = staged
    cols = ["total_transactions", "total_spend", "avg_transaction_value", "fraud_transaction_count", "fraud_rate_pct",
            "active_days", "top_spend_category", "credit_band", "spend_decile", "customer_segment"]
    got = {r["customer_id"]: tuple(r[c] for c in cols) for r in marts.customer_segments(txns, custs).collect()}
    assert got == {
        "CUST_00001": (3, Decimal("1020.01"), 340.0, 1, 33.33, 40, "groceries", "excellent", 1, "high_value"),
        "CUST_00002": (2, Decimal("100.00"), 50.0, 1, 50.0, 49, "shopping", "good", 2, "high_value"),
        "CUST_00003": (1, Decimal("100.00"), 100.0, 0, 0.0, 0, "shopping", "fair", 3, "mid_value"),
        "CUST_00004": (1, Decimal("20.00"), 20.0, 0, 0.0, 0, "transport", "poor", 4, "mid_value"),
    }


def test_monthly_trends_skip_the_empty_month(staged):
    txns, _ = staged
    cols = ["total_transactions", "total_spend", "avg_transaction_value", "fraud_count", "fraud_rate_pct",
            "unique_customers", "fraud_amount", "spend_growth_pct", "transaction_growth_pct",
            "cumulative_transactions", "cumulative_spend"]
    got = {r["year_month"]: tuple(r[c] for c in cols) for r in marts.monthly_trends(txns).collect()}
    assert got == {
        "2023-01": (2, Decimal("1010.00"), 505.0, 1, 50.0, 1, Decimal("1000.00"), None, None, 2, Decimal("1010.00")),
        "2023-02": (2, Decimal("60.01"), 30.01, 0, 0.0, 2, Decimal("0.00"), -94.06, 0.0, 4, Decimal("1070.01")),
        "2023-04": (4, Decimal("175.00"), 43.75, 2, 50.0, 4, Decimal("55.00"), 191.62, 100.0, 8, Decimal("1245.01")),
    }


def test_fraud_analysis(staged):
    txns, custs = staged
    cols = ["total_transactions", "total_amount", "avg_amount", "fraud_transactions", "fraud_rate_pct",
            "total_fraud_amount"]
    got = {(r[0], r[1]): tuple(r[c] for c in cols) for r in marts.fraud_analysis(txns, custs).collect()}
    assert got == {
        ("premium", "travel"): (1, Decimal("1000.00"), 1000.0, 1, 100.0, Decimal("1000.00")),
        ("current", "shopping"): (1, Decimal("50.00"), 50.0, 1, 100.0, Decimal("50.00")),
        ("current", "transport"): (2, Decimal("70.00"), 35.0, 0, 0.0, Decimal("0.00")),
        ("premium", "groceries"): (2, Decimal("20.01"), 10.01, 0, 0.0, Decimal("0.00")),
        ("savings", "shopping"): (1, Decimal("100.00"), 100.0, 0, 0.0, Decimal("0.00")),
    }


def test_kpi_summary_uses_the_unweighted_monthly_mean(staged):
    txns, custs = staged
    row = reports.kpi_summary(marts.monthly_trends(txns), marts.customer_segments(txns, custs)).first()
    assert row["total_spend"] == Decimal("1245.01")
    assert row["total_transactions"] == 8
    assert row["unique_customers"] == 4
    assert round(row["avg_fraud_rate_pct"], 2) == 33.33


def test_quality_report_outcomes(spark, staged, small_dir):
    txns, custs = staged
    models = {
        "stg_transactions": lambda: txns,
        "stg_customers": lambda: custs,
        "int_customer_transactions": lambda: staging.enrich_transactions(txns, custs),
        "mart_category_analysis": lambda: marts.category_analysis(txns),
        "mart_customer_segments": lambda: marts.customer_segments(txns, custs),
        "mart_monthly_trends": lambda: marts.monthly_trends(txns),
        "mart_fraud_analysis": lambda: marts.fraud_analysis(txns, custs),
    }
    report = quality.quality_report(tables.check_rules(spark, small_dir), models).collect()
    statuses = [r["status"] for r in report]
    assert len(report) == 56
    assert (statuses.count("pass"), statuses.count("warn"), statuses.count("fail")) == (49, 1, 6)
    flagged = {(r["model_name"], r["column_name"], r["check_name"]): (r["failures"], r["status"])
               for r in report if r["status"] != "pass"}
    assert flagged == {
        ("stg_transactions", "customer_id", "relationships"): (1, "fail"),
        ("stg_transactions", "merchant_category", "accepted_values"): (1, "fail"),
        ("stg_transactions", "status", "accepted_values"): (1, "fail"),
        ("stg_transactions", "is_fraud", "not_null"): (1, "fail"),
        ("stg_customers", "email", "unique"): (1, "warn"),
        ("stg_customers", "credit_score", "not_null"): (1, "fail"),
        ("int_customer_transactions", "is_fraud", "not_null"): (1, "fail"),
    }


def test_deciles_of_23_customers(spark):
    from ledgerline.operators.ranking import equal_count_tiles

    df = spark.createDataFrame([(f"C{i:02d}", i % 5) for i in range(23)], "customer_id string, spend int")
    tiled = equal_count_tiles(df.repartition(7), [F.desc("spend"), F.asc("customer_id")], 10, "d")
    sizes = sorted(tiled.groupBy("d").count().collect())
    assert [r["count"] for r in sizes] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
