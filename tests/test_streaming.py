"""Streaming jobs over files landing in several rounds, restarted between rounds.

The raw table is cut into files by landing time. Half the files land, the
job runs (one micro-batch per file), the rest land, the job restarts from its
checkpoint; the final result must equal the batch computation.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import analytics, marts, staging
from ledgerline.sources import tables
from ledgerline.streaming import transactions as streams
from tests.compare import assert_same_rows

FILES = 6


def _land(data_dir: str, landing: str, parts: range) -> None:
    table = pq.read_table(os.path.join(data_dir, "bank_transactions.parquet"))
    table = table.sort_by("loaded_at")
    size = -(-table.num_rows // FILES)
    for i in parts:
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"landing-{i:03d}.parquet"))


def _run_in_two_rounds(spark, data_dir, scratch_dir, job):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch_dir, "out")
    _land(data_dir, landing, range(0, FILES // 2))
    job(streams.landing_stream(spark, landing, files_per_batch=1), root)
    _land(data_dir, landing, range(FILES // 2, FILES))
    return job(streams.landing_stream(spark, landing, files_per_batch=1), root)


@pytest.fixture()
def raw(spark, small_dir):
    return tables.raw_transactions(spark, small_dir)


def test_dedup_alerts_and_windows_on_odd_rows(spark, odd_dir, scratch_dir):
    """The same three checks on the tables with extra nulls, repeats and repeated keys."""
    odd_raw = tables.raw_transactions(spark, odd_dir)
    for name, check in (
        ("dedup", test_dedup_stream_keeps_first_landed_record),
        ("alerts", test_fraud_alert_stream_raises_each_alert_once),
        ("windows", test_hourly_window_stream_equals_batch_windows),
    ):
        folder = os.path.join(scratch_dir, name)
        os.makedirs(folder)
        check(spark, odd_dir, folder, odd_raw)


def test_staging_stream_equals_batch_staging(spark, small_dir, scratch_dir, raw):
    result = _run_in_two_rounds(spark, small_dir, scratch_dir, lambda s, r: streams.stage_stream(spark, s, r))
    assert_same_rows(result, staging.clean_transactions(raw, keep=("loaded_at",)).toPandas())
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "out", "quarantine"))
    assert_same_rows(quarantine, staging.transaction_cast_rejects(raw).toPandas())


def test_category_stream_equals_category_mart(spark, small_dir, scratch_dir, raw):
    result = _run_in_two_rounds(
        spark, small_dir, scratch_dir, lambda s, r: streams.category_spend_stream(spark, s, r, snapshot_every=2)
    )
    assert_same_rows(result, marts.category_analysis(staging.clean_transactions(raw)).toPandas())


def test_dedup_stream_keeps_first_landed_record(spark, small_dir, scratch_dir, raw):
    landed = lambda: spark.read.parquet(os.path.join(scratch_dir, "landing"))
    result = _run_in_two_rounds(spark, small_dir, scratch_dir, lambda s, r: streams.dedup_stream(spark, s, landed, r))
    written = spark.read.parquet(os.path.join(scratch_dir, "out", "first_landed"))
    assert written.count() == raw.select("transaction_id").distinct().count() < raw.count()
    assert written.select("transaction_id").distinct().count() == written.count()
    rows = {}
    for row in raw.collect():
        kept = rows.get(row["transaction_id"])
        if kept is None or row["loaded_at"] < kept["loaded_at"]:
            rows[row["transaction_id"]] = row
    first = spark.createDataFrame(list(rows.values()), raw.schema)
    expected = staging.clean_transactions(first, keep=("loaded_at",))
    assert_same_rows(result, expected.toPandas())


def test_fraud_alert_stream_raises_each_alert_once(spark, small_dir, scratch_dir, raw):
    customers = staging.clean_customers(tables.raw_customers(spark, small_dir))
    profiles = analytics.customer_profile_merge(customers)
    result = _run_in_two_rounds(
        spark, small_dir, scratch_dir, lambda s, r: streams.fraud_alert_stream(spark, s, profiles, r)
    )
    alerting = staging.clean_transactions(raw, keep=("loaded_at",)).filter(F.col("is_fraud")).collect()
    first = {}
    for row in alerting:
        kept = first.get(row["transaction_id"])
        if kept is None or row["loaded_at"] < kept["loaded_at"]:
            first[row["transaction_id"]] = row
    by_customer = {r["customer_id"]: r for r in profiles.collect()}
    expected = sorted(
        (
            r["transaction_id"], r["customer_id"], r["transaction_date"], r["amount"], r["merchant_category"],
            r["loaded_at"],
            by_customer[r["customer_id"]]["account_type"] if r["customer_id"] in by_customer else None,
            by_customer[r["customer_id"]]["full_name"] if r["customer_id"] in by_customer else None,
        )
        for r in first.values()
    )
    assert sorted(map(tuple, result.collect())) == expected
    assert result.count() == result.select("transaction_id").distinct().count()


def test_hourly_window_stream_equals_batch_windows(spark, small_dir, scratch_dir, raw):
    result = _run_in_two_rounds(
        spark, small_dir, scratch_dir, lambda s, r: streams.hourly_window_stream(spark, s, r, snapshot_every=2)
    )
    staged = staging.clean_transactions(raw, keep=("loaded_at",))
    event = F.to_timestamp_ntz(F.concat(F.col("transaction_date").cast("string"), F.lit(" "), F.col("transaction_time")))
    timed = staged.withColumn("event_time", event).filter(F.col("event_time").isNotNull())
    late = F.col("loaded_at") > F.col("event_time") + F.expr("INTERVAL 48 HOURS")
    hour = F.to_timestamp_ntz(F.date_format("event_time", "yyyy-MM-dd HH:00:00"))
    expected = timed.groupBy(hour.alias("window_start")).agg(
        F.count_if(~late).alias("transactions"),
        F.coalesce(F.sum(F.when(~late, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("spend"),
        F.count_if(~late & F.col("is_fraud")).alias("fraud_count"),
        F.count_if(late).alias("late_rows"),
    )
    assert expected.filter("late_rows > 0").count() > 0
    assert_same_rows(result, expected.toPandas())


def test_an_event_dated_ahead_does_not_close_the_windows_of_later_records(spark, scratch_dir):
    """Made-up records; the first one is dated a year after it landed."""
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")

    def land(*records):
        rows = [
            (f"T{day}", "C1", date, "10:30:00", "5.00", "travel", "Hill", "Ely", "True", "completed", datetime(2023, 3, day))
            for day, date in records
        ]
        spark.createDataFrame(rows, streams.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        return streams.hourly_window_stream(spark, streams.landing_stream(spark, landing), root)

    land((2, "2024-03-01"), (3, "2023-03-02"))
    land((4, "2023-03-03"))
    result = land((5, "2023-03-04"), (9, "2023-03-04")).orderBy("window_start").collect()
    ten = [datetime(2023, 3, 2, 10), datetime(2023, 3, 3, 10), datetime(2023, 3, 4, 10), datetime(2024, 3, 1, 10)]
    assert [row.window_start for row in result] == ten
    assert [(row.transactions, str(row.spend), row.fraud_count, row.late_rows) for row in result] == [
        (1, "5.00", 1, 0), (1, "5.00", 1, 0), (1, "5.00", 1, 1), (1, "5.00", 1, 0)
    ]


def test_customer_running_stream_equals_batch_totals(spark, small_dir, scratch_dir, raw):
    result = _run_in_two_rounds(
        spark, small_dir, scratch_dir, lambda s, r: streams.customer_running_spend_stream(spark, s, r, snapshot_every=2)
    )
    assert os.path.isdir(os.path.join(scratch_dir, "out", "customer_totals_snapshots", "upto=4"))
    staged = staging.clean_transactions(raw, keep=("loaded_at",)).filter(F.col("customer_id").isNotNull())
    expected = staged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("spend"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    assert_same_rows(result, expected.toPandas())
