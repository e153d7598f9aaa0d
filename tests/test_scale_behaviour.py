"""Scale behaviour: scan spreading only for unsplit inputs; salt buckets follow a key's share."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.operators.joins import hot_keys
from ledgerline.operators.sifting import sift_repeated
from ledgerline.plans import analytics, features, trusted
from ledgerline.sources import csv, tables


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_single_file_table_is_spread_and_many_files_are_not(spark, small_dir, scratch_dir):
    single = tables.raw_transactions(spark, small_dir)
    assert "RoundRobinPartitioning" in _plan(single)
    many = os.path.join(scratch_dir, "many")
    cores = spark.sparkContext.defaultParallelism
    tables.read_table(spark, small_dir, "bank_transactions").repartition(cores * 2).write.parquet(
        os.path.join(many, "bank_transactions.parquet")
    )
    spread = tables.raw_transactions(spark, many)
    assert "RoundRobinPartitioning" not in _plan(spread)
    assert spread.count() == single.count()


def test_hot_key_salts_follow_its_share(spark):
    # Half of the rows share one key; the rest are spread thinly.
    rows = [("hot",)] * 4000 + [(f"k{i}",) for i in range(4000)]
    df = spark.createDataFrame(rows, "key string")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = {r["key"]: r["_salts"] for r in hot_keys(df, "key", hot_share=0.01).collect()}
    assert got == {"hot": max(2, -(-partitions // 2))}
    assert hot_keys(df.filter(F.col("key") != "hot"), "key", hot_share=0.01).count() == 0


def test_ids_that_occur_once_are_told_apart_without_their_rows(spark):
    rows = spark.sql("select id % 9000 id, 'text' || id text from range(10000)")
    once, others = sift_repeated(rows, "id")
    assert once.count() + others.count() == 10000
    assert others.filter("id < 1000").count() == 2000 and others.count() < 2100
    assert "hashpartitioning(id" not in _plan(once)


def _busy_customer(spark, seconds: int):
    """Made-up staged transactions: one customer with a payment of 1.00 every second of a day, and one payment each of 50 others."""
    fields = "cast(1 as decimal(10,2)) amount, date'2024-01-01' transaction_date, 'M' merchant_name, false is_fraud"
    busy = spark.sql(f"select 'T' || id transaction_id, 'busy' customer_id, date_format(timestamp_seconds(id), 'HH:mm:ss') transaction_time, {fields} from range({seconds})")
    return busy.unionByName(spark.sql(f"select 'U' || id transaction_id, 'C' || id customer_id, '10:00:00' transaction_time, {fields} from range(50)"))


def test_outliers_do_not_add_up_each_window_anew(spark):
    assert "RangeFrame, -" not in _plan(analytics.spend_velocity_outliers(_busy_customer(spark, 10)))


def test_velocity_of_a_busy_customer_comes_from_running_totals(spark):
    velocity = analytics.transaction_velocity(_busy_customer(spark, 500), hours=24)
    assert "RangeFrame, -" not in _plan(velocity)
    busy = velocity.filter("customer_id = 'busy'").orderBy("event_time").collect()
    assert [r["txn_count_24h"] for r in busy] == [int(r["spend_24h"]) for r in busy] == list(range(1, 501))
    assert velocity.filter("customer_id != 'busy' and txn_count_24h = 1").count() == 50


def test_fraud_model_joins_its_features_once(spark, small_dir):
    assert "Join" not in _plan(jobs.fraud_score_model(spark, small_dir))


def test_features_of_ordinary_customers_need_no_join_by_second(spark):
    rows = features.fraud_features(_busy_customer(spark, 300))
    assert "RangeFrame, unboundedpreceding$(), -1" in _plan(rows)
    assert [r[0] for r in rows.filter("customer_id = 'busy'").orderBy("event_time").select("prior_transactions").collect()] == list(range(300))
    assert rows.filter("customer_id != 'busy' and prior_transactions = 0 and not known_merchant").count() == 50


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    csv.write_csv(spark.range(25).selectExpr("cast(id as string) id").coalesce(1), scratch_dir)
    assert sum(name.endswith(".csv") for name in os.listdir(scratch_dir)) == 3


def test_fraud_limits_gather_only_records_of_repeated_ids(spark, small_dir):
    assert "bit_get(" in _plan(jobs.fraud_limit_backtest(spark, small_dir))


def test_texts_of_unmarked_documents_are_sifted_out_before_the_join(spark):
    # Made-up documents: two are equal, the others have no word in common.
    docs = spark.sql("select id doc_id, array_join(transform(sequence(1, 20), n -> concat('w', greatest(id, 1), 'x', n)), ' ') text from range(6)")
    kept = without_near_duplicates(docs)
    assert "bit_get(" in _plan(kept)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 5]
