"""Learned models judged on held-out rows, the forecast by backtest."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from tests.conftest import data_root


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(method="average")
    positives = labels.sum()
    negatives = len(labels) - positives
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fraud_score_covers_held_out_ids_and_ranks_fraud(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    staged = jobs.clean_transactions(spark, data_dir)
    held = staged.filter(F.col("transaction_id").endswith("0"))
    scores = jobs.fraud_score_model(spark, data_dir).toPandas()
    assert set(scores["transaction_id"]) == {r[0] for r in held.select("transaction_id").distinct().collect()}
    assert scores["fraud_score"].between(0, 1).all()
    labels = (
        held.groupBy("transaction_id")
        .agg(F.count_distinct("is_fraud").alias("k"), F.count_if(F.col("is_fraud").isNull()).alias("nulls"),
             F.max(F.col("is_fraud").cast("int")).alias("label"))
        .filter((F.col("k") == 1) & (F.col("nulls") == 0))
        .toPandas()
    )
    judged = labels.merge(scores, on="transaction_id")
    if judged["label"].sum() >= 200:
        assert _auc(judged["fraud_score"], judged["label"]) >= 0.68


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_inactive_model_covers_held_out_customers_and_ranks(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    segments = jobs.customer_segments(spark, data_dir).filter(F.col("is_active").isNotNull())
    held = segments.filter(F.col("customer_id").endswith("0")).select(
        "customer_id", (~F.col("is_active")).cast("int").alias("label")
    ).toPandas()
    scores = jobs.inactive_customer_model(spark, data_dir).toPandas()
    assert sorted(scores["customer_id"]) == sorted(held["customer_id"])
    assert scores["inactive_score"].between(0, 1).all()
    judged = held.merge(scores, on="customer_id")
    if judged["label"].sum() >= 100:
        assert _auc(judged["inactive_score"], judged["label"]) >= 0.75


def test_forecast_backtest_error(spark, medium_dir):
    result = jobs.monthly_spend_forecast(spark, medium_dir).toPandas()
    months = jobs.monthly_trends(spark, medium_dir).filter(
        F.col("year_month").isNotNull() & F.col("total_spend").isNotNull()
    ).orderBy("year_month").toPandas()
    assert sorted(result["year_month"]) == list(months["year_month"].iloc[-3:])
    actual = result["actual_spend"].astype(float)
    error = ((result["forecast_spend"] - actual).abs() / actual).mean()
    if len(months) - 3 >= 12:
        assert error <= 0.10


def test_kmeans_assigns_every_customer_once(spark, medium_dir):
    result = jobs.customer_kmeans_segments(spark, medium_dir)
    segments = jobs.customer_segments(spark, medium_dir)
    assert result.count() == segments.count() == result.select("customer_id").distinct().count()
    assert result.select("cluster").distinct().count() > 1
