"""Runnable jobs: each takes a session and an input data directory.

A data directory holds the raw tables ``bank_transactions``,
``bank_customers``, ``check_rules`` and ``quality_history`` as Parquet. Every job reads what it
needs from there, builds its plan from the functions in :mod:`ledgerline.plans`
and returns the result as a DataFrame. Jobs that store tables write them under
:func:`ledgerline.session.dataset_root` and return a summary of what they stored.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import (
    analytics,
    approximate,
    features,
    graphs,
    history,
    incremental,
    limits,
    marts,
    models,
    pipeline,
    published,
    quality,
    reports,
    staging,
    trusted,
)
from ledgerline.session import dataset_root
from ledgerline.sources import csv, sinks, tables
from ledgerline.streaming import transactions as streams


def _staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_transactions(tables.raw_transactions(spark, data_dir))


def _staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_customers(tables.raw_customers(spark, data_dir))


# Staging and enrichment


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions: one row per raw row whose status is present and not exactly 'failed'.

    Dates must be real YYYY-MM-DD dates and times HH:MM:SS (hours 00-23),
    amounts are decimal(10,2) rounded half away from zero, the fraud flag is
    'true'/'false' in any case; anything else becomes NULL. Category and
    status are lower-cased, ids and names kept as delivered."""
    return _staged_transactions(spark, data_dir)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: one row per raw record, typed.

    full_name is the lower-cased first and last name (NULL if either is
    missing); email and account type are lower-cased; a credit score written
    '612.0' counts as 612; untypable values become NULL."""
    return _staged_customers(spark, data_dir)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged transaction paired with every customer record of exactly the same customer_id.

    Adds the customer's profile, ``days_since_signup`` (negative when the
    transaction precedes signup) and ``credit_band``; transactions of unknown
    customers drop out, a customer exported twice doubles its transactions."""
    return staging.enrich_transactions(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


# Marts


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant category (NULL and other spellings are their own groups): rows, spend, exact
    average amount, fraud rows and fraud rate in percent."""
    return marts.category_analysis(_staged_transactions(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with an enriched transaction: profile maxima, lifetime counts and spend,
    activity span, top category (ties to the smallest), fraud rate, an exact
    equal-count spend decile (1 = highest, ties by customer_id) and the value
    segment (deciles 1-2 high, 3-7 mid, 8-10 low)."""
    return marts.customer_segments(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of the transaction date (NULL month last): totals, distinct customers,
    fraud figures, the previous month with data, growth in percent and running totals."""
    return marts.monthly_trends(_staged_transactions(spark, data_dir))


def fraud_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed (account type, category) pair of enriched rows: all-row and fraud-only
    counts, sums, averages, extremes and the fraud rate; a pair with no fraud - or a
    NULL key - shows zero for every fraud measure."""
    return marts.fraud_analysis(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


# Data quality


def quality_models(spark: SparkSession, data_dir: str) -> dict:
    """Builders of every model a quality rule may name, keyed by model name."""
    txns, custs = _staged_transactions(spark, data_dir), _staged_customers(spark, data_dir)
    return {
        "stg_transactions": lambda: txns,
        "stg_customers": lambda: custs,
        "int_customer_transactions": lambda: staging.enrich_transactions(txns, custs),
        "mart_category_analysis": lambda: marts.category_analysis(txns),
        "mart_customer_segments": lambda: marts.customer_segments(txns, custs),
        "mart_monthly_trends": lambda: marts.monthly_trends(txns),
        "mart_fraud_analysis": lambda: marts.fraud_analysis(txns, custs),
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check evaluated in one run, with failures and status; the report is stored."""
    root = dataset_root(spark, data_dir)
    report = quality.quality_report(tables.check_rules(spark, data_dir), quality_models(spark, data_dir))
    sinks.store_table(report, root, "quality_report")
    return sinks.read_stored(spark, root, "quality_report")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of staged and enriched models that break a not-null rule."""
    return quality.not_null_violations(tables.check_rules(spark, data_dir), quality_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values behind every uniqueness rule."""
    return quality.repeated_values(tables.check_rules(spark, data_dir), quality_models(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlisted values found by every accepted-values rule."""
    return quality.unlisted_values(tables.check_rules(spark, data_dir), quality_models(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions whose non-null customer_id matches no staged customer exactly (repeats kept)."""
    return quality.orphan_transactions(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def transaction_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction records with untypable fields, stored in a quarantine table."""
    rejects = staging.transaction_cast_rejects(tables.raw_transactions(spark, data_dir))
    root = dataset_root(spark, data_dir)
    sinks.store_table(rejects, root, "quarantine_transactions")
    return sinks.read_stored(spark, root, "quarantine_transactions")


def customer_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer records with untypable fields, stored in a quarantine table."""
    rejects = staging.customer_cast_rejects(tables.raw_customers(spark, data_dir))
    root = dataset_root(spark, data_dir)
    sinks.store_table(rejects, root, "quarantine_customers")
    return sinks.read_stored(spark, root, "quarantine_customers")


# Marts build and dashboard


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, enrich and rebuild the four stored marts; one row per mart with its row count."""
    return pipeline.build_marts(
        tables.raw_transactions(spark, data_dir),
        tables.raw_customers(spark, data_dir),
        dataset_root(spark, data_dir),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store every dashboard report from the stored marts.

    The marts are built first only when they have not been stored yet for
    this input.
    """
    root = dataset_root(spark, data_dir)
    if not pipeline.marts_stored(spark, root):
        build_marts(spark, data_dir)
    return pipeline.refresh_dashboard(spark, root)


def _monthly(spark, data_dir):
    return marts.monthly_trends(_staged_transactions(spark, data_dir))


def _categories(spark, data_dir):
    return marts.category_analysis(_staged_transactions(spark, data_dir))


def _segments(spark, data_dir):
    return marts.customer_segments(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def _customer_metrics(spark, data_dir):
    """The segments mart without its deciles: for jobs that need no ranking."""
    return marts.customer_metrics(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def _fraud(spark, data_dir):
    return marts.fraud_analysis(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total spend and transactions over all months, the unweighted mean of the monthly
    fraud rates, and the number of customers in the segments mart."""
    return reports.kpi_summary(_monthly(spark, data_dir), _customer_metrics(spark, data_dir))


def spend_fraud_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend and fraud rate in month order."""
    return reports.spend_fraud_series(_monthly(spark, data_dir))


def category_ranking_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories by spend, largest first."""
    return reports.category_ranking_by_spend(_categories(spark, data_dir))


def category_ranking_by_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories by fraud rate, lowest first."""
    return reports.category_ranking_by_fraud_rate(_categories(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per value segment."""
    return reports.segment_counts(_segments(spark, data_dir))


def segment_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median lifetime spend per value segment."""
    return reports.segment_spend_stats(_segments(spark, data_dir))


def segment_spend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per value segment: customers, quartiles by linear interpolation, the whiskers (last values
    within 1.5 times the interquartile range of the box) and the number of values beyond them."""
    return reports.segment_spend_distribution(_segments(spark, data_dir))


def fraud_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per merchant category (rows) and account type (columns)."""
    return reports.fraud_rate_matrix(_fraud(spark, data_dir))


# Further analyses


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, count and fraud per customer per calendar month."""
    return analytics.customer_monthly_spend(_staged_transactions(spark, data_dir))


def category_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per category with growth on the category's previous month and running totals."""
    return analytics.category_monthly_trends(_staged_transactions(spark, data_dir))


def monthly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant category's share of a month's spend."""
    return analytics.monthly_category_share(_staged_transactions(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend against the same month a year earlier."""
    return analytics.year_over_year_growth(_monthly(spark, data_dir))


def daily_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend with trailing seven-day totals."""
    return analytics.daily_rolling_spend(_staged_transactions(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month, how many records landed more than two days late."""
    return analytics.late_arrival_report(tables.raw_transactions(spark, data_dir))


def amount_band_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per category above and up to 800."""
    return analytics.amount_band_fraud(_staged_transactions(spark, data_dir))


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, spend and fraud rate by hour of day."""
    return analytics.hourly_fraud_profile(_staged_transactions(spark, data_dir))


def weekday_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and spend by ISO day of week."""
    return analytics.weekday_spend_profile(_staged_transactions(spark, data_dir))


def top_merchants_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with most spend per category."""
    return analytics.top_merchants_by_category(_staged_transactions(spark, data_dir))


def top_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with most spend per category."""
    return analytics.top_customers_by_category(_staged_transactions(spark, data_dir))


def customer_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend in each of the ten categories."""
    return analytics.customer_category_mix(_staged_transactions(spark, data_dir))


def account_type_monthly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fraud rate per account type."""
    return analytics.account_type_monthly_fraud(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def credit_band_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and fraud rate per credit band."""
    return analytics.credit_band_fraud(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def home_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each customer pays away from the home city."""
    return analytics.home_city_mismatch(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and spend per signup cohort and activity month."""
    return analytics.signup_cohort_activity(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def first_transaction_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from signup to each customer's first transaction."""
    return analytics.first_transaction_lag(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def transaction_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and mean gap between a customer's transaction dates."""
    return analytics.transaction_gap_stats(_staged_transactions(spark, data_dir))


def customer_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions far above their customer's usual amount."""
    return analytics.customer_amount_outliers(_staged_transactions(spark, data_dir))


def customer_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact equal-count spend deciles over all enriched customers."""
    return analytics.customer_spend_deciles(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))


def decile_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all spend per spend decile."""
    return analytics.decile_spend_share(_segments(spark, data_dir))


def credit_band_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by credit band and value segment."""
    return analytics.credit_band_segment_matrix(_segments(spark, data_dir))


def income_band_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and lifetime spend per income band."""
    return analytics.income_band_spend(_customer_metrics(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return analytics.rfm_scores(_customer_metrics(spark, data_dir), _staged_transactions(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals cross-checked across the marts."""
    return analytics.mart_reconciliation(
        _categories(spark, data_dir), _monthly(spark, data_dir), _customer_metrics(spark, data_dir), _fraud(spark, data_dir)
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction id delivered more than once: deliveries, distinct records, the distinct raw
    statuses (sorted) and the first and last landing times."""
    return analytics.duplicate_transactions(tables.raw_transactions(spark, data_dir))


def pre_signup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched transactions dated before signup."""
    return analytics.pre_signup_transactions(enrich_transactions(spark, data_dir))


def customers_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers missing from the segments mart for lack of transactions."""
    return analytics.customers_without_transactions(
        _staged_transactions(spark, data_dir), _staged_customers(spark, data_dir)
    )


def customer_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged profile per customer, stored as a table."""
    merged = analytics.customer_profile_merge(_staged_customers(spark, data_dir))
    root = dataset_root(spark, data_dir)
    sinks.store_table(merged, root, "customer_profiles")
    return sinks.read_stored(spark, root, "customer_profiles")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw text column of both tables: rows, NULLs, distinct values, smallest and largest value
    by code point, and the longest value in characters."""
    return analytics.raw_column_profile(
        tables.raw_transactions(spark, data_dir), "bank_transactions", tables.RAW_TRANSACTION_TEXT_COLUMNS
    ).unionByName(
        analytics.raw_column_profile(tables.raw_customers(spark, data_dir), "bank_customers", tables.RAW_CUSTOMER_COLUMNS)
    )


# Approximate summaries and samples


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month from fixed-size sketches."""
    return approximate.approx_monthly_unique_customers(_staged_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per category."""
    return approximate.approx_amount_quantiles(_staged_transactions(spark, data_dir))


def approx_segment_median_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lifetime-spend quartiles per value segment."""
    return approximate.approx_segment_median_spend(_segments(spark, data_dir))


def heavy_hitter_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants taking at least half a percent of all transactions."""
    return approximate.heavy_hitter_merchants(_staged_transactions(spark, data_dir))


def stratified_transaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of staged transactions within each category; the same on every run and cluster."""
    sample = staging.clean_transactions(tables.sampled_transactions(spark, data_dir, fraction=0.01, seed=42))
    return approximate.stratified_sample(_staged_transactions(spark, data_dir), sample)


# Graphs


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id: the smallest customer id it is linked to, however indirectly, through a
    shared e-mail or a shared name and city, and the size of that cluster."""
    return graphs.customer_identity_clusters(_staged_customers(spark, data_dir))


def fraud_merchant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer defrauded at a named merchant: the component of customers linked through such
    merchants (smallest customer id), its customers, merchants and fraud rows."""
    return graphs.fraud_merchant_components(_staged_transactions(spark, data_dir))


# Learned models


def _profiles(spark, data_dir):
    return analytics.customer_profile_merge(_staged_customers(spark, data_dir))


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores for held-out transactions from a model trained on the rest."""
    return models.fraud_score_model(_staged_transactions(spark, data_dir), _profiles(spark, data_dir))


def inactive_customer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactivity scores for held-out customers from a model trained on the rest."""
    return models.inactive_customer_model(_customer_metrics(spark, data_dir), _staged_transactions(spark, data_dir))


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural k-means clusters of customers."""
    return models.customer_kmeans_segments(_segments(spark, data_dir))


def monthly_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtested forecast of the last three months' spend."""
    return models.monthly_spend_forecast(_monthly(spark, data_dir))


# Stored-table maintenance


def raw_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction text exported as header CSV (replacing earlier output) and read back
    with a strict all-text schema; every value, NULL and empty text comes back unchanged."""
    path = posixpath.join(dataset_root(spark, data_dir), "raw_csv", "bank_transactions")
    raw = tables.raw_transactions(spark, data_dir).select(*tables.RAW_TRANSACTION_TEXT_COLUMNS)
    csv.write_csv(raw, path)
    return csv.read_csv(spark, path, tables.RAW_TRANSACTION_TEXT_SCHEMA)


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every transaction id (its newest record, all fields as delivered), built
    by merging the landing table quarter by quarter of landing time; restartable and idempotent."""
    raw = tables.raw_transactions(spark, data_dir)
    root = posixpath.join(dataset_root(spark, data_dir), "transaction_upsert")
    return incremental.upsert_transactions(spark, raw, root, incremental.landing_batches(spark, raw))


def incremental_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trends table kept current batch by batch (quarters of landing time), rewriting
    only the months a batch touches and those after them; equals ``monthly_trends`` at the end."""
    raw = tables.raw_transactions(spark, data_dir)
    root = posixpath.join(dataset_root(spark, data_dir), "incremental_monthly_trends")
    return incremental.incremental_monthly_trends(spark, raw, root, incremental.landing_batches(spark, raw))


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each transaction id with the time from and up to which it held, so that the ledger can be read as it
    stood at any time; landed records are added quarter by quarter, restartable and idempotent."""
    raw = tables.raw_transactions(spark, data_dir)
    root = posixpath.join(dataset_root(spark, data_dir), "transaction_history")
    return incremental.transaction_versions(spark, raw, root, incremental.landing_batches(spark, raw))


def fraud_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant category, the amount limit that best flagged the fraud of 2023 and its precision and recall in 2024."""
    newest = incremental.newest_records(tables.raw_transactions(spark, data_dir))
    return limits.fraud_limit_backtest(staging.clean_transactions(newest))


def fraud_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current transaction with a customer, date and time: number and mean amount of its customer's strictly earlier
    transactions, seconds since the latest of them, and whether its merchant is among theirs; stored as a table."""
    newest = incremental.newest_records(tables.raw_transactions(spark, data_dir))
    root = dataset_root(spark, data_dir)
    sinks.store_table(features.fraud_features(staging.clean_transactions(newest)), root, "fraud_features")
    return sinks.read_stored(spark, root, "fraud_features")


def trusted_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four marts from current transactions that break no error rule, quarantine the others, and publish the
    marts together once they pass their own checks; rows, transactions and spend of each mart and of the quarantine."""
    newest = incremental.newest_records(tables.raw_transactions(spark, data_dir))
    profiles = analytics.customer_profile_merge(_staged_customers(spark, data_dir)).drop("records")
    root = posixpath.join(dataset_root(spark, data_dir), "trusted")
    return trusted.build_trusted_marts(staging.clean_transactions(newest), profiles, tables.check_rules(spark, data_dir), root)


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged and enriched models as catalog views and the marts as tables, and count each by its name."""
    return published.publish_models(spark, data_dir, dataset_root(spark, data_dir))


def headline_figures_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures as display text, with currency sign and thousands separators."""
    return reports.kpi_display(kpi_summary(spark, data_dir))


def kpi_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's four headline figures, one per row, with label and display text."""
    return reports.kpi_lines(kpi_summary(spark, data_dir))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of every quality rule across the stored runs of the report, with the change since
    the rule's nearest earlier finished result."""
    return history.quality_trend(tables.quality_history(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: transactions and spend as known at the month's close and as known now, showing
    what late and re-delivered records changed."""
    return history.month_close_restatement(tables.raw_transactions(spark, data_dir))


def weekly_fraud_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week: fraud alerts, fraud finally known, and the share of it that raised an alert."""
    return history.weekly_fraud_alert_rate(tables.raw_transactions(spark, data_dir))


def customer_spend_velocity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose spend within 24 hours exceeded twenty times their median daily spend, each
    transaction counted once by its newest record."""
    newest = incremental.newest_records(tables.raw_transactions(spark, data_dir))
    return analytics.spend_velocity_outliers(staging.clean_transactions(newest))


def category_analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category mart, read with SQL through the view under which it is published."""
    pipeline.register_views(tables.raw_transactions(spark, data_dir), tables.raw_customers(spark, data_dir))
    return spark.sql("select * from mart_category_analysis")


# Streaming jobs: the raw transaction table's file is read as a landing stream.


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table as a landing stream, stored either as one file or as a folder of files."""
    path = tables.table_path(data_dir, "bank_transactions")
    files = spark.read.parquet(path).inputFiles()
    if files and all(f.rstrip("/").endswith("/bank_transactions.parquet") for f in files):
        return streams.landing_stream(spark, data_dir, file_glob="bank_transactions.parquet")
    return streams.landing_stream(spark, path)


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return posixpath.join(dataset_root(spark, data_dir), "streams", name)


def streaming_transaction_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged records as they land, with a quarantine of untypable ones."""
    return streams.stage_stream(spark, _landing(spark, data_dir), _stream_root(spark, data_dir, "staging"))


def streaming_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spend and fraud figures kept current while records land."""
    return streams.category_spend_stream(spark, _landing(spark, data_dir), _stream_root(spark, data_dir, "category_spend"))


def streaming_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction id, its first-landed record, staged (dropped when that record's raw status is
    failed or missing); later records never replace it, also across restarts."""
    landed = lambda: tables.raw_transactions(spark, data_dir)
    return streams.dedup_stream(spark, _landing(spark, data_dir), landed, _stream_root(spark, data_dir, "dedup"))


def streaming_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per fraud-flagged transaction, with the customer's merged profile."""
    return streams.fraud_alert_stream(
        spark, _landing(spark, data_dir), _profiles(spark, data_dir), _stream_root(spark, data_dir, "fraud_alerts")
    )


def streaming_hourly_spend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wall-clock hour of event time: on-time transactions, spend and fraud rows, and the
    number of records that landed more than 48 hours after their event."""
    return streams.hourly_window_stream(spark, _landing(spark, data_dir), _stream_root(spark, data_dir, "hourly"))


def streaming_customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's running totals kept current while records land."""
    return streams.customer_running_spend_stream(
        spark, _landing(spark, data_dir), _stream_root(spark, data_dir, "customer_running")
    )


def category_account_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per merchant category and account type, as a wide table."""
    return analytics.category_account_spend_matrix(
        _staged_transactions(spark, data_dir), _staged_customers(spark, data_dir)
    )


def transaction_velocity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every staged transaction with a customer, date and time: how many of the customer's
    transactions, and how much spend, fall in the 24 hours up to and including it
    (the transaction itself and repeats included)."""
    return analytics.transaction_velocity(_staged_transactions(spark, data_dir))


def merchant_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows, amount, rate and defrauded customers per merchant."""
    return analytics.merchant_fraud_exposure(_staged_transactions(spark, data_dir))


def pending_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How pending transactions were later completed or failed, per landing month."""
    return analytics.pending_resolution_report(tables.raw_transactions(spark, data_dir))


def customer_churn_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup-month cohort: customers with transactions, how many have been silent for over
    90 days before the latest transaction date, and that share in percent."""
    return analytics.customer_churn_cohorts(_staged_transactions(spark, data_dir), _staged_customers(spark, data_dir))
