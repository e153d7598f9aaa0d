"""Staging and enrichment: typed, normalised views of the raw exports.

``clean_transactions`` and ``clean_customers`` are row-for-row projections of
the raw tables (the transaction one drops failed rows); nothing is stored or
deduplicated. ``enrich_transactions`` pairs every staged transaction with each
matching customer record. The cast-reject jobs list raw rows whose fields
cannot be typed, with the reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import credit_band
from ledgerline.functions.parsing import (
    boolean_word,
    decimal_value,
    integral_value,
    iso_date,
    time_of_day,
    unparseable,
)
from ledgerline.operators.joins import skew_join

STAGED_TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_time",
    "amount",
    "merchant_category",
    "merchant_name",
    "city",
    "is_fraud",
    "status",
)

STAGED_CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "city",
    "account_type",
    "signup_date",
    "credit_score",
    "annual_income",
    "is_active",
)

ENRICHED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_time",
    "amount",
    "merchant_category",
    "merchant_name",
    "transaction_city",
    "is_fraud",
    "status",
    "full_name",
    "email",
    "account_type",
    "credit_score",
    "annual_income",
    "signup_date",
    "customer_is_active",
    "days_since_signup",
    "credit_band",
)


def kept_status(status: Column) -> Column:
    """Raw status filter: present and not exactly 'failed' (case-sensitive, untrimmed)."""
    return status.isNotNull() & (status != "failed")


def staged_transaction_fields() -> dict[str, Column]:
    """Typed expressions for every staged transaction column, over raw text columns."""
    return {
        "transaction_id": F.col("transaction_id"),
        "customer_id": F.col("customer_id"),
        "transaction_date": iso_date("date"),
        "transaction_time": time_of_day("time"),
        "amount": decimal_value("amount", 10, 2),
        "merchant_category": F.lower("merchant_category"),
        "merchant_name": F.col("merchant_name"),
        "city": F.col("city"),
        "is_fraud": boolean_word("is_fraud"),
        "status": F.lower("status"),
    }


def clean_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop failed rows, type every field, lower-case category and status.

    ``keep`` names extra raw columns (such as ``loaded_at``) to carry through.
    The status filter runs on the raw column, so it reaches the Parquet scan.
    """
    fields = staged_transaction_fields()
    return raw.filter(kept_status(F.col("status"))).select(
        *[fields[c].alias(c) for c in STAGED_TRANSACTION_COLUMNS], *keep
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Type every field, lower-case email and account type, derive the full name."""
    return raw.select(
        "customer_id",
        "first_name",
        "last_name",
        # concat is NULL when either part is NULL, unlike concat_ws.
        F.lower(F.concat("first_name", F.lit(" "), "last_name")).alias("full_name"),
        F.lower("email").alias("email"),
        "city",
        F.lower("account_type").alias("account_type"),
        iso_date("signup_date").alias("signup_date"),
        integral_value("credit_score").alias("credit_score"),
        decimal_value("annual_income", 12, 2).alias("annual_income"),
        boolean_word("is_active").alias("is_active"),
    )


def customer_profile_columns(customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The customer attributes an enriched transaction carries, and the extra columns named by ``keep``."""
    return customers.select(
        "customer_id",
        "full_name",
        "email",
        "account_type",
        "credit_score",
        "annual_income",
        "signup_date",
        F.col("is_active").alias("customer_is_active"),
        credit_band("credit_score").alias("credit_band"),
        *keep,
    )


def enrich_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join staged transactions to staged customers on exactly equal customer_id.

    Every matching pair is a row, so a customer exported twice doubles its
    transactions, and rows with a NULL or unknown customer vanish. The join
    spreads customers that own a large share of all transactions over many
    tasks instead of one (see :func:`ledgerline.operators.joins.skew_join`).
    """
    txns = transactions.withColumnRenamed("city", "transaction_city")
    joined = skew_join(txns, customer_profile_columns(customers), "customer_id")
    return joined.select(
        *[c for c in ENRICHED_COLUMNS if c not in ("days_since_signup", "credit_band")],
        F.datediff("transaction_date", "signup_date").cast("long").alias("days_since_signup"),
        "credit_band",
    )


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failing checks, in the given order."""
    return F.filter(
        F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]),
        lambda x: x.isNotNull(),
    )


def transaction_cast_rejects(raw: DataFrame) -> DataFrame:
    """Raw transaction rows (failed ones included) with at least one untypable field."""
    fields = staged_transaction_fields()
    checks = [
        ("date", unparseable("date", fields["transaction_date"])),
        ("time", unparseable("time", fields["transaction_time"])),
        ("amount", unparseable("amount", fields["amount"])),
        ("is_fraud", unparseable("is_fraud", fields["is_fraud"])),
    ]
    any_failed = checks[0][1]
    for _, failed in checks[1:]:
        any_failed = any_failed | failed
    return raw.filter(any_failed).select("transaction_id", "loaded_at", _reasons(checks).alias("reasons"))


def customer_cast_rejects(raw: DataFrame) -> DataFrame:
    """Raw customer rows with an untypable signup date, score, income or active flag."""
    checks = [
        ("signup_date", unparseable("signup_date", iso_date("signup_date"))),
        ("credit_score", unparseable("credit_score", integral_value("credit_score"))),
        ("annual_income", unparseable("annual_income", decimal_value("annual_income", 12, 2))),
        ("is_active", unparseable("is_active", boolean_word("is_active"))),
    ]
    any_failed = checks[0][1]
    for _, failed in checks[1:]:
        any_failed = any_failed | failed
    return raw.filter(any_failed).select("customer_id", _reasons(checks).alias("reasons"))
