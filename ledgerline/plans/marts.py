"""The four marts: category analysis, customer segments, monthly trends, fraud analysis.

Customer-level marts are defined over enriched transactions (staged
transactions joined to every matching customer record). They are computed
here without materialising that row-level join: transactions are first
aggregated per customer (or per customer and category) with map-side partial
aggregation, and only then joined to the customer records. A customer with
``r`` records contributes each transaction ``r`` times to the enriched rows,
so counts and sums are scaled by ``r``, while extremes, averages, rates and
modes are unchanged by it. The join then moves one row per customer instead
of one row per transaction, and a customer owning a large share of all
transactions costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import credit_band, value_segment, year_month
from ledgerline.functions.measures import growth_percentage, money_average, percentage
from ledgerline.operators.ranking import equal_count_tiles

CATEGORY_ANALYSIS_COLUMNS = (
    "merchant_category",
    "total_transactions",
    "total_spend",
    "avg_transaction_value",
    "fraud_count",
    "fraud_rate_pct",
)

CUSTOMER_SEGMENT_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "account_type",
    "credit_score",
    "credit_band",
    "annual_income",
    "is_active",
    "total_transactions",
    "total_spend",
    "avg_transaction_value",
    "max_transaction_value",
    "first_transaction_date",
    "last_transaction_date",
    "active_days",
    "unique_categories_used",
    "top_spend_category",
    "fraud_transaction_count",
    "fraud_rate_pct",
    "spend_decile",
    "customer_segment",
)

MONTHLY_TREND_COLUMNS = (
    "year_month",
    "total_transactions",
    "total_spend",
    "avg_transaction_value",
    "unique_customers",
    "fraud_count",
    "fraud_amount",
    "fraud_rate_pct",
    "prev_month_spend",
    "prev_month_transactions",
    "spend_growth_pct",
    "transaction_growth_pct",
    "cumulative_transactions",
    "cumulative_spend",
)

FRAUD_ANALYSIS_COLUMNS = (
    "account_type",
    "merchant_category",
    "total_transactions",
    "total_amount",
    "avg_amount",
    "fraud_transactions",
    "total_fraud_amount",
    "avg_fraud_amount",
    "min_fraud_amount",
    "max_fraud_amount",
    "fraud_rate_pct",
)

MONEY = "decimal(20,2)"


def category_analysis(transactions: DataFrame) -> DataFrame:
    """Spend and fraud per merchant category over all staged transactions."""
    grouped = transactions.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_spend"),
        F.count("amount").alias("_amounts"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
    )
    return grouped.select(
        "merchant_category",
        "total_transactions",
        F.col("total_spend").cast(MONEY).alias("total_spend"),
        money_average("total_spend", "_amounts").alias("avg_transaction_value"),
        "fraud_count",
        percentage("fraud_count", "total_transactions").alias("fraud_rate_pct"),
    )


def customer_record_summary(customers: DataFrame) -> DataFrame:
    """One row per customer_id: record count and the largest value of each profile field."""
    return customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.max("full_name").alias("full_name"),
        F.max("email").alias("email"),
        F.max("account_type").alias("account_type"),
        F.max("credit_score").alias("credit_score"),
        F.max(credit_band("credit_score")).alias("credit_band"),
        F.max("annual_income").alias("annual_income"),
        F.max("is_active").alias("is_active"),
    )


def customer_activity(transactions: DataFrame) -> DataFrame:
    """Per customer_id of staged transactions: counts, sums, extremes, dates and top category."""
    return transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("amount").alias("_spend"),
        F.count("amount").alias("_amounts"),
        F.max("amount").alias("max_transaction_value"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.size(F.collect_set("merchant_category")).cast("long").alias("unique_categories_used"),
        F.mode("merchant_category", deterministic=True).alias("top_spend_category"),
        F.count_if(F.col("is_fraud")).alias("_fraud"),
    )


def customer_metrics(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime profile per customer with an enriched transaction, before deciles."""
    activity = customer_activity(transactions.filter(F.col("customer_id").isNotNull()))
    profiles = customer_record_summary(customers)
    joined = activity.join(profiles, "customer_id")
    records = F.col("_records")
    return joined.select(
        "customer_id",
        "full_name",
        "email",
        "account_type",
        "credit_score",
        "credit_band",
        "annual_income",
        "is_active",
        (F.col("_rows") * records).alias("total_transactions"),
        (F.col("_spend") * records).cast(MONEY).alias("total_spend"),
        money_average("_spend", "_amounts").alias("avg_transaction_value"),
        "max_transaction_value",
        "first_transaction_date",
        "last_transaction_date",
        F.datediff("last_transaction_date", "first_transaction_date").cast("long").alias("active_days"),
        "unique_categories_used",
        "top_spend_category",
        (F.col("_fraud") * records).alias("fraud_transaction_count"),
        percentage("_fraud", "_rows").alias("fraud_rate_pct"),
    )


def customer_segments(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime profile, exact spend decile and value segment per customer.

    Deciles order customers by total spend descending (NULL last), ties by
    customer_id, and cut them like ``ntile(10)``; the cut runs on range
    partitions rather than on one task.
    """
    metrics = customer_metrics(transactions, customers)
    order = [F.desc_nulls_last("total_spend"), F.asc("customer_id")]
    with_decile = equal_count_tiles(metrics, order, 10, "spend_decile")
    return with_decile.select(
        *CUSTOMER_SEGMENT_COLUMNS[:-2],
        F.col("spend_decile").cast("long").alias("spend_decile"),
        value_segment("spend_decile").alias("customer_segment"),
    )


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Additive per-month figures and the exact distinct customer count."""
    return transactions.groupBy(year_month("transaction_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast(MONEY).alias("total_spend"),
        F.count("amount").alias("_amounts"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.coalesce(F.sum(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(0)).cast(MONEY).alias("fraud_amount"),
    )


def monthly_trend_windows(months: DataFrame) -> DataFrame:
    """Previous-row, growth and running-total columns over per-month figures.

    The window has no partition: it runs over one row per calendar month, a
    number bounded by the calendar rather than by the data.
    """
    order = Window.orderBy(F.asc_nulls_last("year_month"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "year_month",
        "total_transactions",
        "total_spend",
        money_average("total_spend", "_amounts").alias("avg_transaction_value"),
        "unique_customers",
        "fraud_count",
        "fraud_amount",
        percentage("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        F.lag("total_spend").over(order).alias("prev_month_spend"),
        F.lag("total_transactions").over(order).alias("prev_month_transactions"),
        growth_percentage("total_spend", F.lag("total_spend").over(order), money=True).alias("spend_growth_pct"),
        growth_percentage("total_transactions", F.lag("total_transactions").over(order)).alias(
            "transaction_growth_pct"
        ),
        F.sum("total_transactions").over(running).alias("cumulative_transactions"),
        F.sum("total_spend").over(running).cast("decimal(30,2)").alias("cumulative_spend"),
    )


def monthly_trends(transactions: DataFrame) -> DataFrame:
    """Monthly totals with change on the previous month that has data, and running totals."""
    return monthly_trend_windows(monthly_totals(transactions))


def fraud_analysis(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """All and fraud-only measures per observed (account_type, merchant_category) pair.

    Transactions are pre-aggregated per (customer, category) and joined to the
    customer records, one conditional aggregate replacing the two-aggregate
    join. A pair with a NULL key always shows zero fraud; one whose fraud rows all lack
    an amount shows their number, and NULL for the amounts.
    """
    fraud = F.col("is_fraud")
    per_customer = transactions.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "merchant_category"
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("amount").alias("_spend"),
        F.count("amount").alias("_amounts"),
        F.count_if(fraud).alias("_fraud"),
        F.sum(F.when(fraud, F.col("amount"))).alias("_fraud_spend"),
        F.count(F.when(fraud, F.col("amount"))).alias("_fraud_amounts"),
        F.min(F.when(fraud, F.col("amount"))).alias("_fraud_min"),
        F.max(F.when(fraud, F.col("amount"))).alias("_fraud_max"),
    )
    # Customer records collapsed to one row per (customer, account type) with their count.
    records = customers.groupBy("customer_id", "account_type").agg(F.count(F.lit(1)).alias("_r"))
    joined = per_customer.join(records, "customer_id")
    r = F.col("_r")
    grouped = joined.groupBy("account_type", "merchant_category").agg(
        F.sum(F.col("_rows") * r).alias("total_transactions"),
        F.sum(F.col("_spend") * r).cast(MONEY).alias("total_amount"),
        F.sum(F.col("_amounts") * r).alias("_amounts"),
        F.sum(F.col("_fraud") * r).alias("_fraud"),
        F.sum(F.col("_fraud_spend") * r).cast(MONEY).alias("_fraud_spend"),
        F.sum(F.col("_fraud_amounts") * r).alias("_fraud_amounts"),
        F.min("_fraud_min").alias("_fraud_min"),
        F.max("_fraud_max").alias("_fraud_max"),
    )
    keyed = F.col("account_type").isNotNull() & F.col("merchant_category").isNotNull()

    def fraud_measure(c, zero):
        return F.when(keyed & (F.col("_fraud") > 0), c).otherwise(zero)

    zero_money = F.lit(0).cast("decimal(10,2)")
    fraud_transactions = fraud_measure(F.col("_fraud"), F.lit(0).cast("long"))
    return grouped.select(
        "account_type",
        "merchant_category",
        "total_transactions",
        "total_amount",
        money_average("total_amount", "_amounts").alias("avg_amount"),
        fraud_transactions.alias("fraud_transactions"),
        fraud_measure(F.col("_fraud_spend"), F.lit(0).cast(MONEY)).cast(MONEY).alias("total_fraud_amount"),
        fraud_measure(money_average("_fraud_spend", "_fraud_amounts"), F.lit(0.0)).alias("avg_fraud_amount"),
        fraud_measure(F.col("_fraud_min"), zero_money).cast("decimal(10,2)").alias("min_fraud_amount"),
        fraud_measure(F.col("_fraud_max"), zero_money).cast("decimal(10,2)").alias("max_fraud_amount"),
        percentage(fraud_transactions, "total_transactions").alias("fraud_rate_pct"),
    )
