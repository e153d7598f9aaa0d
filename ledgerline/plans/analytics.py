"""Further analyses of staged transactions, customers and marts.

Customer-level figures over enriched transactions are computed like the
marts: aggregate transactions per customer (and per month, category or city)
first, then join the customer records and scale by their number. Windows are
partitioned by a key whose rows are bounded by the calendar (months, days) or
are already aggregated; ranking within large groups goes through the salted
top-k and range-partitioned tile operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import (
    MERCHANT_CATEGORIES,
    credit_band,
    income_band,
    month_index,
    year_month,
)
from ledgerline.functions.measures import growth_percentage, money_average, money_percentage, percentage
from ledgerline.functions.parsing import iso_date
from ledgerline.operators.joins import skew_join, split_hot
from ledgerline.operators.ranking import equal_count_tiles
from ledgerline.operators.topk import top_k_per_group
from ledgerline.session import stored

MONEY = "decimal(20,2)"
WIDE_MONEY = "decimal(30,2)"


def _known_customers(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("customer_id").isNotNull())


def records_by(customers: DataFrame, attribute, name: str) -> DataFrame:
    """Customer records collapsed to (customer_id, attribute value) with their count ``_r``.

    Joining per-customer aggregates to this instead of to the raw records keeps
    a customer exported many times to one row per distinct value; counts and
    sums are then scaled by ``_r``.
    """
    return customers.groupBy("customer_id", attribute.alias(name)).agg(F.count(F.lit(1)).alias("_r"))


# Time series


def customer_monthly_spend(transactions: DataFrame) -> DataFrame:
    """Spend, transactions and fraud per customer and calendar month."""
    return (
        _known_customers(transactions)
        .groupBy("customer_id", year_month("transaction_date").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").cast(MONEY).alias("spend"),
            F.count_if(F.col("is_fraud")).alias("fraud_count"),
        )
    )


def category_monthly_trends(transactions: DataFrame) -> DataFrame:
    """Monthly spend per category with change on the category's previous month with data."""
    monthly = transactions.groupBy("merchant_category", year_month("transaction_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY).alias("spend")
    )
    # Each category partition holds one row per month with data.
    order = Window.partitionBy("merchant_category").orderBy(F.asc_nulls_last("year_month"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("spend").over(order)
    return monthly.select(
        "merchant_category",
        "year_month",
        "transactions",
        "spend",
        prev.alias("prev_spend"),
        growth_percentage("spend", prev, money=True).alias("spend_growth_pct"),
        F.sum("spend").over(running).cast(WIDE_MONEY).alias("cumulative_spend"),
    )


def monthly_category_share(transactions: DataFrame) -> DataFrame:
    """Each category's share of its month's spend."""
    spend = transactions.groupBy(year_month("transaction_date").alias("year_month"), "merchant_category").agg(
        F.sum("amount").cast(MONEY).alias("spend")
    )
    month = Window.partitionBy("year_month")
    with_month = spend.withColumn("month_spend", F.sum("spend").over(month).cast(MONEY))
    return with_month.select(
        "year_month",
        "merchant_category",
        "spend",
        "month_spend",
        money_percentage("spend", "month_spend").alias("share_pct"),
    )


def year_over_year_growth(monthly: DataFrame) -> DataFrame:
    """Each month's spend against the same calendar month a year earlier."""
    months = monthly.filter(F.col("year_month").isNotNull()).select(
        "year_month", "total_spend", month_index("year_month").alias("_idx")
    )
    prior = months.select((F.col("_idx") + 12).alias("_idx"), F.col("total_spend").alias("prior_year_spend"))
    joined = months.join(prior, "_idx", "left")
    return joined.select(
        "year_month",
        "total_spend",
        "prior_year_spend",
        growth_percentage("total_spend", "prior_year_spend", money=True).alias("yoy_growth_pct"),
    )


def daily_rolling_spend(transactions: DataFrame) -> DataFrame:
    """Daily transactions and spend with trailing seven-calendar-day totals.

    The range window runs over one row per day with data.
    """
    daily = transactions.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("spend"),
    )
    day_number = F.datediff("transaction_date", F.lit("1970-01-01").cast("date"))
    week = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "transaction_date",
        "transactions",
        "spend",
        F.sum("transactions").over(week).alias("rolling_7d_transactions"),
        F.sum("spend").over(week).cast("decimal(22,2)").alias("rolling_7d_spend"),
    )


def late_arrival_report(raw_transactions: DataFrame) -> DataFrame:
    """Per event month: records, records landing over two days late, and the largest lag."""
    event_day = iso_date("date")
    lagged = raw_transactions.select(
        event_day.alias("_day"),
        F.datediff(F.to_date("loaded_at"), event_day).cast("long").alias("_lag"),
    ).filter(F.col("_day").isNotNull())
    grouped = lagged.groupBy(year_month("_day").alias("year_month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_lag") > 2).alias("late_records"),
        F.max("_lag").alias("max_lag_days"),
    )
    return grouped.select(
        "year_month",
        "records",
        "late_records",
        percentage("late_records", "records").alias("late_pct"),
        "max_lag_days",
    )


# Profiles by attribute


def _fraud_profile(grouped: DataFrame, key: str, *extra) -> DataFrame:
    return grouped.select(
        key, *extra, "transactions", "fraud_count", percentage("fraud_count", "transactions").alias("fraud_rate_pct")
    )


def amount_band_fraud(transactions: DataFrame) -> DataFrame:
    """Fraud rate per category for amounts above 800 and up to 800."""
    band = F.when(F.col("amount") > 800, "above_800").when(F.col("amount") <= 800, "up_to_800")
    grouped = transactions.groupBy("merchant_category", band.alias("amount_band")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud")).alias("fraud_count")
    )
    return _fraud_profile(grouped, "merchant_category", "amount_band")


def hourly_fraud_profile(transactions: DataFrame) -> DataFrame:
    """Transactions, spend and fraud rate by hour of day."""
    hour = F.substring("transaction_time", 1, 2).cast("int")
    grouped = transactions.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(MONEY).alias("spend"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
    )
    return _fraud_profile(grouped, "hour", "spend").select(
        "hour", "transactions", "spend", "fraud_count", "fraud_rate_pct"
    )


def weekday_spend_profile(transactions: DataFrame) -> DataFrame:
    """Transactions, spend and average amount by ISO day of week (1 Monday .. 7 Sunday)."""
    weekday = (F.weekday("transaction_date") + 1).cast("int")
    grouped = transactions.groupBy(weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(MONEY).alias("spend"),
        F.count("amount").alias("_amounts"),
    )
    return grouped.select("weekday", "transactions", "spend", money_average("spend", "_amounts").alias("avg_amount"))


# Rankings and mixes


def top_merchants_by_category(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with most spend in each category."""
    merchants = transactions.filter(
        F.col("merchant_category").isNotNull() & F.col("merchant_name").isNotNull()
    ).groupBy("merchant_category", "merchant_name").agg(
        F.sum("amount").cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("transactions")
    )
    ranked = top_k_per_group(
        merchants,
        ["merchant_category"],
        [F.desc_nulls_last("spend"), F.asc("merchant_name")],
        k,
        spread_by="merchant_name",
    )
    return ranked.select("merchant_category", "rank", "merchant_name", "spend", "transactions")


def top_customers_by_category(transactions: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with most spend in each category."""
    customers = transactions.filter(
        F.col("merchant_category").isNotNull() & F.col("customer_id").isNotNull()
    ).groupBy("merchant_category", "customer_id").agg(
        F.sum("amount").cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("transactions")
    )
    ranked = top_k_per_group(
        customers,
        ["merchant_category"],
        [F.desc_nulls_last("spend"), F.asc("customer_id")],
        k,
        spread_by="customer_id",
    )
    return ranked.select("merchant_category", "rank", "customer_id", "spend", "transactions")


def customer_category_mix(transactions: DataFrame) -> DataFrame:
    """Wide table of each customer's spend per listed category, other categories and in total.

    Written as conditional sums in one aggregate (what a pivot over fixed
    values compiles to), with zero for categories the customer never used.
    """
    zero = F.lit(0).cast(MONEY)
    category = F.col("merchant_category")
    amount = F.col("amount")
    columns = [
        F.coalesce(F.sum(F.when(category == c, amount)), zero).cast(MONEY).alias(c) for c in MERCHANT_CATEGORIES
    ]
    other = ~category.isin(list(MERCHANT_CATEGORIES)) | category.isNull()
    columns.append(F.coalesce(F.sum(F.when(other, amount)), zero).cast(MONEY).alias("other_spend"))
    columns.append(F.coalesce(F.sum(amount), zero).cast(MONEY).alias("total_spend"))
    return _known_customers(transactions).groupBy("customer_id").agg(*columns)


# Customer-level analyses over enriched transactions


def account_type_monthly_fraud(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly fraud rate per account type over enriched transactions."""
    fraud = F.col("is_fraud")
    per_customer = _known_customers(transactions).groupBy(
        "customer_id", year_month("transaction_date").alias("year_month")
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(fraud).alias("_fraud"),
        F.sum(F.when(fraud, F.col("amount"))).alias("_fraud_spend"),
    )
    joined = per_customer.join(records_by(customers, F.col("account_type"), "account_type"), "customer_id")
    r = F.col("_r")
    grouped = joined.groupBy("account_type", "year_month").agg(
        F.sum(F.col("_rows") * r).alias("transactions"),
        F.sum(F.col("_fraud") * r).alias("fraud_count"),
        F.coalesce(F.sum(F.col("_fraud_spend") * r), F.lit(0)).cast(MONEY).alias("fraud_amount"),
    )
    return grouped.select(
        "account_type",
        "year_month",
        "transactions",
        "fraud_count",
        "fraud_amount",
        percentage("fraud_count", "transactions").alias("fraud_rate_pct"),
    )


def credit_band_fraud(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, customers and fraud rate per credit band over enriched transactions."""
    per_customer = _known_customers(transactions).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("amount").alias("_spend"),
        F.count_if(F.col("is_fraud")).alias("_fraud"),
    )
    joined = per_customer.join(records_by(customers, credit_band("credit_score"), "credit_band"), "customer_id")
    r = F.col("_r")
    grouped = joined.groupBy("credit_band").agg(
        F.sum(F.col("_rows") * r).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("_spend") * r).cast(MONEY).alias("total_amount"),
        F.sum(F.col("_fraud") * r).alias("fraud_count"),
    )
    return grouped.select(
        "credit_band",
        "transactions",
        "customers",
        "total_amount",
        "fraud_count",
        percentage("fraud_count", "transactions").alias("fraud_rate_pct"),
    )


def home_city_mismatch(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: transaction-record pairs, and how many happen away from the home city."""
    per_city = _known_customers(transactions).groupBy("customer_id", F.col("city").alias("_txn_city")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    joined = per_city.join(records_by(customers, F.col("city"), "_home_city"), "customer_id")
    away = (
        F.col("_txn_city").isNotNull() & F.col("_home_city").isNotNull() & (F.col("_txn_city") != F.col("_home_city"))
    )
    pairs = F.col("_rows") * F.col("_r")
    grouped = joined.groupBy("customer_id").agg(
        F.sum(pairs).alias("transactions"),
        F.coalesce(F.sum(F.when(away, pairs)), F.lit(0)).cast("long").alias("away_transactions"),
    )
    return grouped.select(
        "customer_id",
        "transactions",
        "away_transactions",
        percentage("away_transactions", "transactions").alias("away_pct"),
    )


def signup_cohort_activity(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers, transactions and spend per signup-month cohort and activity month."""
    per_customer = _known_customers(transactions).groupBy(
        "customer_id", year_month("transaction_date").alias("year_month")
    ).agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_spend"))
    joined = per_customer.join(records_by(customers, year_month("signup_date"), "signup_month"), "customer_id")
    r = F.col("_r")
    grouped = joined.groupBy("signup_month", "year_month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum(F.col("_rows") * r).alias("transactions"),
        F.sum(F.col("_spend") * r).cast(MONEY).alias("spend"),
    )
    return grouped.select(
        "signup_month",
        "year_month",
        (month_index("year_month") - month_index("signup_month")).cast("int").alias("months_since_signup"),
        "active_customers",
        "transactions",
        "spend",
    )


def first_transaction_lag(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from (latest recorded) signup to each enriched customer's first transaction."""
    first = _known_customers(transactions).groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_transaction_date")
    )
    signups = customers.groupBy("customer_id").agg(F.max("signup_date").alias("signup_date"))
    joined = first.join(signups, "customer_id")
    return joined.select(
        "customer_id",
        "signup_date",
        "first_transaction_date",
        F.datediff("first_transaction_date", "signup_date").cast("long").alias("days_to_first"),
    )


def transaction_gap_stats(transactions: DataFrame) -> DataFrame:
    """Longest and mean gap in days between a customer's consecutive transaction dates.

    Rows are first reduced to distinct (customer, date) pairs, so the
    per-customer window holds at most one row per calendar day.
    """
    days = (
        _known_customers(transactions)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy("customer_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    order = Window.partitionBy("customer_id").orderBy("transaction_date")
    gaps = days.withColumn("_gap", F.datediff("transaction_date", F.lag("transaction_date").over(order)))
    grouped = gaps.groupBy("customer_id").agg(
        F.sum("_rows").alias("dated_transactions"),
        F.count(F.lit(1)).alias("active_dates"),
        F.max("_gap").cast("long").alias("max_gap_days"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )
    spans = F.datediff("_last", "_first").cast("double")
    return grouped.select(
        "customer_id",
        "dated_transactions",
        "active_dates",
        "max_gap_days",
        F.when(F.col("active_dates") > 1, spans / (F.col("active_dates") - 1)).alias("mean_gap_days"),
    )


def customer_amount_outliers(transactions: DataFrame, min_amounts: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Transactions above their customer's mean amount plus three population deviations."""
    known = _known_customers(transactions).select("transaction_id", "customer_id", "amount")
    value = F.col("amount").cast("double")
    stats = (
        known.filter(F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("customer_mean"),
            F.stddev_pop(value).alias("customer_stddev"),
        )
        .filter(F.col("_n") >= min_amounts)
        .drop("_n")
    )
    joined = skew_join(known.filter(F.col("amount").isNotNull()), stats, "customer_id")
    return joined.filter(value > F.col("customer_mean") + F.col("customer_stddev") * sigmas).select(
        "transaction_id", "customer_id", "amount", "customer_mean", "customer_stddev"
    )


def customer_spend_totals(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Enriched total spend per customer: staged spend times the customer's record count."""
    spend = _known_customers(transactions).groupBy("customer_id").agg(F.sum("amount").alias("_spend"))
    records = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_records"))
    return spend.join(records, "customer_id").select(
        "customer_id", (F.col("_spend") * F.col("_records")).cast(MONEY).alias("total_spend")
    )


def customer_spend_deciles(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact equal-count spend deciles over all enriched customers (1 = highest spend)."""
    totals = customer_spend_totals(transactions, customers)
    tiled = equal_count_tiles(totals, [F.desc_nulls_last("total_spend"), F.asc("customer_id")], 10, "spend_decile")
    return tiled.select("customer_id", "total_spend", F.col("spend_decile").cast("long"))


def decile_spend_share(segments: DataFrame) -> DataFrame:
    """Customers, spend range, spend and share of all spend per spend decile."""
    grouped = segments.groupBy("spend_decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("total_spend").alias("min_spend"),
        F.max("total_spend").alias("max_spend"),
        F.sum("total_spend").cast(WIDE_MONEY).alias("total_spend"),
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    overall = F.sum("total_spend").over(everything)
    return grouped.select(
        "spend_decile",
        "customers",
        "min_spend",
        "max_spend",
        "total_spend",
        money_percentage("total_spend", overall).alias("share_pct"),
    )


def credit_band_segment_matrix(segments: DataFrame) -> DataFrame:
    """Customers and their spend per (credit band, value segment)."""
    return segments.groupBy("credit_band", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spend").cast(WIDE_MONEY).alias("total_spend")
    )


def income_band_spend(segments: DataFrame) -> DataFrame:
    """Customers, lifetime spend and average spend per annual-income band."""
    grouped = segments.groupBy(income_band("annual_income").alias("income_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").cast(WIDE_MONEY).alias("total_spend"),
        F.count("total_spend").alias("_spenders"),
    )
    return grouped.select(
        "income_band", "customers", "total_spend", money_average("total_spend", "_spenders").alias("avg_spend")
    )


def rfm_scores(segments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer (5 best) and the RFM cell.

    ``as_of`` is the latest staged transaction date, a scalar computed once.
    """
    as_of = transactions.select(F.max("transaction_date")).scalar()
    base = segments.filter(F.col("last_transaction_date").isNotNull() & F.col("total_spend").isNotNull()).select(
        "customer_id",
        F.datediff(as_of, F.col("last_transaction_date")).cast("long").alias("recency_days"),
        F.col("total_transactions").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )
    tie = F.asc("customer_id")
    scored = equal_count_tiles(base, [F.asc("recency_days"), tie], 5, "_r")
    scored = equal_count_tiles(scored, [F.desc("frequency"), tie], 5, "_f")
    scored = equal_count_tiles(scored, [F.desc("monetary"), tie], 5, "_m")
    r, f, m = [(6 - F.col(c)).cast("int") for c in ("_r", "_f", "_m")]
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_cell"),
    )


def mart_reconciliation(
    categories: DataFrame, monthly: DataFrame, segments: DataFrame, fraud: DataFrame
) -> DataFrame:
    """Cross-checks that totals agree across the marts (five named checks)."""
    money = "decimal(38,2)"

    def total(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast(money).alias(name))

    # The last row in month order, the NULL month sorting last.
    month_order = F.struct(F.col("year_month").isNull(), F.col("year_month"))
    last_cumulative = monthly.agg(
        F.coalesce(F.max_by("cumulative_spend", month_order), F.lit(0)).cast(money).alias("v")
    )
    figures = {
        "category_spend": total(categories, "total_spend", "v"),
        "category_rows": total(categories, "total_transactions", "v"),
        "monthly_spend": total(monthly, "total_spend", "v"),
        "monthly_rows": total(monthly, "total_transactions", "v"),
        "segment_spend": total(segments, "total_spend", "v"),
        "fraud_spend": total(fraud, "total_amount", "v"),
        "last_cumulative": last_cumulative,
    }
    pairs = [
        ("category_vs_monthly_spend", "category_spend", "monthly_spend"),
        ("category_vs_monthly_rows", "category_rows", "monthly_rows"),
        ("segments_vs_fraud_spend", "segment_spend", "fraud_spend"),
        ("staged_vs_enriched_spend", "monthly_spend", "segment_spend"),
        ("cumulative_vs_total_spend", "last_cumulative", "monthly_spend"),
    ]
    rows = None
    for check, left, right in pairs:
        part = figures[left].select(F.lit(check).alias("check_name"), F.col("v").alias("left_value")).join(
            figures[right].select(F.lit(check).alias("check_name"), F.col("v").alias("right_value")), "check_name"
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.select(
        "check_name", "left_value", "right_value", (F.col("left_value") == F.col("right_value")).alias("matches")
    )


# Record-level findings


def duplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, and how their records differ.

    Rows equal in id and landing time are copies of one record.
    """
    grouped = raw_transactions.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("loaded_at").alias("distinct_records"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return grouped.filter(F.col("raw_rows") > 1)


def pre_signup_transactions(enriched: DataFrame) -> DataFrame:
    """Enriched transactions dated before the customer's signup."""
    return enriched.filter(F.col("days_since_signup") < 0).select(
        "transaction_id", "customer_id", "transaction_date", "signup_date", "days_since_signup"
    )


def customers_without_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with no enriched transaction, with their record count and largest active flag."""
    active_ids = _known_customers(transactions).select("customer_id").distinct()
    per_customer = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("is_active").alias("is_active")
    )
    return per_customer.join(active_ids, "customer_id", "left_anti")


def customer_profile_merge(customers: DataFrame) -> DataFrame:
    """One typed profile per customer: the largest non-null value of each field, and the record count."""
    fields = [c for c in customers.columns if c != "customer_id"]
    return customers.groupBy("customer_id").agg(
        *[F.max(c).alias(c) for c in fields], F.count(F.lit(1)).alias("records")
    )


def raw_column_profile(raw: DataFrame, table_name: str, columns) -> DataFrame:
    """Nulls, distinct values, extremes and longest value of every named text column.

    One single-column aggregate per column: Parquet column pruning makes each
    pass read only its own column, and each pass has a single exact distinct
    count, so rows are never multiplied to serve several distinct counts.
    """
    parts = []
    for c in columns:
        col = F.col(c)
        parts.append(
            raw.select(c).agg(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(col.isNull()).cast("long").alias("null_count"),
                F.count_distinct(col).cast("long").alias("distinct_count"),
                F.min(col).alias("min_value"),
                F.max(col).alias("max_value"),
                F.max(F.length(col)).cast("int").alias("max_length"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def category_account_spend_matrix(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend per merchant category (rows) and account type (columns) over enriched transactions."""
    per_customer = _known_customers(transactions).groupBy("customer_id", "merchant_category").agg(
        F.sum("amount").alias("_spend")
    )
    joined = per_customer.join(records_by(customers, F.col("account_type"), "account_type"), "customer_id")
    account = F.col("account_type")
    spend = F.col("_spend") * F.col("_r")
    listed = ("current", "savings", "premium")
    columns = [F.sum(F.when(account == a, spend)).cast(MONEY).alias(f"{a}_spend") for a in listed]
    other = account.isNull() | ~account.isin(list(listed))
    columns.append(F.sum(F.when(other, spend)).cast(MONEY).alias("other_spend"))
    return joined.groupBy("merchant_category").agg(*columns)


def timed_rows(transactions: DataFrame, *keep: str) -> DataFrame:
    """Transactions with a customer, date and time, their event time and its second; ``keep`` names more columns.

    They are stored, because typing text takes longer than anything that is done with the rows afterwards.
    """
    timed = _known_customers(transactions).filter(
        F.col("transaction_date").isNotNull() & F.col("transaction_time").isNotNull()
    )
    day = F.datediff("transaction_date", F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (
        day * 86400
        + F.substring("transaction_time", 1, 2).cast("long") * 3600
        + F.substring("transaction_time", 4, 2).cast("long") * 60
        + F.substring("transaction_time", 7, 2).cast("long")
    )
    rows = timed.select(
        "transaction_id",
        "customer_id",
        F.to_timestamp_ntz(
            F.concat(F.col("transaction_date").cast("string"), F.lit(" "), F.col("transaction_time"))
        ).alias("event_time"),
        "amount",
        *keep,
        seconds.alias("_at"),
    )
    return stored(rows)


def customer_second() -> Column:
    """One key for the customer and second of a row."""
    return F.concat_ws("\u0000", "customer_id", F.col("_at").cast("string"))


def _trailing(keys: list[str], hours: int, number: Column, spend: Column) -> dict[str, Column]:
    """Count and spend of the ``hours`` up to each row, among the rows with its ``keys``.

    A total is the running total minus the part that is too old. Both only grow along the
    rows, so a row costs the same however many precede it.
    """
    seconds = Window.partitionBy(*keys).orderBy("_at")
    until = seconds.rangeBetween(Window.unboundedPreceding, 0)
    too_old = seconds.rangeBetween(Window.unboundedPreceding, -hours * 3600 - 1)
    total = lambda value: F.coalesce(F.sum(value).over(until), F.lit(0)) - F.coalesce(F.sum(value).over(too_old), F.lit(0))
    return {"txn_count_24h": total(number).cast("long"), "spend_24h": total(spend).cast(MONEY)}


def _trailing_totals(rows: DataFrame, hours: int) -> DataFrame:
    """Per customer and second with transactions: count and spend of the ``hours`` up to it.

    Rows are first reduced to one row per (customer, second) with their count
    and spend, so repeated rows - however many - are one row. The time window
    is then evaluated inside (customer, day) buckets: each second is a target
    in its own day's bucket and context in the next day's, so a bucket holds
    everything its targets can see and never more than two days of seconds.
    """
    if hours > 24:
        raise ValueError("windows longer than a day need more context buckets")
    per_second = rows.groupBy("_key", "customer_id", "_at").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_spend")
    ).withColumn("_day", F.floor(F.col("_at") / 86400).cast("long"))
    targets = per_second.withColumn("_target", F.lit(True))
    context = per_second.withColumn("_day", F.col("_day") + 1).withColumn("_target", F.lit(False))
    totals = _trailing(["customer_id", "_day"], hours, F.col("_n"), F.col("_spend"))
    both = targets.unionByName(context).select("_key", "_target", *(total.alias(name) for name, total in totals.items()))
    return both.filter("_target").drop("_target")


def transaction_velocity(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """For every dated, timed transaction: the customer's count and spend in the preceding ``hours``."""
    return _velocity(timed_rows(transactions), hours)


def _velocity(rows: DataFrame, hours: int) -> DataFrame:
    """Count and spend of the customer in the ``hours`` up to each of the ``rows``.

    One task walks through the rows of an ordinary customer. Those of a customer with a large share of all rows
    are totalled per second and day by day, and the totals joined back to them with the salted join.
    """
    usual, hot = split_hot(rows, "customer_id")
    hot = hot.withColumn("_key", customer_second())
    usual = usual.withColumns(_trailing(["customer_id"], hours, F.lit(1), F.col("amount")))
    hot = skew_join(hot.select("transaction_id", "customer_id", "event_time", "_key"), _trailing_totals(hot, hours), "_key", unique_dim=True)
    columns = ["transaction_id", "customer_id", "event_time", "txn_count_24h", "spend_24h"]
    return usual.select(*columns).unionByName(hot.select(*columns))


def spend_velocity_outliers(transactions: DataFrame, times: int = 20) -> DataFrame:
    """Customers whose largest 24-hour spend exceeds ``times`` the median of their daily spend.

    Sums are compared in whole pence. The median is taken over one value per day with transactions.
    """
    rows = timed_rows(transactions)
    peaks = _velocity(rows, 24).groupBy("customer_id").agg(F.max("spend_24h").alias("peak_24h_spend"), F.max_by(
        "event_time", F.struct("spend_24h", -F.unix_seconds(F.col("event_time").cast("timestamp")))
    ).alias("peak_at"))
    pence = (F.coalesce(F.sum("amount"), F.lit(0)) * 100).cast("long")
    daily = rows.groupBy("customer_id", F.to_date("event_time").alias("day")).agg(pence.alias("pence"))
    medians = daily.groupBy("customer_id").agg(F.median("pence").alias("_median"))
    outlying = (F.col("peak_24h_spend") * 100).cast("long") > times * F.col("_median")
    return peaks.join(medians, "customer_id").filter(outlying).select(
        "customer_id", "peak_24h_spend", "peak_at", (F.col("_median") / 100).alias("median_daily_spend")
    )


def merchant_fraud_exposure(transactions: DataFrame) -> DataFrame:
    """Per named merchant: transactions, fraud rows and amount, defrauded customers and fraud rate."""
    fraud = F.col("is_fraud")
    grouped = transactions.filter(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("fraud_count"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0)).cast(MONEY).alias("fraud_amount"),
        F.count_distinct(F.when(fraud, F.col("customer_id"))).alias("defrauded_customers"),
    )
    return grouped.select(
        "merchant_name",
        "transactions",
        "fraud_count",
        "fraud_amount",
        "defrauded_customers",
        percentage("fraud_count", "transactions").alias("fraud_rate_pct"),
    )


def pending_resolution_report(raw_transactions: DataFrame) -> DataFrame:
    """How pending transactions were resolved by later deliveries, per month of first pending landing.

    Per transaction id: when it first landed as pending, and the status of its
    newest record. It is resolved when the newest record, landed later, is
    completed or failed (status compared in lower case). The hours run to the first such
    record after the pending one; delivering it again later doesn't change them.
    """
    records = raw_transactions.select("transaction_id", "loaded_at", F.lower("status").alias("_status"))
    first_pending = F.min(F.when(F.col("_status") == "pending", F.col("loaded_at"))).over(Window.partitionBy("transaction_id"))
    records = records.withColumn("_first_pending", first_pending).filter(F.col("_first_pending").isNotNull())
    resolving = F.col("_status").isin("completed", "failed") & (F.col("loaded_at") > F.col("_first_pending"))
    per_id = records.groupBy("transaction_id", "_first_pending").agg(
        F.max_by("_status", "loaded_at").alias("_final"),
        F.max("loaded_at").alias("_last"),
        F.min(F.when(resolving, F.col("loaded_at"))).alias("_resolved_at"),
    )
    resolved = F.coalesce(
        F.col("_final").isin("completed", "failed") & (F.col("_last") > F.col("_first_pending")), F.lit(False)
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("_first_pending"), F.col("_resolved_at")) / 3.6e9
    grouped = per_id.groupBy(F.date_format("_first_pending", "yyyy-MM").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("pending_transactions"),
        F.count_if(resolved & (F.col("_final") == "completed")).alias("completed_later"),
        F.count_if(resolved & (F.col("_final") == "failed")).alias("failed_later"),
        F.count_if(~resolved).alias("still_pending"),
        F.avg(F.when(resolved, hours)).alias("avg_hours_to_resolve"),
    )
    return grouped


def customer_churn_cohorts(transactions: DataFrame, customers: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Per signup-month cohort: enriched customers, and those silent for over ``quiet_days``.

    A customer's cohort is the month of their latest recorded signup date; a
    customer is churned when their last transaction date lies more than
    ``quiet_days`` days before the latest staged transaction date (a scalar
    computed once).
    """
    as_of = transactions.select(F.max("transaction_date")).scalar()
    last = _known_customers(transactions).groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last")
    )
    signups = customers.groupBy("customer_id").agg(F.max("signup_date").alias("_signup"))
    joined = last.join(signups, "customer_id")
    churned = F.coalesce(F.datediff(F.lit(as_of), F.col("_last")) > quiet_days, F.lit(False))
    grouped = joined.groupBy(year_month("_signup").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(churned).alias("churned_customers"),
    )
    return grouped.select(
        "signup_month",
        "customers",
        "churned_customers",
        percentage("churned_customers", "customers").alias("churn_pct"),
    )
