"""Features of a transaction from its customer's earlier history, for fraud models.

One task walks through the history of an ordinary customer. A history that is a large share of all transactions is
split: rows are reduced to one per customer and second. Running figures go over the seconds of a day, and what a day hands on to the
next is one row per customer and day. So no task holds more than a day's seconds or a calendar's days of such a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import skew_join, split_hot
from ledgerline.plans.analytics import customer_second, timed_rows


def _history(rows: DataFrame) -> DataFrame:
    """Per customer and second with transactions: number, amounts and latest time of all earlier ones."""
    figures = {"n": F.sum("n"), "spend": F.sum("spend"), "amounts": F.sum("amounts"), "last": F.max("last")}
    one = rows.select("customer_id", "_key", F.col("_at").alias("last"), F.lit(1).alias("n"), F.col("amount").alias("spend"), F.col("amount").isNotNull().cast("int").alias("amounts"))
    seconds = one.groupBy("customer_id", "_key", F.floor(F.col("last") / 86400).alias("day")).agg(*(total.alias(name) for name, total in figures.items()))
    days = seconds.groupBy("customer_id", "day").agg(*(total.alias(name) for name, total in figures.items()))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("last").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = days.select("customer_id", "day", *(total.over(before("customer_id")).alias(f"day_{name}") for name, total in figures.items()))
    same_day = seconds.select("customer_id", "day", "_key", *(total.over(before("customer_id", "day")).alias(name) for name, total in figures.items()))
    both = same_day.join(handed_on, ["customer_id", "day"])
    added = lambda name: (F.coalesce(name, F.lit(0)) + F.coalesce(f"day_{name}", F.lit(0))).alias(name)
    return both.select("_key", added("n"), added("spend"), added("amounts"), F.coalesce("last", "day_last").alias("last"))


def _own_history(rows: DataFrame) -> DataFrame:
    """Rows with the figures of their customer's earlier ones, where a task can take all rows of a customer."""
    earlier = Window.partitionBy("customer_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    figures = {"n": F.count(F.lit(1)), "spend": F.sum("amount"), "amounts": F.count("amount"), "last": F.max("_at")}
    met = F.min("_at").over(Window.partitionBy("customer_id", "merchant_name"))
    return rows.withColumns({name: figure.over(earlier) for name, figure in figures.items()}).withColumn(
        "_met", F.when(F.col("merchant_name").isNotNull(), met)
    )


def _joined_history(rows: DataFrame) -> DataFrame:
    """The same for customers with any number of rows."""
    merchant = F.concat(F.length("customer_id").cast("string"), F.lit(":"), "customer_id", "merchant_name")
    rows = rows.withColumns({"_pair": merchant, "_key": customer_second()})
    first_met = rows.filter(F.col("_pair").isNotNull()).groupBy("_pair").agg(F.min("_at").alias("_met"))
    return skew_join(skew_join(rows, _history(rows), "_key", unique_dim=True), first_met, "_pair", "left")


def fraud_features(transactions: DataFrame) -> DataFrame:
    """One row per staged transaction with a customer, date and time, and what its customer did strictly before it.

    Transactions of the same second don't see each other, and later ones change no row.
    """
    usual, hot = split_hot(timed_rows(transactions, "merchant_name", "is_fraud"), "customer_id")
    columns = [
        "transaction_id",
        "customer_id",
        "event_time",
        "amount",
        "is_fraud",
        F.col("n").cast("long").alias("prior_transactions"),
        F.when(F.col("amounts") > 0, F.col("spend").cast("double") / F.col("amounts")).alias("prior_mean_amount"),
        (F.col("_at") - F.col("last")).alias("seconds_since_previous"),
        (F.col("_met") < F.col("_at")).alias("known_merchant"),
    ]
    return _own_history(usual).select(*columns).unionByName(_joined_history(hot).select(*columns))
