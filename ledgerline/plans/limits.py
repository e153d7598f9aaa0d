"""Amount limits that flag fraud, chosen on one year and judged on the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.measures import percentage


def fraud_limit_backtest(transactions: DataFrame, learn_year: int = 2023, test_year: int = 2024) -> DataFrame:
    """Per category with fraud in ``learn_year``: its best alert limit, and what this limit catches in ``test_year``.

    A limit alerts on all amounts from it upwards. The best one has the highest F1 score, 2 * caught / (alerts + fraud);
    of equally good ones the largest wins. Rows are added up per category and distinct amount first, so a
    category's running totals go over its distinct amounts, however many transactions it has.
    """
    complete = transactions.dropna(subset=["transaction_date", "amount", "merchant_category", "is_fraud"])
    year = F.year("transaction_date")
    amounts = complete.filter(year.isin(learn_year, test_year)).groupBy(year.alias("year"), "merchant_category", "amount").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if("is_fraud").alias("fraud")
    )
    category = Window.partitionBy("merchant_category")
    from_largest = category.orderBy(F.desc("amount"))
    learned = amounts.filter(F.col("year") == learn_year).select(
        "merchant_category",
        "amount",
        F.sum("fraud").over(from_largest).alias("caught"),
        F.sum("alerts").over(from_largest).alias("alerts"),
        F.sum("fraud").over(category).alias("fraud"),
    )
    # A decimal quotient of whole numbers of up to 18 digits keeps 19 places, so close scores stay apart.
    whole = lambda value: value.cast("decimal(18,0)")
    score = whole(2 * F.col("caught")) / whole(F.col("alerts") + F.col("fraud"))
    limits = learned.filter(F.col("fraud") > 0).groupBy("merchant_category").agg(
        F.max_by("amount", F.struct(score, F.col("amount"))).alias("alert_limit")
    )
    tested = limits.join(amounts.filter(F.col("year") == test_year), "merchant_category", "left")
    over = F.col("amount") >= F.col("alert_limit")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    figures = tested.groupBy("merchant_category", "alert_limit").agg(
        total(F.when(over, F.col("alerts"))).alias("alerts"),
        total(F.col("fraud")).alias("fraud"),
        total(F.when(over, F.col("fraud"))).alias("caught"),
    )
    return figures.withColumns({"precision_pct": percentage("caught", "alerts"), "recall_pct": percentage("caught", "fraud")})
