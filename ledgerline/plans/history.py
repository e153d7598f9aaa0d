"""What was known when: restated months, alert coverage, and quality results over time.

Transactions are delivered more than once, the newest record winning. These
reports compare earlier states of the data with the current one, from the landing
times that every record carries, so no earlier state has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import year_month
from ledgerline.functions.measures import growth_percentage, percentage
from ledgerline.plans.staging import kept_status, staged_transaction_fields

MONEY = "decimal(20,2)"


def quality_trend(results: DataFrame) -> DataFrame:
    """Failures of every rule in every stored run, with the rule's nearest earlier finished result.

    Repeated results count once. A rule's history grows without end, so it is
    windowed day by day; what one day hands on to the next is one row per rule and day.
    """
    unique = results.dropDuplicates(["run_id", "rule_id"]).withColumn("_day", F.to_date("checked_at"))
    finished = F.col("failures").isNotNull()
    days = unique.groupBy("rule_id", "_day").agg(
        F.max_by("failures", F.when(finished, F.struct("checked_at", "run_id"))).alias("_last")
    )
    earlier_days = Window.partitionBy("rule_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = days.select("rule_id", "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_before"))
    same_day = Window.partitionBy("rule_id", "_day").orderBy("checked_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.coalesce(F.last("failures", ignorenulls=True).over(same_day), F.col("_before"))
    return unique.join(handed_on, ["rule_id", "_day"]).select(
        "run_id",
        "rule_id",
        "checked_at",
        "model_name",
        "column_name",
        "check_name",
        "failures",
        previous.alias("previous_failures"),
        (F.col("failures") - previous).alias("change"),
    )


def month_close_restatement(raw: DataFrame) -> DataFrame:
    """Each month's transactions and spend as known when the month closed, and as known now.

    A record is the known state of its transaction from its landing until the next
    record of the same id lands. So whether it counted at its month's close follows from
    these two times alone, and what lands later cannot change the closed figures.
    """
    fields = staged_transaction_fields()
    records = raw.dropDuplicates(["transaction_id", "loaded_at"]).select(
        "transaction_id",
        "loaded_at",
        fields["transaction_date"].alias("day"),
        fields["amount"].alias("amount"),
        kept_status(F.col("status")).alias("kept"),
    )
    replaced_at = F.lead("loaded_at").over(Window.partitionBy("transaction_id").orderBy("loaded_at"))
    states = records.withColumn("replaced_at", replaced_at).filter(F.col("kept") & F.col("day").isNotNull())
    close = F.add_months(F.trunc("day", "month"), 1).cast("timestamp_ntz")
    current = F.col("replaced_at").isNull()
    closed = (F.col("loaded_at") < close) & (current | (F.col("replaced_at") >= close))

    def spend(state):
        return F.coalesce(F.sum(F.when(state, F.col("amount"))), F.lit(0)).cast(MONEY)

    months = states.filter(closed | current).groupBy(year_month("day").alias("year_month")).agg(
        F.count_if(closed).alias("closed_transactions"),
        spend(closed).alias("closed_spend"),
        F.count_if(current).alias("current_transactions"),
        spend(current).alias("current_spend"),
    )
    return months.select(
        "*",
        (F.col("current_spend") - F.col("closed_spend")).cast("decimal(21,2)").alias("spend_change"),
        growth_percentage("current_spend", "closed_spend", money=True).alias("change_pct"),
    )


def weekly_fraud_alert_rate(raw: DataFrame) -> DataFrame:
    """Alerts raised and fraud finally known per ISO week of the event date.

    An alert is a transaction's first landed record that is flagged as fraud and has not
    failed; known fraud is flagged in the newest record, failed or not. Both come
    from one aggregate per transaction.
    """
    fields = staged_transaction_fields()
    records = raw.select(
        "transaction_id",
        "loaded_at",
        F.trunc(fields["transaction_date"], "week").alias("week_start"),
        F.coalesce(fields["is_fraud"], F.lit(False)).alias("fraud"),
        kept_status(F.col("status")).alias("kept"),
    )
    alerting = F.col("fraud") & F.col("kept")
    per_id = records.groupBy("transaction_id").agg(
        F.max_by(F.struct("week_start", "fraud"), "loaded_at").alias("newest"),
        F.min_by(F.struct("week_start"), F.when(alerting, F.col("loaded_at"))).alias("alert"),
    )
    alerted, known = F.col("alert").isNotNull(), F.col("newest.fraud")
    parts = F.array(
        F.when(alerted, F.struct(F.col("alert.week_start").alias("week_start"), F.lit(1).alias("alert"), F.lit(0).alias("known"), F.lit(0).alias("both"))),
        F.when(known, F.struct(F.col("newest.week_start").alias("week_start"), F.lit(0).alias("alert"), F.lit(1).alias("known"), alerted.cast("int").alias("both"))),
    )
    weeks = per_id.filter(alerted | known).select(F.explode(parts).alias("p")).filter(F.col("p").isNotNull())
    counted = weeks.groupBy("p.week_start").agg(
        F.sum("p.alert").alias("alerts"), F.sum("p.known").alias("known_fraud"), F.sum("p.both").alias("alerted_fraud")
    )
    return counted.select("*", percentage("alerted_fraud", "known_fraud").alias("coverage_pct"))
