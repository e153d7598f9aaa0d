"""Marts that hold only transactions in order, published together and only after their checks.

Every current transaction is judged with its customer's merged profile. One without a profile, or that breaks a
not-null or accepted-values rule of severity ``error``, goes to quarantine with the numbers of the rules. The
marts are built from the rest, in a new folder. If they pass their own ``error`` rules, a row
is added to the list of publications, which is the moment from which readers see them: all four at once. If a build fails or
breaks a rule, the list stays as it is and so do the marts that readers see.
"""

from __future__ import annotations

import posixpath
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import skew_join
from ledgerline.operators.sifting import sift
from ledgerline.plans import marts
from ledgerline.plans.quality import Rule, broken_when, load_rules, rule_failures
from ledgerline.plans.staging import STAGED_TRANSACTION_COLUMNS, customer_profile_columns
from ledgerline.sources.sinks import read_stored, store_table

PUBLICATIONS = "publications"
QUARANTINE = "quarantine"
ROW_RULES = ("not_null", "accepted_values")
ENRICHED = "int_customer_transactions"

# The columns of each mart that add up to all its transactions and their spend.
TOTALS = {
    "mart_category_analysis": "total_spend",
    "mart_customer_segments": "total_spend",
    "mart_monthly_trends": "total_spend",
    "mart_fraud_analysis": "total_amount",
}


class RulesBroken(RuntimeError):
    """New marts break rules of severity ``error``, so they were not published."""


def _broken_rules(rules: list[Rule], model: str) -> Column:
    """Numbers of the model's row rules that a row breaks."""
    own = [f"CASE WHEN {broken_when(rule)} THEN {rule.rule_id}L END" for rule in rules if rule.model_name == model and rule.check_name in ROW_RULES]
    return F.expr(f"filter(cast(array({', '.join(own)}) AS array<bigint>), rule -> rule IS NOT NULL)")


def judged_transactions(transactions: DataFrame, profiles: DataFrame, rules: list[Rule]) -> DataFrame:
    """Staged transactions with ``broken_rules`` and ``trusted``; ``profiles`` has one row per customer.

    A transaction without a profile breaks the rules that ask for its customer to exist. A profile in which no rule is broken
    adds nothing to the verdict. So customers without such a profile are found from ids alone, and only their transactions
    are shuffled and joined with profiles.
    """
    errors = [rule for rule in rules if rule.severity == "error"]
    txns = transactions.withColumn("_own", _broken_rules(errors, "stg_transactions")).withColumnRenamed("city", "transaction_city")
    custs = customer_profile_columns(profiles.withColumn("_profile", _broken_rules(errors, "stg_customers")), keep=("_profile",))
    enriched_rules = lambda side: _broken_rules([rule for rule in errors if rule.column_name in side.columns], ENRICHED)

    sound = custs.filter((F.size("_profile") == 0) & (F.size(enriched_rules(custs)) == 0) & F.col("signup_date").isNotNull()).select("customer_id")
    doubted = txns.select("customer_id").distinct().join(sound, "customer_id", "left_anti").select(F.xxhash64("customer_id").alias("_hash"))
    # A rule that lists days since signup needs both dates, so then every transaction is joined.
    listed_days = any((rule.model_name, rule.column_name, rule.check_name) == (ENRICHED, "days_since_signup", "accepted_values") for rule in errors)
    clear, unclear = sift(txns, F.when(F.col("customer_id").isNotNull() & F.lit(not listed_days), F.xxhash64("customer_id")), doubted)
    # Other rules only ask whether there is a number of days, and with a sound profile that depends on the transaction's date.
    clear = clear.withColumn("days_since_signup", F.when(F.col("transaction_date").isNotNull(), F.lit(0)))
    clear = clear.withColumn("broken_rules", F.array_sort(F.concat("_own", enriched_rules(clear)))).withColumn("trusted", F.size("broken_rules") == 0)

    joined = skew_join(unclear, custs, "customer_id", "left").withColumn("days_since_signup", F.datediff("transaction_date", "signup_date").cast("long"))
    orphaned = [rule.rule_id for rule in errors if rule.check_name == "relationships" and (rule.model_name, rule.column_name) == ("stg_transactions", "customer_id")]
    known = F.col("_profile").isNotNull()
    more = F.when(known, F.concat("_profile", _broken_rules(errors, ENRICHED))).otherwise(F.array(*map(F.lit, orphaned)).cast("array<bigint>"))
    broken = F.array_sort(F.concat("_own", more))
    judged = joined.select("*", broken.alias("broken_rules"), known.alias("_known")).withColumn("trusted", F.col("_known") & (F.size("broken_rules") == 0))
    whole = lambda rows: rows.withColumnRenamed("transaction_city", "city").select(*STAGED_TRANSACTION_COLUMNS, "broken_rules", "trusted")
    return whole(clear).unionByName(whole(judged))


def current_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the marts that were published last; None before the first publication."""
    try:
        newest = spark.read.schema("published_at timestamp, folder string").parquet(posixpath.join(root, PUBLICATIONS))
        row = newest.agg(F.max(F.struct("published_at", "folder")).alias("last")).first()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    return row["last"] and row["last"]["folder"]


def read_trusted(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published mart, or the quarantine of the same build."""
    folder = current_folder(spark, root)
    if folder is None:
        raise LookupError(f"nothing was published under {root}")
    return read_stored(spark, folder, name)


def build_trusted_marts(transactions: DataFrame, profiles: DataFrame, rules_table: DataFrame, root: str) -> DataFrame:
    """Build, check and publish the four marts; rows, transactions and spend of each and of the quarantine.

    Raises :class:`RulesBroken` if the new marts break an ``error`` rule; the earlier ones then stay published.
    """
    spark, rules = transactions.sparkSession, load_rules(rules_table)
    folder = posixpath.join(root, f"build-{uuid.uuid4().hex}")
    store_table(judged_transactions(transactions, profiles, rules), folder, "judged_transactions")
    judged = read_stored(spark, folder, "judged_transactions")
    trusted = judged.filter("trusted").select(*STAGED_TRANSACTION_COLUMNS)
    store_table(judged.filter("not trusted").drop("trusted"), folder, QUARANTINE)
    store_table(marts.category_analysis(trusted), folder, "mart_category_analysis")
    store_table(marts.customer_segments(trusted, profiles), folder, "mart_customer_segments")
    store_table(marts.monthly_trends(trusted), folder, "mart_monthly_trends")
    store_table(marts.fraud_analysis(trusted, profiles), folder, "mart_fraud_analysis")

    built = {name: read_stored(spark, folder, name) for name in (*TOTALS, QUARANTINE)}
    checks = [rule for rule in rules if rule.severity == "error" and rule.model_name in TOTALS and rule.check_name != "relationships"]
    if checks:
        broken = rule_failures({name: lambda name=name: built[name] for name in TOTALS}, checks).filter("failures > 0")
        if failed := sorted(row["rule_id"] for row in broken.collect()):  # one row per rule at most
            raise RulesBroken(f"rules {failed} are broken by the marts in {folder}")
    published = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(folder).alias("folder"))
    published.write.mode("append").parquet(posixpath.join(root, PUBLICATIONS))

    def figures(name: str, transactions: Column, spend: str) -> DataFrame:
        total = F.coalesce(F.sum(spend), F.lit(0)).cast("decimal(30,2)").alias("spend")
        return built[name].agg(F.lit(name).alias("mart_name"), F.count(F.lit(1)).alias("row_count"), F.coalesce(transactions, F.lit(0)).cast("long").alias("transactions"), total)

    parts = [figures(name, F.sum("total_transactions"), spend) for name, spend in TOTALS.items()]
    return reduce(DataFrame.unionByName, [*parts, figures(QUARANTINE, F.count(F.lit(1)), "amount")])
