"""Declarative data-quality checks over the staged, enriched and mart models.

Rules come from a check table (one row per rule: model, column, check name,
severity, accepted values, parent). The rule table is configuration of a
fixed, small size; it is read on the driver to build one plan that evaluates
every rule. Each model is computed and read once: its rows yield the values that some rule has to
count, and one aggregate over all of them gives every rule's failures.

Failure rules:

* ``not_null``: rows where the column is NULL.
* ``unique``: distinct non-null values that occur more than once.
* ``accepted_values``: distinct non-null values not in the list (exact,
  case-sensitive, untrimmed).
* ``relationships``: rows whose non-null value is absent from the parent column.

Status is ``pass`` with no failures, otherwise ``warn`` for rules of severity
``warn`` and ``fail`` for the rest. A failing rule stops nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import skew_join

REPORT_COLUMNS = ("rule_id", "model_name", "column_name", "check_name", "severity", "failures", "status")

# Model each rule may name, and the column identifying a record of it.
RECORD_KEYS = {
    "stg_transactions": "transaction_id",
    "stg_customers": "customer_id",
    "int_customer_transactions": "transaction_id",
}


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model_name: str
    column_name: str
    check_name: str
    severity: str
    accepted_values: tuple[str, ...] | None
    parent_model: str | None
    parent_column: str | None


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read the (small, fixed-size) rule table into rule objects."""
    out = []
    for row in rules.orderBy("rule_id").collect():
        values = row["accepted_values"]
        out.append(
            Rule(
                rule_id=int(row["rule_id"]),
                model_name=row["model_name"],
                column_name=row["column_name"],
                check_name=row["check_name"],
                severity=row["severity"],
                accepted_values=tuple(values) if values is not None else None,
                parent_model=row["parent_model"],
                parent_column=row["parent_column"],
            )
        )
    return out


ModelSource = Mapping[str, Callable[[], DataFrame]]


def _orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` value is absent from the parent column."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return skew_join(child.filter(F.col(column).isNotNull()), keys, column, "left_anti")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def broken_when(rule: Rule) -> str:
    """SQL condition under which a row's value counts for a rule."""
    column = f"`{rule.column_name}`"
    if rule.check_name == "not_null":
        return f"{column} IS NULL"
    if rule.check_name == "accepted_values":
        listed = f"array({', '.join(map(_text, rule.accepted_values or ()))})"
        return f"{column} IS NOT NULL AND NOT array_contains({listed}, cast({column} AS string))" if rule.accepted_values else f"{column} IS NOT NULL"
    if rule.check_name in ("unique", "relationships"):
        return f"{column} IS NOT NULL"
    raise ValueError(f"unknown check {rule.check_name!r} in rule {rule.rule_id}")


def _findings(model: DataFrame, rules: list[Rule], parent_of: list[Rule]) -> DataFrame:
    """(rule_id, value, held) from one pass over a model.

    A row gives an entry per NULL in a checked column, per unlisted value, and per value that has to be unique or to
    exist in a parent. ``parent_of`` are the rules for which the model is the parent; its values are ``held``.
    """
    wanted = [(broken_when(rule), rule.rule_id, rule.column_name, "false") for rule in rules]
    wanted += [(f"`{rule.parent_column}` IS NOT NULL", rule.rule_id, rule.parent_column, "true") for rule in parent_of]
    entries = [
        f"CASE WHEN {broken} THEN struct({rule_id}L AS rule_id, cast(`{column}` AS string) AS value, {held} AS held) END"
        for broken, rule_id, column, held in wanted
    ]
    return model.selectExpr(f"inline(filter(array({', '.join(entries)}), entry -> entry IS NOT NULL))")


def rule_failures(models: ModelSource, rules: list[Rule]) -> DataFrame:
    """(rule_id, failures) for every rule with a finding, from one plan.

    Every model is read once. All findings meet in one aggregate by rule and value, which is combined within each task
    first, so a value that a third of all rows share costs no more than a rare one.
    """
    parts = []
    for name in dict.fromkeys(rule.model_name for rule in rules) | dict.fromkeys(rule.parent_model for rule in rules if rule.parent_model):
        own = [rule for rule in rules if rule.model_name == name]
        parts.append(_findings(models[name](), own, [rule for rule in rules if rule.parent_model == name]))
    if not parts:
        raise ValueError("no rules declared")
    values = reduce(DataFrame.unionByName, parts).groupBy("rule_id", "value").agg(F.count_if(~F.col("held")).alias("n"), F.max("held").alias("held"))
    of = lambda check: F.col("rule_id").isin([rule.rule_id for rule in rules if rule.check_name == check])
    failures = (
        F.when(of("unique"), (F.col("n") > 1).cast("long"))
        .when(of("accepted_values"), F.lit(1))
        .when(of("relationships") & F.col("held"), F.lit(0))
        .otherwise(F.col("n"))
    )
    return values.groupBy("rule_id").agg(F.sum(failures).alias("failures"))


def quality_report(rules_table: DataFrame, models: ModelSource) -> DataFrame:
    """One row per rule: its identity, number of failures and pass/warn/fail status."""
    rules = load_rules(rules_table)
    failures = rule_failures(models, rules)
    described = rules_table.select("rule_id", "model_name", "column_name", "check_name", "severity")
    joined = described.join(F.broadcast(failures), "rule_id", "left").na.fill(0, ["failures"])
    status = (
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    )
    return joined.select(
        F.col("rule_id").cast("long"),
        "model_name",
        "column_name",
        "check_name",
        "severity",
        "failures",
        status.alias("status"),
    )


def not_null_violations(rules_table: DataFrame, models: ModelSource) -> DataFrame:
    """One row per record of a staged or enriched model whose checked column is NULL, per rule."""
    rules = [r for r in load_rules(rules_table) if r.check_name == "not_null" and r.model_name in RECORD_KEYS]
    parts = []
    by_model: dict[str, list[Rule]] = {}
    for rule in rules:
        by_model.setdefault(rule.model_name, []).append(rule)
    for model_name, model_rules in by_model.items():
        model = models[model_name]()
        any_null = None
        for rule in model_rules:
            cond = F.col(rule.column_name).isNull()
            any_null = cond if any_null is None else any_null | cond
        hits = F.array(
            *[F.when(F.col(r.column_name).isNull(), F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"),
                                                              F.lit(r.column_name).alias("column_name")))
              for r in model_rules]
        )
        parts.append(
            model.filter(any_null)
            .select(F.col(RECORD_KEYS[model_name]).alias("record_id"), F.explode(hits).alias("hit"))
            .filter(F.col("hit").isNotNull())
            .select("hit.rule_id", F.lit(model_name).alias("model_name"), "hit.column_name", "record_id")
        )
    if not parts:
        raise ValueError("no not_null rules on staged or enriched models")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _value_counts(model: DataFrame, rule: Rule, condition) -> DataFrame:
    c = F.col(rule.column_name)
    return (
        model.filter(c.isNotNull() & condition(c))
        .groupBy(c.alias("_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(
            F.lit(rule.rule_id).cast("long").alias("rule_id"),
            F.lit(rule.model_name).alias("model_name"),
            F.lit(rule.column_name).alias("column_name"),
            F.col("_value").cast("string").alias("value"),
            "occurrences",
        )
    )


def repeated_values(rules_table: DataFrame, models: ModelSource) -> DataFrame:
    """The values behind every uniqueness rule: each non-null value held by more than one row."""
    rules = [r for r in load_rules(rules_table) if r.check_name == "unique"]
    if not rules:
        raise ValueError("no unique rules declared")
    parts = [_value_counts(models[r.model_name](), r, lambda c: F.lit(True)) for r in rules]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.filter(F.col("occurrences") > 1)


def unlisted_values(rules_table: DataFrame, models: ModelSource) -> DataFrame:
    """Every distinct non-null value outside an accepted-values list, with its row count."""
    rules = [r for r in load_rules(rules_table) if r.check_name == "accepted_values"]
    if not rules:
        raise ValueError("no accepted_values rules declared")
    parts = [
        _value_counts(models[r.model_name](), r, lambda c, listed=list(r.accepted_values or ()): ~c.isin(listed))
        for r in rules
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def orphan_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged transactions whose non-null customer_id matches no staged customer exactly."""
    return _orphan_rows(
        transactions.select("transaction_id", "customer_id"), "customer_id", customers, "customer_id"
    ).select("transaction_id", "customer_id")
