"""Rule listings agree with the failure counts of the quality report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def outcome(request, spark):
    data_dir = os.path.join(data_root(), request.param)
    report = {r["rule_id"]: r for r in jobs.quality_report(spark, data_dir).collect()}
    return data_dir, report


def _per_rule(df):
    return {r["rule_id"]: r["count"] for r in df.groupBy("rule_id").count().collect()}


def test_report_has_every_rule_once(outcome):
    _, report = outcome
    assert sorted(report) == list(range(1, 57))
    for r in report.values():
        want = "pass" if r["failures"] == 0 else ("warn" if r["severity"] == "warn" else "fail")
        assert r["status"] == want


def test_not_null_listing_matches_failures(spark, outcome):
    data_dir, report = outcome
    listed = _per_rule(jobs.check_not_null(spark, data_dir))
    for rule_id, r in report.items():
        if r["check_name"] == "not_null" and not r["model_name"].startswith("mart_"):
            assert listed.get(rule_id, 0) == r["failures"], rule_id


def test_unique_listing_matches_failures(spark, outcome):
    data_dir, report = outcome
    values = jobs.check_unique(spark, data_dir)
    assert values.filter(F.col("occurrences") <= 1).count() == 0
    listed = _per_rule(values)
    for rule_id, r in report.items():
        if r["check_name"] == "unique":
            assert listed.get(rule_id, 0) == r["failures"], rule_id


def test_accepted_values_listing_matches_failures(spark, outcome):
    data_dir, report = outcome
    listed = _per_rule(jobs.check_accepted_values(spark, data_dir))
    for rule_id, r in report.items():
        if r["check_name"] == "accepted_values":
            assert listed.get(rule_id, 0) == r["failures"], rule_id


def test_relationship_listing_matches_failures(spark, outcome):
    data_dir, report = outcome
    orphans = jobs.check_relationships(spark, data_dir).count()
    rule = [r for r in report.values() if r["check_name"] == "relationships"][0]
    assert orphans == rule["failures"]
