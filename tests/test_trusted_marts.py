"""Trusted marts add up with their quarantine, and a broken rule leaves the earlier marts readable."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from ledgerline.plans import  trusted
from ledgerline.plans.quality import Rule


def test_only_transactions_in_doubt_meet_their_profiles(spark):
    # Made-up transactions and customers: C0 to C2 have sound profiles, C3 has no email, C4 no signup date and C5 no profile.
    txns = spark.sql("""select 'T' || id transaction_id, if(id = 7, null, 'C' || least(id, 5)) customer_id, if(id = 1, null, date'2024-01-10') transaction_date, '10:00:00' transaction_time,
        if(id = 2, null, cast(5 as decimal(10,2))) amount, 'travel' merchant_category, 'M' merchant_name, 'X' city, false is_fraud, 'pending' status from range(8)""")
    profiles = spark.sql("""select 'C' || id customer_id, 'A' first_name, 'B' last_name, 'a b' full_name, if(id = 3, null, 'a@example.com') email, 'Y' city, 'current' account_type,
        if(id = 4, null, date'2024-01-01') signup_date, 700L credit_score, cast(1 as decimal(12,2)) annual_income, true is_active from range(5)""")
    not_null = lambda number, model, column: Rule(number, model, column, "not_null", "error", None, None, None)
    rules = [not_null(1, "stg_transactions", "amount"), not_null(2, "stg_customers", "email"), not_null(3, "int_customer_transactions", "days_since_signup"),
        Rule(4, "stg_transactions", "customer_id", "relationships", "error", None, "stg_customers", "customer_id"), not_null(5, "int_customer_transactions", "amount")]
    verdicts = lambda rules: {r.transaction_id: (r.broken_rules, r.trusted) for r in trusted.judged_transactions(txns, profiles, rules).collect()}
    expected = {"T0": ([], True), "T1": ([3], False), "T2": ([1, 5], False), "T3": ([2], False), "T4": ([3], False), **dict.fromkeys(("T5", "T6", "T7"), ([4], False))}
    assert verdicts(rules) == expected

    # A rule on the value that comes from both sides is kept too.
    days = Rule(6, "int_customer_transactions", "days_since_signup", "accepted_values", "error", ("8",), None, None)
    assert verdicts([*rules, days]) == expected | {"T0": ([6], False), "T2": ([1, 5, 6], False), "T3": ([2, 6], False)}
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        trusted.judged_transactions(txns, profiles, rules).explain()
    assert "bit_get(" in text.getvalue()
