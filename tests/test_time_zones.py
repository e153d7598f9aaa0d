"""Results do not depend on the session time zone (event times carry no zone)."""

from __future__ import annotations

import pytest

from ledgerline import jobs

ZONE_SENSITIVE = [
    "late_arrival_report",
    "pending_resolution_report",
    "transaction_velocity_24h",
    "daily_rolling_spend",
    "hourly_fraud_profile",
    "weekday_spend_profile",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_another_session_zone(spark, small_dir, name):
    def rows():
        return sorted(tuple(str(v) for v in r) for r in getattr(jobs, name)(spark, small_dir).collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = rows()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere
