"""Every job with reference SQL agrees with it on the sample tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, medium_dir, name):
    result = getattr(jobs, name)(spark, medium_dir)
    assert_same_rows(result, duckdb_rows(medium_dir, reference_sql(name)))


@pytest.mark.parametrize("name", available())
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The same on tables with extra nulls, repeated rows and repeated keys."""
    result = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(result, duckdb_rows(odd_dir, reference_sql(name)))
