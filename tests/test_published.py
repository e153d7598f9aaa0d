"""Models in the catalog equal the models built directly, and follow changed raw tables."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import marts, published, staging
from ledgerline.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_have_the_rows_of_the_models(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    published.publish_views(spark, data_dir, "views_test")
    txns = staging.clean_transactions(tables.raw_transactions(spark, data_dir))
    custs = staging.clean_customers(tables.raw_customers(spark, data_dir))
    models = {"stg_transactions": txns, "stg_customers": custs, "int_customer_transactions": staging.enrich_transactions(txns, custs)}
    for name, model in models.items():
        view = spark.table(f"views_test.{name}").select(*model.columns)
        assert view.dtypes == model.dtypes
        assert view.exceptAll(model).isEmpty() and model.exceptAll(view).isEmpty()


def test_views_follow_the_raw_tables_and_marts_their_last_build(spark, small_dir, scratch_dir):
    data_dir, root = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "store")
    txns, custs = (tables.read_table(spark, small_dir, name) for name in ("bank_transactions", "bank_customers"))
    txns.limit(50).write.parquet(os.path.join(data_dir, "bank_transactions.parquet"))
    custs.write.parquet(os.path.join(data_dir, "bank_customers.parquet"))
    read = lambda: {r.model_name: (r.materialized, r.row_count) for r in published.publish_models(spark, data_dir, root, "models_test").collect()}
    first = read()
    assert [kind for kind, _ in first.values()] == ["view"] * 3 + ["table"] * 4
    txns.write.mode("append").parquet(os.path.join(data_dir, "bank_transactions.parquet"))
    assert spark.table("models_test.stg_transactions").count() > first["stg_transactions"][1]
    assert spark.table("models_test.mart_monthly_trends").count() == first["mart_monthly_trends"][1]
    second = read()
    months = marts.monthly_trends(staging.clean_transactions(tables.raw_transactions(spark, data_dir)))
    assert second["mart_monthly_trends"][1] == months.count() > first["mart_monthly_trends"][1]
