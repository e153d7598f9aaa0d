"""All models in the catalog: staged and enriched ones as views, marts as tables.

The views are SQL over the raw files, so they store no rows and show changed raw tables at once. The marts are
tables over the files of their last build. Other tools can read every model by its name.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.labels import CREDIT_BAND_FLOORS
from ledgerline.functions.parsing import INTEGRAL_PATTERN, TIME_OF_DAY_PATTERN
from ledgerline.plans.pipeline import MART_NAMES, build_marts, marts_root
from ledgerline.sources.tables import raw_customers, raw_transactions, table_path

SCHEMA = "ledgerline"

STAGED_TRANSACTIONS = f"""
SELECT
  transaction_id,
  customer_id,
  try_to_date(`date`, 'yyyy-MM-dd') AS transaction_date,
  CASE WHEN `time` RLIKE r'{TIME_OF_DAY_PATTERN}' THEN `time` END AS transaction_time,
  try_cast(amount AS decimal(10,2)) AS amount,
  lower(merchant_category) AS merchant_category,
  merchant_name,
  city,
  CASE lower(is_fraud) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_fraud,
  lower(status) AS status
FROM parquet.`{{transactions}}`
WHERE status IS NOT NULL AND status != 'failed'
"""

STAGED_CUSTOMERS = f"""
SELECT
  customer_id,
  first_name,
  last_name,
  lower(concat(first_name, ' ', last_name)) AS full_name,
  lower(email) AS email,
  city,
  lower(account_type) AS account_type,
  try_to_date(signup_date, 'yyyy-MM-dd') AS signup_date,
  CASE WHEN credit_score RLIKE r'{INTEGRAL_PATTERN}' THEN try_cast(try_cast(credit_score AS decimal(38,0)) AS int) END AS credit_score,
  try_cast(annual_income AS decimal(12,2)) AS annual_income,
  CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
FROM parquet.`{{customers}}`
"""

ENRICHED = f"""
SELECT
  t.transaction_id, t.customer_id, t.transaction_date, t.transaction_time, t.amount, t.merchant_category, t.merchant_name,
  t.city AS transaction_city, t.is_fraud, t.status,
  c.full_name, c.email, c.account_type, c.credit_score, c.annual_income, c.signup_date, c.is_active AS customer_is_active,
  cast(datediff(t.transaction_date, c.signup_date) AS bigint) AS days_since_signup,
  CASE {' '.join(f"WHEN c.credit_score >= {floor} THEN '{label}'" for label, floor in CREDIT_BAND_FLOORS)} ELSE 'poor' END AS credit_band
FROM {{schema}}.stg_transactions t JOIN {{schema}}.stg_customers c ON t.customer_id = c.customer_id
"""

VIEWS = {"stg_transactions": STAGED_TRANSACTIONS, "stg_customers": STAGED_CUSTOMERS, "int_customer_transactions": ENRICHED}


def publish_views(spark: SparkSession, data_dir: str, schema: str = SCHEMA) -> None:
    """Create or replace the three views over the raw tables in ``data_dir``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    paths = {"transactions": table_path(data_dir, "bank_transactions"), "customers": table_path(data_dir, "bank_customers")}
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query.format(schema=schema, **paths)}")


def publish_tables(spark: SparkSession, folder: str, names, schema: str = SCHEMA) -> None:
    """Point catalog tables at the stored tables ``names`` in ``folder``; dropping the earlier ones deletes no files."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
        spark.sql(f"CREATE TABLE {schema}.{name} USING parquet LOCATION '{posixpath.join(folder, name)}'")


def publish_models(spark: SparkSession, data_dir: str, root: str, schema: str = SCHEMA) -> DataFrame:
    """Publish all seven models of ``data_dir``, marts stored under ``root``; one row per model as read by its name."""
    publish_views(spark, data_dir, schema)
    build_marts(raw_transactions(spark, data_dir), raw_customers(spark, data_dir), root)
    publish_tables(spark, marts_root(root), MART_NAMES, schema)
    kinds = dict.fromkeys(VIEWS, "view") | dict.fromkeys(MART_NAMES, "table")
    counts = [
        spark.table(f"{schema}.{name}").agg(F.lit(name).alias("model_name"), F.lit(kind).alias("materialized"), F.count(F.lit(1)).alias("row_count"))
        for name, kind in kinds.items()
    ]
    return reduce(DataFrame.unionByName, counts)
