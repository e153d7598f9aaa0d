"""Raw input tables.

A data directory holds one Parquet dataset per table, named
``<table>.parquet``. Raw business fields are text, exactly as an export
delivers them; typing is the staging jobs' work. Readers select the named
columns so that a reordered or widened file still binds by name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TRANSACTION_TEXT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "date",
    "time",
    "amount",
    "merchant_category",
    "merchant_name",
    "city",
    "is_fraud",
    "status",
)
RAW_TRANSACTION_COLUMNS = RAW_TRANSACTION_TEXT_COLUMNS + ("loaded_at",)

RAW_CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "city",
    "account_type",
    "signup_date",
    "credit_score",
    "annual_income",
    "is_active",
)

CHECK_RULE_COLUMNS = (
    "rule_id",
    "model_name",
    "column_name",
    "check_name",
    "severity",
    "accepted_values",
    "parent_model",
    "parent_column",
)

RAW_TRANSACTION_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TRANSACTION_TEXT_COLUMNS]
)
RAW_CUSTOMER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_CUSTOMER_COLUMNS])


ENOUGH_SPLITS = 8


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it yields fewer splits than cores.

    A table stored as one unsplittable file (one Parquet row group) is read by
    a single task, and so would be all the parsing and partial aggregation
    after it. Only such small tables are shuffled: a scan with at least
    ``ENOUGH_SPLITS`` splits stays as it is, on any number of cores.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (remote clients) read as they are
        return df
    if splits < min(cores, ENOUGH_SPLITS):
        return df.repartition(cores)
    return df


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction landing table: ten text fields plus ``loaded_at``."""
    return spread(read_table(spark, data_dir, "bank_transactions").select(*RAW_TRANSACTION_COLUMNS))


def sampled_transactions(spark: SparkSession, data_dir: str, fraction: float, seed: int) -> DataFrame:
    """Rows of the landing table, each drawn independently with probability ``fraction``.

    The draw depends on the seed and the row's place in its file, so it is the same on any cluster.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.pmod(place, F.lit(1 << 32)) < int(fraction * (1 << 32))
    return read_table(spark, data_dir, "bank_transactions").filter(drawn).select(*RAW_TRANSACTION_COLUMNS)


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer export: ten text fields."""
    return spread(read_table(spark, data_dir, "bank_customers").select(*RAW_CUSTOMER_COLUMNS))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored results of earlier quality runs, one row per run and rule."""
    return read_table(spark, data_dir, "quality_history")


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared data-quality checks, one row per rule."""
    return read_table(spark, data_dir, "check_rules").select(*CHECK_RULE_COLUMNS)
