"""Stored tables: Parquet datasets replaced in full on every write."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as table ``name`` under ``root``, replacing earlier contents.

    ``root`` is a folder the jobs own (see :func:`ledgerline.session.dataset_root`);
    only the table's own subfolder is replaced.
    """
    path = posixpath.join(root.rstrip("/"), name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root.rstrip("/"), name))


def stored_row_counts(spark: SparkSession, root: str, names, label: str) -> DataFrame:
    """One row per stored table: its name under ``label`` and its number of rows."""
    parts = [
        read_stored(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
