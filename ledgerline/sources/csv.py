"""Raw CSV exports: write them as they arrive and read them back strictly.

Files carry a header row, comma separators and double-quote quoting with
embedded quotes doubled. Values are written and read without trimming, so
leading and trailing spaces survive. Reading binds columns to the header by
name (``enforceSchema`` off): a header that differs from the expected names
fails the read, and so does a row with the wrong number of fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quoted empty fields are read as this marker and turned back into empty text;
# unquoted empty fields are NULL.
EMPTY_MARK = "\u0000"

# Values can hold line breaks, so one task has to read a whole file. About 50 MB of transactions.
ROWS_PER_FILE = 400_000

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files of ``ROWS_PER_FILE`` rows at most under ``path``, replacing earlier output."""
    # NULL is written as an empty field and empty text as "", so the two stay apart.
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with an explicit all-text schema, failing on any mismatch."""
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name) for f in schema.fields]
    )
