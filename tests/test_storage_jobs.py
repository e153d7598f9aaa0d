"""CSV round trip, restartable upsert and incremental monthly trends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ledgerline.sources import csv, tables


def _awkward_rows():
    # Made-up records for the test: separators, quotes, line breaks, padding, empty text and NULLs.
    return [
        ("TXN_1", " CUST_1", "2023-01-01", "00:00:00", "1.00", "travel ", 'Hill, Dale and "Co"', "Leeds", "True", "completed"),
        ("TXN_2", "CUST_2", None, "", "N/A", "TRAVEL", "Line one\nline two", "  ", "false", None),
        ("TXN_3", "cust_3", "15/01/2023", "25:00:00", "", "crypto", "Ünïcødé, ‘quotes’ ✓", "Ely", None, "FAILED"),
        ("TXN_4", "CUST_4", "2023-02-30", "12:00:00", "1000000000.00", "x" * 5000, '""', ",", "True", "pending"),
    ]


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(_awkward_rows(), tables.RAW_TRANSACTION_TEXT_SCHEMA)
    path = os.path.join(scratch_dir, "out")
    csv.write_csv(df, path)
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, tables.RAW_TRANSACTION_TEXT_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(_awkward_rows(), key=lambda r: r[0])


def test_csv_round_trip_of_the_whole_table(spark, medium_dir, scratch_dir):
    raw = tables.raw_transactions(spark, medium_dir).select(*tables.RAW_TRANSACTION_TEXT_COLUMNS)
    path = os.path.join(scratch_dir, "table")
    csv.write_csv(raw, path)
    back = csv.read_csv(spark, path, tables.RAW_TRANSACTION_TEXT_SCHEMA)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_csv_read_fails_on_wrong_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad_header")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as handle:
        handle.write(",".join(["id"] + list(tables.RAW_TRANSACTION_TEXT_COLUMNS[1:])) + "\n")
        handle.write("TXN_1,C,2023-01-01,00:00:00,1.00,travel,M,City,True,completed\n")
    with pytest.raises(Exception):
        csv.read_csv(spark, path, tables.RAW_TRANSACTION_TEXT_SCHEMA).collect()


def test_csv_read_fails_on_malformed_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad_row")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as handle:
        handle.write(",".join(tables.RAW_TRANSACTION_TEXT_COLUMNS) + "\n")
        handle.write("TXN_1,C,2023-01-01,00:00:00,1.00,travel,M,City,True,completed,extra\n")
    with pytest.raises(Exception):
        csv.read_csv(spark, path, tables.RAW_TRANSACTION_TEXT_SCHEMA).collect()


def _newest_by_brute_force(raw):
    best = {}
    for row in raw.collect():
        current = best.get(row["transaction_id"])
        if current is None or row["loaded_at"] > current["loaded_at"]:
            best[row["transaction_id"]] = row
    return sorted(tuple(r) for r in best.values())
