"""From raw documents to packed training sequences.

Stages run one after the other; each works on all documents that the one before it kept. All but the last return
documents with their columns unchanged:

    quality rules -> near duplicates -> benchmark items -> personal data -> packing

``run(spark, folder)`` applies them to the ``documents`` table of a data folder. Every stage's result is
stored as Parquet in the shared checkpoint directory, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import without_leaks
from ledgerline.llm.host_quality import good_documents
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.packing import packed_documents
from ledgerline.llm.personal_data import sanitised
from ledgerline.session import stored
from ledgerline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and whose host is not rejected."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced."""
    return sanitised(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
