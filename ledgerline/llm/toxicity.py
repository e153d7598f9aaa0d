"""Toxicity scores by logistic regression, learned online with FTRL-proximal.

Features are hashed words (letters and digits only), word pairs and pairs that skip one word, each counted once per
text. Every coordinate
has its own learning rate, which falls with the gradients it has seen, so rare insults still
learn when common words have settled. The L1 penalty leaves most weights at exactly zero: the model is
a short list of coordinates that fits into every task.

Learning reads a bounded sample of about ``MOST_TEXTS`` labelled texts in one task. Scores use only the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.languages import held_out
from ledgerline.llm.words import mix, word_hashes
from ledgerline.sources.tables import read_table

MOST_TEXTS = 20_000
BITS = 20
BIAS = 1 << BITS  # coordinate that every text has
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 1.5, 0.1
PASSES = 2
TOXIC_FROM = 0.3
SLICE = 1000  # texts whose features are computed at once


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all texts and the text each belongs to; a coordinate can repeat."""
    values, starts = word_hashes(pc.replace_substring_regex(texts, r"[^\pL\pN\s]+", " "))
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    parts, owners = [values], [owner]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        parts.append(mix(values[:-gap] * np.uint64(2 * gap + 1) + values[gap:])[together])
        owners.append(owner[gap:][together])
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def _per_text(texts: pa.Array) -> Iterator[np.ndarray]:
    found, owner = features(texts)
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    for part in np.split(found[order], ends[:-1]):
        yield np.append(np.unique(part), BIAS)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [
        (x.astype(np.int32), y)
        for batch in batches
        for first in range(0, batch.num_rows, SLICE)
        for x, y in zip(_per_text(batch["text"][first : first + SLICE]), batch["label"][first : first + SLICE].to_pylist())
    ]
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) > L1, shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2), 0.0)

    for _ in range(PASSES):
        for x, y in rows:
            w = weights(x)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            z[x] += error - (np.sqrt(n[x] + error * error) - np.sqrt(n[x])) / RATE * w
            n[x] += error * error
    final = weights(slice(None))
    at = np.flatnonzero(final)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(final[at])], ["coordinate", "weight"])


def learn(labelled: DataFrame) -> np.ndarray:
    """Weights from ``labelled`` (text, label 0 or 1); rows with a null label are skipped, null texts count as empty."""
    known = labelled.dropna(subset=["label"]).select(F.col("text").cast("string").alias("text"), F.col("label").cast("int").alias("label"))
    in_order = known.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    weights = np.zeros(BIAS + 1)
    for row in in_order.mapInArrow(_train, "coordinate long, weight double").collect():
        weights[row.coordinate] = row.weight
    return weights


def _scorer(at: np.ndarray, values: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BIAS + 1)
        weights[at] = values
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                batch = whole.slice(first, SLICE)
                found, owner = features(batch["text"])
                telling = weights[found] != 0
                pairs = np.unique(owner[telling] * (BIAS + 1) + found[telling])
                total = weights[BIAS] + np.bincount(pairs // (BIAS + 1), weights[pairs % (BIAS + 1)], batch.num_rows)
                kept = batch.drop_columns(["text"])
                score = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
                yield pa.RecordBatch.from_arrays([*kept.columns, score], [*kept.schema.names, "score"])

    return run


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``, the chance (0 to 1) that it is toxic; null texts count as empty.

    Equal texts get equal scores. A column ``score`` that ``docs`` has already is replaced.
    """
    docs = docs.drop("score")
    at = np.flatnonzero(weights)
    kept = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes if name != "text")
    return docs.mapInArrow(_scorer(at, weights[at]), ", ".join(filter(None, (kept, "score double"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out()).dropna(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = min(1.0, MOST_TEXTS / max(1, labels.count()))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    weights = learn(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label"))
    scored = score(docs.select("doc_id", held_out().alias("held_out"), "text"), weights)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
