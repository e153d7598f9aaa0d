"""Language identification by compression.

Text compresses best with a dictionary in its own language. For each language, short excerpts of labelled
documents form a zstandard raw-content dictionary; a text gets the language whose dictionary makes it smallest.
Long texts are compressed in chunks, which all see the dictionary, so every part of a text counts equally. A text whose
two best languages are close is marked as not reliable.

Learning reads a bounded sample: up to ``EXCERPTS`` different excerpts of ``EXCERPT_CHARS`` characters per language, those with
the smallest hashes. Where an excerpt starts follows from the text's hash, so every part of a text can be learned from. Copies count
once, so a text that is often repeated can't fill a dictionary. Predictions use only the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.sources.tables import read_table

UNDETERMINED = "und"
EXCERPTS, EXCERPT_CHARS = 300, 400
CHUNK_BYTES = 4096
LEVEL = 3
LEAST_MARGIN = 0.01  # smallest relative difference of the two best sizes for a reliable answer
TELLING_MARGIN = 0.02  # margin at which the score is 0.5


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from ``labelled`` (text, lang); rows with a null in either are skipped."""
    places = F.greatest(F.lit(1), F.length("text") - EXCERPT_CHARS + 1)
    start = (1 + F.pmod(F.xxhash64("text"), places)).cast("int")
    excerpts = labelled.dropna(subset=["text", "lang"]).select(
        "lang", F.col("text").substr(start, F.lit(EXCERPT_CHARS)).alias("excerpt")
    )
    excerpts = excerpts.distinct().withColumn("_order", F.xxhash64("excerpt"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "excerpt"))
    chosen = excerpts.withColumn("_place", place).filter(F.col("_place") <= EXCERPTS).orderBy("lang", "_place").collect()
    found: dict[str, list[str]] = {}
    for row in chosen:
        found.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(parts).encode() for lang, parts in found.items()}


def _predictor(dictionaries: dict[str, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, coders = list(dictionaries), []
        for content in dictionaries.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))

        def judged(text: str) -> tuple[str, float, bool]:
            data = text.encode()
            chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
            sizes = np.array([sum(len(coder.compress(chunk)) for chunk in chunks) for coder in coders])
            best = int(sizes.argmin())
            others = np.delete(sizes, best)
            margin = 1.0 if not len(others) else 1 - sizes[best] / others.min()
            return langs[best], 1 - 0.5 ** (margin / TELLING_MARGIN), margin >= LEAST_MARGIN

        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            lettered = pc.match_substring_regex(texts, r"\pL").to_pylist()
            rows = [judged(t) if has and langs else (UNDETERMINED, 0.0, False) for t, has in zip(texts.to_pylist(), lettered)]
            lang, score, reliable = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(reliable, pa.bool_())]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "lang_pred", "score", "reliable"])

    return run


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``text`` replaced by ``lang_pred``, ``score`` (0 to 1) and ``reliable``.

    A text that is null or has no letter is ``und``, and so is every text when no language was learned. Equal texts get equal
    answers, and of equally good languages the first in ``dictionaries`` wins. Columns that ``docs`` has under these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "reliable")
    kept = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes if name != "text")
    return docs.mapInArrow(_predictor(dictionaries), ", ".join(filter(None, (kept, "lang_pred string, score double, reliable boolean"))))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that nothing is learned from; also for those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of the ``documents`` table, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = learn(docs.filter(~held_out()).select("text", "lang"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), dictionaries)
