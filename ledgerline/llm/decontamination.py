"""Finding benchmark items in training documents, small edits included.

An item of m characters counts as leaked when some stretch of a document is at most
k = m / 20 edits away from it. If the item is cut into k + 1 pieces, at least
one piece survives k edits unchanged (pigeonhole), so exact hits of pieces find
every leak. An automaton looks for the pieces of all items at once, and the text around
a hit is compared with the whole item by Myers' bit-parallel edit distance. Case
(A-Z) and the kind and amount of white space don't matter.

Edited or within longer words, an item under ``LEAST_EDITED_CHARS`` characters would often be found by chance. So it
only counts when it stands in a document unchanged, from word boundary to word boundary.

The items are handed to every task in blocks of bounded size, each with its own pass over
the documents, so a benchmark of any size works.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

CHARS_PER_EDIT = 20
LEAST_EDITED_CHARS = 40

# Two characters within one word. Thai, Lao, Burmese, Khmer, Chinese and Japanese put no spaces between words,
# so a word can end after any of their characters.
WITHIN_WORD = re.compile(r"[^\W_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}")

BLOCK_CHARS = 4_000_000  # item text handed to the tasks at once


def normalised(texts: pa.Array) -> pa.Array:
    """A-Z in lower case, each run of white space as one space; null as empty."""
    return pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[\s\v]+", " ")


class Item:
    """One benchmark item: its pieces, and the letter masks for the edit distance."""

    def __init__(self, item_id: int, text: str):
        self.item_id, self.text, self.short = item_id, text, len(text) < LEAST_EDITED_CHARS
        self.edits = 0 if self.short else len(text) // CHARS_PER_EDIT
        self.masks: dict[str, int] = {}
        for i, letter in enumerate(text):
            self.masks[letter] = self.masks.get(letter, 0) | 1 << i
        cuts = [len(text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def fits(self, text: str, start: int) -> bool:
        """Whether the item may stand at ``start``: a short one must not begin or end within a word."""
        edges = (start, start + len(self.text))
        return not self.short or not any(WITHIN_WORD.fullmatch(text[max(0, at - 1) : at + 1]) for at in edges)

    def distance(self, window: str) -> int:
        """Fewest edits between the item and any stretch of ``window``."""
        if self.text in window:
            return 0
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << size - 1
        plus, minus, score, best = full, 0, size, size
        for letter in window:
            equal = self.masks.get(letter, 0)
            zero = ((equal & plus) + plus ^ plus) | equal | minus
            up, down = minus | ~(zero | plus) & full, zero & plus
            score += bool(up & top) - bool(down & top)
            up, down = up << 1 & full, down << 1 & full
            plus, minus = down | ~(zero | up) & full, up & zero
            best = min(best, score)
        return best


class Finder:
    """Looks for a block of items in normalised texts."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.items = [Item(item_id, text) for item_id, text in rows]
        owners: dict[str, list[tuple[Item, int]]] = {}
        for item in self.items:
            for at, piece in item.pieces:
                owners.setdefault(piece, []).append((item, at))
        self.pieces = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def leaks(self, text: str) -> dict[int, int]:
        """Edits by item id, for the items leaked in ``text``."""
        found: dict[int, int] = {}
        tried = set()
        for end, (size, places) in self.pieces.iter(text):
            for item, at in places:
                start = end + 1 - size - at
                place = (item, start)
                if found.get(item.item_id) == 0 or place in tried or not item.fits(text, start):
                    continue
                tried.add(place)
                edits = item.distance(text[max(0, start - item.edits) : start + len(item.text) + item.edits])
                if edits <= item.edits:
                    found[item.item_id] = min(edits, found.get(item.item_id, edits))
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct usable items (item_id, text) in blocks of about ``BLOCK_CHARS`` characters."""
    usable = items.select("item_id", "text").dropna().distinct()
    chars = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(chars / BLOCK_CHARS))
    for block in range(count):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        texts = normalised(pa.array([row.text for row in rows], pa.string())).to_pylist()
        kept = sorted((row.item_id, text.strip()) for row, text in zip(rows, texts) if text.strip())
        if kept:
            yield kept


def _search(rows: list[tuple[int, str]], answer: Callable) -> Callable:
    """A ``mapInArrow`` function that gives each batch and the leaks of its texts to ``answer``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(rows)
        for batch in batches:
            yield answer(batch, [finder.leaks(text) for text in normalised(batch["text"]).to_pylist()])

    return run


def _listed(batch: pa.RecordBatch, leaks: list[dict[int, int]]) -> pa.RecordBatch:
    rows = [(doc, item, edits) for doc, found in zip(batch["doc_id"].to_pylist(), leaks) for item, edits in found.items()]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])


def _clean(batch: pa.RecordBatch, leaks: list[dict[int, int]]) -> pa.RecordBatch:
    return batch.filter(pa.array([not found for found in leaks], pa.bool_()))


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for every item leaked in a document; ``edits`` is the smallest distance found.

    Null and blank texts and items hold nothing. Items that repeat an id with other text are looked for separately, which can
    give two rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [texts.mapInArrow(_search(block, _listed), "doc_id long, item_id long, edits long") for block in _blocks(items)]
    result = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long")
    for part in found:
        result = part if part is found[0] else result.unionByName(part)
    return result


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that hold no benchmark item, unchanged."""
    for block in _blocks(items):
        docs = docs.mapInArrow(_search(block, _clean), docs.schema)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table, one row per document and item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
