"""Near-duplicate documents by fast similarity sketching.

A document is the set of its distinct five-word shingles (A-Z lower-cased); two
documents are linked when their sets' Jaccard similarity is at least 0.75.

**Sketch.** Every document gets ``COORDINATES`` numbers. In each round, every shingle
is hashed into one of the coordinates with a value, and a coordinate keeps the
smallest value of the earliest round that reached it. From round ``COORDINATES``
on, round *i* puts all shingles into coordinate *i - COORDINATES*, so every
coordinate is certain to fill, and a long document needs few rounds. The share of
equal coordinates estimates the similarity as sharply as that many independent
minima would.

**Candidates.** Bands of ``BAND_ROWS`` coordinates put similar documents into common
buckets. At similarity 0.75 a pair misses all bands with a probability of 3 in 10,000,
at 0.8 of 3 in a million. Documents with equal sets are one *class* from
the start and only its smallest id takes part.

**Private shingles.** A shingle that no other candidate has is never common to a pair. So a document with many of
them cannot reach a similarity of 0.75 with anything and leaves the search, and two others only meet if their remaining
shingles could suffice. This loses no link, and spares comparing every heavily edited copy with a whole group.

**Links.** A bucket can hold a large share of all documents, so its pairs are never
listed. Documents are first compared with a few bucket pivots each, which joins large
groups of copies at once. Then only buckets that still hold several components
are swept: pivots from the bucket's smallest components are compared with all members
outside their component and retire, and the number of pivots grows from sweep to
sweep until each bucket is one component or has no uncompared pair. Pairs whose sketches differ too much
for a similarity of 0.75 (by four standard deviations) are dropped in the first pass; all others
are confirmed on their full sets. In the sweeps this happens where the members meet, and only links that join
two components leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.words import Ragged, distinct, mix, shingles, word_hashes
from ledgerline.operators.graph import connected_components
from ledgerline.operators.sifting import sift
from ledgerline.session import stored, stored_result
from ledgerline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_ROWS = 42, 6
COORDINATES = BANDS * BAND_ROWS

# Pairs agreeing on fewer coordinates cannot reasonably reach a similarity of 0.75:
# 0.64 is four standard deviations below it, which loses fewer links than the bands do.
LEAST_AGREEMENT = int(0.64 * COORDINATES)

# Pivots that each document meets in the first pass, and pivots per bucket in the first sweep.
FIRST_PIVOTS, SWEEP_PIVOTS = 16, 256
BLOCK = 64  # members of a bucket that a task compares at once with as many pivots
HEAVY = 5000  # shingles for which a document counts as one member of a block, a longer one as several

SLICE = 2000  # documents sketched at once in a task, which bounds its memory


def sketches(sets: Ragged) -> np.ndarray:
    """One row of ``COORDINATES`` numbers per set; rows of empty sets hold the largest number."""
    t = COORDINATES
    filled_by = np.full((len(sets.starts) - 1, t), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(filled_by)), np.diff(sets.starts))
    values = sets.values
    for turn in range(2 * t):
        if not len(values):
            break
        hashed = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        bins = (hashed % np.uint64(t)).astype(np.int64) if turn < t else np.full(len(values), turn - t)
        placed = np.uint64(turn) << np.uint64(54) | hashed >> np.uint64(10)
        np.minimum.at(filled_by.reshape(-1), owner * t + bins, placed)
        open_rows = (filled_by == np.iinfo(np.uint64).max).any(axis=1)
        more = open_rows[owner]
        values, owner = values[more], owner[more]
    return filled_by


def _bands(sketch: np.ndarray) -> np.ndarray:
    """A bucket key per band, different for equal numbers in different bands."""
    parts = sketch.reshape(len(sketch), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def _sets(texts: pa.Array) -> Ragged:
    return distinct(shingles(word_hashes(texts), SHINGLE_WORDS))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = _sets(batch["text"])
        sketch = sketches(sets)
        sizes = np.diff(sets.starts)
        prints = [xxhash.xxh3_128_digest(sets.values[a:b].tobytes()) for a, b in zip(sets.starts[:-1], sets.starts[1:])]
        keys = _bands(sketch)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["text_key"],
                pa.array(sizes, pa.int64()),
                pa.array(prints, pa.binary()),
                pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary()),
                _lists(keys.reshape(-1), np.arange(len(keys) + 1) * BANDS),
            ],
            ["doc_id", "text_key", "n_shingles", "fingerprint", "sketch", "buckets"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = _sets(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(*sets)], ["doc_id", "shingles"])


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree well enough."""
    for batch in batches:
        if batch.num_rows:
            one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in ("sketch_a", "sketch_b"))
            enough = (one == two).sum(axis=1) >= LEAST_AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(enough))


def _private(sets: DataFrame) -> DataFrame:
    """(doc_id, private): how many shingles only this document has, for documents with any and a single set."""
    owners = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    owners = owners.agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("_hi")).filter("doc_id = _hi")
    repeated = sets.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return owners.groupBy("doc_id").agg(F.count(F.lit(1)).alias("private")).join(repeated, "doc_id", "left_anti")


def _in_company(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several documents, with the smallest id of the bucket as ``_lo``."""
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("_lo"), F.max("doc_id").alias("_hi")).filter("_lo < _hi")
    return members.join(shared.drop("_hi"), "bucket")


def _links_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the two blocks of each row, confirmed on full sets; no more than join the components they link."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        one, two = row["block"].flatten(), row["pivots"].flatten()
        labels, pivot_labels = (side.field("label").to_pylist() for side in (one, two))
        across = lambda name: np.ix_(*(side.field(name).to_numpy() for side in (one, two)))
        size, pivot_size = across("n_shingles")
        common = _common(*(Ragged(s.field("shingles").flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(s.field("shingles")).to_numpy()))) for s in (one, two)))
        near = 100 * common >= SIMILARITY_PERCENT * (size + pivot_size - common)
        joined = {label: label for label in (*labels, *pivot_labels)}

        def root(label: int) -> int:
            while joined[label] != label:
                joined[label] = label = joined[joined[label]]
            return label

        links = []
        for i, j in zip(*(side.tolist() for side in np.nonzero(near))):
            a, b = root(labels[i]), root(pivot_labels[j])
            if a != b:
                joined[a] = b
                links.append((i, j))
        ids = [side.field("doc_id").take(pa.array(at, pa.int64())) for side, at in zip((one, two), zip(*links) if links else ((), ()))]
        yield pa.RecordBatch.from_arrays([pc.min_element_wise(*ids), pc.max_element_wise(*ids)], ["a", "b"])


def _common(one: Ragged, two: Ragged) -> np.ndarray:
    """How many values each set of ``one`` shares with each set of ``two``."""
    shared = np.intersect1d(one.values, two.values)
    if not len(shared):
        return np.zeros((len(one.starts) - 1, len(two.starts) - 1), np.int64)
    there = np.zeros((len(two.starts) - 1, len(shared) + 1), np.uint8)  # the last column stands for values outside
    places = [np.where(shared[at := np.minimum(np.searchsorted(shared, s.values), len(shared) - 1)] == s.values, at, len(shared)) for s in (one, two)]
    there[np.repeat(np.arange(len(there)), np.diff(two.starts)), places[1]] = 1
    there[:, -1] = 0
    return np.stack([there[:, places[0][a:b]].sum(axis=1, dtype=np.int64) for a, b in zip(one.starts, one.starts[1:])])


def _side(frame: DataFrame, end: str, column: str) -> DataFrame:
    return frame.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}"))


def _likely(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches agree well enough."""
    sketched = pairs.join(_side(described, "a", "sketch"), "a").join(_side(described, "b", "sketch"), "b")
    return sketched.mapInArrow(_plausible, "a long, b long")


def _links_with_pivots(ranked: DataFrame, sets: DataFrame, pivots: int) -> DataFrame:
    """Links (a, b) between each bucket's first members, up to place ``pivots``, and all its members.

    Members meet in blocks, with their sets, so a set is sent once per block and not once per pair, and the many pairs just
    below the similarity limit never leave the task.
    """
    blocks = ranked.join(sets, "doc_id").groupBy("bucket", F.floor((F.col("_place") - 1) / BLOCK).alias("_block")).agg(
        F.collect_list(F.struct("doc_id", "label", "n_shingles", "shingles")).alias("block")
    )
    blocks = stored(blocks)
    first = blocks.filter(F.col("_block") < pivots // BLOCK).select("bucket", F.col("_block").alias("_pivots"), F.col("block").alias("pivots"))
    met = blocks.join(first, "bucket").filter("_pivots <= _block").select("bucket", "block", "pivots")
    return met.mapInArrow(_links_across, "a long, b long").distinct()


def _links(likely: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    likely = stored(likely.distinct())
    full = likely.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return full.filter(100 * common >= SIMILARITY_PERCENT * union).select("a", "b")


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the labels of components joined by ``links``; only buckets with several labels stay."""
    labelled = links.join(members.select(F.col("doc_id").alias("a"), F.col("label").alias("src")).distinct(), "a")
    labelled = labelled.join(members.select(F.col("doc_id").alias("b"), F.col("label").alias("dst")).distinct(), "b")
    joined = connected_components(labelled).select(F.col("node").alias("label"), F.col("label").alias("_new"))
    return members.join(joined, "label", "left").withColumn("label", F.coalesce("_new", "label")).drop("_new")


def _unsettled(members: DataFrame) -> DataFrame:
    mixed = members.groupBy("bucket").agg(F.min("label").alias("_lo"), F.max("label").alias("_hi")).filter("_lo < _hi")
    return stored(members.join(mixed.select("bucket"), "bucket", "left_semi"))


def _pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Each member with its bucket's pivots outside its component, where their open (not private) shingles allow a link."""
    met = members.join(pivots.select("bucket", *(F.col(c).alias(f"_{c}") for c in ("doc_id", "n_shingles", "open", "label"))), "bucket")
    common = F.least("open", "_open")
    union = F.col("n_shingles") + F.col("_n_shingles") - common
    return met.filter((F.col("label") != F.col("_label")) & (100 * common >= SIMILARITY_PERCENT * union))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("doc_id", "_doc_id").alias("a"), F.greatest("doc_id", "_doc_id").alias("b")).distinct()


def _text_key() -> Column:
    """With the doc_id, this names a document: an id can stand for several texts."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def _judged(docs: DataFrame) -> DataFrame:
    """The rows of ``near_duplicates`` with their ``text_key``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(), F.col("text").cast("string").alias("text"))
    described = stored(
        texts.mapInArrow(_describe, "doc_id long, text_key long, n_shingles long, fingerprint binary, sketch binary, buckets array<long>")
    )
    real = described.filter("n_shingles > 0 and doc_id is not null")
    classes = real.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()))
    # The search for links knows each class by its number, in the column doc_id.
    numbered = classes.select("first.*", "class")
    firsts = real.join(numbered, ["doc_id", "text_key"])
    firsts = stored(firsts.select(F.col("class").alias("doc_id"), "n_shingles", "sketch", "buckets"))

    in_buckets = firsts.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    members = stored(_in_company(in_buckets).drop("_lo"))
    candidates = numbered.join(members.select(F.col("doc_id").alias("class")), "class", "left_semi")
    candidates = texts.join(candidates, ["doc_id", "text_key"]).select(F.col("class").alias("doc_id"), "text")
    sets = stored(candidates.mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"))
    members = members.join(stored(_private(sets)), "doc_id", "left")
    members = members.withColumns({"open": F.col("n_shingles") - F.coalesce("private", F.lit(0)), "label": F.col("doc_id")}).drop("private")
    members = stored(_in_company(members.filter(100 * F.col("open") >= SIMILARITY_PERCENT * F.col("n_shingles"))))

    firstly = _pairs(members.drop("_lo"), members.filter("doc_id = _lo")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("_doc_id")).alias("pivots")
    )
    firstly = firstly.select("doc_id", F.explode(F.slice("pivots", 1, FIRST_PIVOTS)).alias("_doc_id"))
    links = [stored(_links(_likely(_ordered(firstly), firsts), sets))]
    members = _unsettled(_relabel(members.drop("_lo"), links[0]))
    pivots_each = SWEEP_PIVOTS
    while not members.isEmpty():
        strength = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("_n"))
        weight = F.ceil(F.col("n_shingles") / HEAVY)  # long documents fill a block sooner
        place = F.sum(weight).over(Window.partitionBy("bucket").orderBy("_n", "label", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        ranked = stored(members.join(strength, ["bucket", "label"]).withColumn("_place", place).drop("_n"))
        links.append(stored(_links_with_pivots(ranked, sets, pivots_each)))
        rest = ranked.filter(F.col("_place") > pivots_each).drop("_place")
        members = _unsettled(_relabel(rest, links[-1]))
        pivots_each *= 4

    edges = links[0]
    for more in links[1:]:
        edges = edges.unionByName(more)
    joined = connected_components(edges, "a", "b").withColumnRenamed("node", "class")
    linked = stored(joined.join(classes, "class"))
    heads = linked.groupBy("label").agg(F.min("first").alias("head"))
    named = classes.join(linked.join(heads, "label").select("class", "head"), "class", "left")
    named = named.select("fingerprint", F.coalesce("head", "first").alias("head"))
    labelled = described.select("doc_id", "text_key", "n_shingles", "fingerprint").join(named, "fingerprint", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("head.doc_id", "doc_id"))
    is_head = F.struct("doc_id", "text_key") == F.col("head")
    kept = F.col("doc_id").isNull() | F.coalesce(is_head, F.lit(True))
    return labelled.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks
    the rows that have it as their doc_id. A null or blank text has no shingles and no links.
    Rows that repeat a doc_id and its text count as one document. Different texts of one doc_id are
    documents of their own, so they can be in different components. A row
    without a doc_id can't be named in a link: it is kept, with a null component.
    """
    own = F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    return _judged(docs).drop("text_key").withColumn("kept", own)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every row of the ``documents`` table."""
    return stored_result(lambda: near_duplicates(read_table(spark, data_dir, "documents")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) that are kept, one per doc_id and text, unchanged."""
    document = ["doc_id", "text_key"]

    def found() -> DataFrame:
        judged = _judged(docs).filter("doc_id is not null")
        marks = judged.groupBy(document).agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
        return marks.filter(~F.col("kept") | (F.col("n") > 1))

    marks = stored_result(found)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(), row)
    # Most documents have no mark, and their texts are not shuffled to find that out.
    unmarked, others = sift(packed, F.xxhash64(*document), marks.select(F.xxhash64(*document)))
    once = unmarked.unionByName(others.join(marks, document, "left_anti"))
    repeated = others.join(marks.filter("kept").select(document), document, "left_semi").dropDuplicates(document)
    return once.unionByName(repeated).select("row.*")
